"""Benchmark decontamination by winnowing, in DataFrame functions only.

A benchmark item occurs in a document where ``window`` consecutive words of
the item (or the whole item, if it is shorter) stand in the document.  Both
sides are winnowed: of the hashes of ``gram`` consecutive words, every run of
``window - gram + 1`` keeps its smallest.  Equal windows keep equal hashes, so
every shared window has a shared kept hash.  Documents sharing one are read
again, and each hit is extended word by word to both sides; extensions that
reach the window's length mark their words.

Results hang on the text, not the row, so copies of a text are extended once.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shared import without
from pricelake.session import cut_lineage

WINDOW_WORDS = 13
GRAM_WORDS = 8
# A document is contaminated if at least one word in this many is hit.
WORDS_PER_HIT = 20
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_REST = 1 << 30  # longer than any array; the start added to it must fit an int


def words(text: Column) -> Column:
    """Digits, a-z and non-ASCII characters in a row make a word; A-Z are lower-cased."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, _SEPARATORS), ""), F.array().cast("array<string>"))


def text_key(text: Column) -> list[Column]:
    """Two hashes that stand for a text."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2")]


def over_runs(df: DataFrame, source: str, into: str, run: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``into``: ``join`` over every ``run`` consecutive elements of ``source``.

    Runs are put together from halves, so their cost grows with log(run).
    """
    shifted = lambda col, by: F.slice(col, by + 1, _REST)
    df, done, width = df.withColumn("_power", F.col(source)), 0, 1
    left = run
    while left:
        if left & 1:
            df = df.withColumn(into, F.zip_with(into, shifted("_power", done), join) if done else F.col("_power"))
            done += width
        left >>= 1
        if left:
            df = df.withColumn("_power", F.zip_with("_power", shifted("_power", width), join))
            width *= 2
    count = F.greatest(F.size(source) - F.lit(run - 1), F.lit(0))
    return df.withColumn(into, F.slice(into, F.lit(1), count)).drop("_power")


def _grams(df: DataFrame, gram: int) -> DataFrame:
    df = df.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return over_runs(df, "_hashes", "grams", gram, lambda a, b: F.xxhash64(a, b)).drop("_hashes")


def _winnowed(df: DataFrame, window: int, into: str) -> DataFrame:
    """Add ``into``: the distinct hashes that winnowing keeps of ``words``."""
    gram = min(GRAM_WORDS, window)
    df = over_runs(_grams(df, gram), "grams", into, window - gram + 1, lambda a, b: F.least(a, b)).drop("grams")
    return df.withColumn(into, F.array_distinct(into))


def _places(df: DataFrame, window: int, kept: str, *keep: str) -> DataFrame:
    """Every place of a kept hash with its words and those in reach around it."""
    gram = min(GRAM_WORDS, window)
    reach = window - gram
    at = F.filter(F.transform("grams", lambda g, i: F.struct((i + 1).alias("place"), g.alias("gram"))),
                  lambda x: F.array_contains(kept, x["gram"]))
    around = F.transform(at, lambda x: F.struct(
        x["place"].alias("place"), x["gram"].alias("gram"), F.slice("words", x["place"], F.lit(gram)).alias("body"),
        F.reverse(F.slice("words", F.greatest(x["place"] - reach, F.lit(1)), F.least(x["place"] - 1, F.lit(reach)))).alias("before"),
        F.slice("words", x["place"] + gram, F.lit(reach)).alias("after")))
    return _grams(df, gram).select(*keep, F.inline(around))


def _shared(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays agree."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", *, window: int = WINDOW_WORDS,
                      words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """Per document: id, n_words, n_hit, item_ids (sorted strings) and contaminated.

    ``n_hit`` counts the words inside any occurrence, ``item_ids`` lists the
    items that occur.  Null and empty texts have no words and are clean, as
    are all documents when the benchmark is empty.  Items without words or
    without an id match nothing.  Repeated rows give repeated results.
    Each length of items shorter than the window costs a further pass over
    the words' hashes.
    """
    items = cut_lineage(benchmark.select(F.col(item_id_col).cast("string").alias("item"),
                                         words(F.col(item_text_col)).alias("words"))
                        .where(F.col("item").isNotNull() & (F.size("words") > 0))
                        .withColumn("window", F.least(F.size("words"), F.lit(window))).distinct())
    windows = sorted(r[0] for r in items.select("window").distinct().collect())  # 1 to ``window``

    text = F.col(text_col).cast("string")
    marked = docs.select(F.col(id_col).alias("id"), *text_key(text), words(text).alias("words"))
    for n in windows:
        marked = _winnowed(marked, n, f"kept{n}")
    marked = cut_lineage(marked.withColumn("n_words", F.size("words").cast("long")).drop("words"))

    hits = None
    for n in windows:
        own = items.where(F.col("window") == n)
        places = cut_lineage(_places(_winnowed(own, n, "kept"), n, "kept", "item"))
        grams = places.select(F.col("gram").alias("kept")).distinct()
        met = marked.select("id", "k1", "k2", F.explode(f"kept{n}").alias("kept")).join(grams, "kept", "left_semi")
        met = met.groupBy(F.col("k1").alias("m1"), F.col("k2").alias("m2")).agg(
            F.collect_set("kept").alias("kept"), F.min("id").alias("one"))
        # One row of each text that shares a hash is read again.
        again = docs.select(F.col(id_col).alias("id"), *text_key(text), text.alias("text")).join(
            met, (F.col("k1") == F.col("m1")) & (F.col("k2") == F.col("m2")) & (F.col("one").isNull() | (F.col("id") == F.col("one"))))
        found = _places(again.select("k1", "k2", "kept", words(F.col("text")).alias("words")), n, "kept", "k1", "k2")
        theirs = places.select("item", F.col("gram").alias("g"), F.col("body").alias("b"), F.col("before").alias("l"),
                               F.col("after").alias("r")).distinct()  # repeated passages of an item count once
        run = found.join(theirs, (F.col("gram") == F.col("g")) & (F.col("body") == F.col("b"))).select(
            "k1", "k2", "item", "place", _shared(F.col("before"), F.col("l")).alias("left"),
            (F.size("body") + _shared(F.col("after"), F.col("r"))).alias("right"))
        run = run.where(F.col("left") + F.col("right") >= n).select(
            "k1", "k2", "item", (F.col("place") - F.col("left")).alias("lo"), (F.col("place") + F.col("right")).alias("hi"))
        hits = run if hits is None else hits.unionByName(run)

    if hits is None:
        hits = docs.sparkSession.createDataFrame([], "k1 long, k2 long, item string, lo long, hi long")
    hits = cut_lineage(hits.distinct())
    # The union of the hit spans of a text: each adds what reaches past those before it.
    before = Window.partitionBy("k1", "k2").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("k1", "k2", "lo", "hi").distinct().withColumn("covered", F.coalesce(F.max("hi").over(before), F.lit(0)))
    new = F.greatest(F.col("hi") - F.greatest("lo", "covered"), F.lit(0))
    n_hit = spans.groupBy("k1", "k2").agg(F.sum(new).cast("long").alias("n_hit"))
    found = hits.groupBy("k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("item_ids")).join(n_hit, ["k1", "k2"])
    found = cut_lineage(found)  # so that a text with very many copies can be split in the join
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return marked.select("id", "k1", "k2", "n_words").join(found, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without contaminated documents; all else stays as it is."""
    bad = benchmark_overlap(docs, benchmark, id_col, text_col, **options).where("contaminated")
    return without(docs, id_col, bad.select(id_col))
