"""How text filters overlap, in every order in which they could be applied.

Each document gets a mask of the filters it fails.  Four of them look at the
document alone; the fifth asks whether a document with a smaller id holds the
same text, and is answered by radix tries in two steps.  A task first inserts
its own texts, so only the first copy it meets goes on, however often a text
occurs.  What is left is dealt out by ranges of the text's beginning (bounds
lie deeper in the text where many begin alike), and each range's tries find the
copies that different tasks met.

All orders are then answered from the number of documents per mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tries import RadixTrie
from pricelake.session import cut_lineage

# Filters by letter; the bit of a filter in a mask is its place here.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
REFUSED_SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(0x41, 0x5B))
BLANKS = b"\t\n\x0b\x0c\r "
# Characters by which texts are dealt out; texts that agree in all of them are told apart by a hash.
RANGE_CHARACTERS = 64
# Bytes that a trie may hold before it is emptied.
TRIE_BYTES = 1 << 26
_BYTES_AT_ONCE = 1 << 22


def text_mask(text: bytes, length: int) -> int:
    """The filters that a UTF-8 text of ``length`` characters fails by itself."""
    count, distinct, at = 0, set(), 0
    while at < len(text):
        end = min(at + _BYTES_AT_ONCE, len(text))
        while end < len(text) and text[end] not in BLANKS:  # long texts are cut between words
            end += 1
        words = text[at:end].split()
        count += len(words)
        distinct.update(words)
        at = end
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (SHORT * (count < MIN_WORDS) | REPETITIVE * (100 * len(distinct) < MIN_DISTINCT_PERCENT * count)
            | SHOUTING * (100 * capitals > MAX_CAPITALS_PERCENT * length)
            | SYMBOLS * (len(text.translate(None, REFUSED_SYMBOLS)) < len(text)))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of a task's documents; the text goes on only where no smaller id with it was met here."""
    trie = RadixTrie()
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(2)
        lengths = pc.utf8_length(texts).to_pylist()
        raw = texts.cast(pa.binary()).to_pylist()
        masks = [text_mask(t, n) for t, n in zip(raw, lengths)]
        ends = [None if i is None else trie.insert(t, i) for i, t in zip(ids, raw)]
        copies = np.array([e is not None and e.least < i for i, e in zip(ids, ends)], bool)
        open_ = pa.array([e is not None for e in ends], pa.bool_())
        text = pc.if_else(pc.and_(open_, pa.array(~copies)), texts, None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.array(masks, np.int32) | COPY * copies.astype(np.int32)), text],
            ["id", "part", "mask", "text"])
        if trie.size > TRIE_BYTES:
            trie = RadixTrie()


def _copies_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks copies among texts that come ordered by ``place``, which equal texts share."""

    def marked(held: list) -> pa.RecordBatch:
        ids, parts, masks, ends = zip(*held)
        masks = [m | COPY * (e.least < i) for i, m, e in zip(ids, masks, ends)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.string()), pa.array(masks, pa.int32())],
                                          ["id", "part", "mask"])

    trie, held, last = RadixTrie(), [], None
    for batch in batches:
        for i, part, mask, text, place in zip(*(c.to_pylist() for c in batch.columns[:3]),
                                              batch.column(3).cast(pa.binary()).to_pylist(), batch.column(4).to_pylist()):
            if place != last and (trie.size > TRIE_BYTES or len(held) >= 1 << 16):
                yield marked(held)
                trie, held = RadixTrie(), []
            held.append((i, part, mask, trie.insert(text, i)))
            last = place
    if held:
        yield marked(held)


def filter_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(id, part, mask): the filters that each document fails, as bits in the order of ``FILTERS``.

    A null text is an empty one, a null part an empty string.  Rows without an
    id are no copies and have none; rows that share an id aren't copies of each other.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), blank(part_col).alias("part"), blank(text_col).alias("text"))
    checked = cut_lineage(narrow.mapInArrow(_first_copies, "id long, part string, mask int, text string"))
    place = F.xxhash64("text")
    dealt = checked.where("text IS NOT NULL").withColumns({"start": F.left("text", F.lit(RANGE_CHARACTERS)), "place": place})
    dealt = dealt.repartitionByRange("start", "place").sortWithinPartitions("start", "place")
    found = dealt.select("id", "part", "mask", "text", "place").mapInArrow(_copies_in_range, "id long, part string, mask int")
    return checked.where("text IS NULL").select("id", "part", "mask").unionByName(found)


def filter_steps(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """What each step of each order does to each mask: a table of fixed size."""
    bits, rows = {f: 1 << i for i, f in enumerate(filters)}, []
    for order in permutations(filters):
        before = 0
        for step, bit in enumerate((bits[f] for f in order), 1):
            for mask in range(1 << len(filters)):
                fails, gone = bool(mask & bit), bool(mask & before)
                rows.append((mask, "".join(order), step, not mask & (before | bit), fails and not gone, fails and gone, mask == bit, fails))
            before |= bit
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, kept boolean, removed boolean, redundant boolean, "
                                       "alone boolean, fails boolean")


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    Counts documents kept so far, removed by this step, and failing its filter
    but removed earlier (``redundant``); those that fail no other filter
    (``unique_fails``); the good and toxic ones (by ``labels``) among the
    removed; and the filter's removals summed over all orders (``shapley``).

    Every row of ``docs`` counts, repeated ones each.  A document without a
    label is neither good nor toxic.  An empty table gives an empty result.
    """
    marks = labels.groupBy(F.col(id_col).cast("long").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    masks = filter_masks(docs, id_col, text_col, part_col)
    cells = masks.join(marks, F.col("id") == F.col("labelled"), "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    total = lambda when, n="n": F.sum(F.when(F.col(when), F.col(n)).otherwise(0))
    orders = int(np.prod(range(1, len(FILTERS) + 1)))
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.expr(f"CASE WHEN fails THEN n * {orders} DIV bit_count(mask) ELSE 0 END")
    steps = filter_steps(docs.sparkSession)
    return cells.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", "n_good").alias("good_lost"),
        total("removed", "n_toxic").alias("toxic_lost"), F.sum(share).alias("shapley"))
