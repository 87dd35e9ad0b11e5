"""Winnowed overlap against a search for every window."""

import random
import re

from pyspark.sql import functions as F

from pricelake.llm.decontamination import benchmark_overlap, drop_contaminated, over_runs


def slow(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, said in items:
        said = words(said)
        n = min(13, len(said))
        for i in range(len(said) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == said[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(doc)


def test_matches_every_window(spark, make_docs):
    rng = random.Random(8)
    vocabulary = ["the", "of", "é1", "Zug", "a", "ÉTÉ", "x", "42", "wo"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, some(n)) for i, n in enumerate([14, 13, 30, 40, 12, 5, 2, 0, 60, 13])]
    items.append((10, items[3][1][5:25]))
    texts = [None, "", "...", "the of"]
    for _ in range(50):
        words = some(rng.choice([5, 20, 90, 300]))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(items)[1]
            a = rng.randint(0, max(0, len(part) - 11))
            at = rng.randint(0, len(words))
            words[at:at] = part[a : a + rng.choice([11, 12, 13, 14, 50])]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    texts += ["same " * 40, " ".join(items[2][1] * 3), " ".join(items[2][1] * 3)]
    bench = [(i, " ".join(w)) for i, w in items] + [(11, "same " * 20), (12, None), (None, "the of"), (3, " ".join(items[3][1]))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in bench], "item_id long, text string, doc_id string")
    docs = make_docs(list(enumerate(texts)))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in benchmark_overlap(docs, benchmark).collect()}
    known = [b for b in bench if b[0] is not None]
    assert got == {i: slow(t, known) for i, t in enumerate(texts)}
    kept = {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, g in got.items() if not g[3]}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = benchmark_overlap(make_docs([(1, "one two"), (1, "one two"), (None, "x")]), none).collect()
    assert [(r["n_words"], r["n_hit"], r["contaminated"]) for r in rows if r["doc_id"]] == [(2, 0, False)] * 2 and len(rows) == 3
    assert benchmark_overlap(make_docs([(1, "a")]).where(F.lit(False)), none).count() == 0


def test_every_run_is_joined(spark):
    df = spark.createDataFrame([([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5],), ([7, 1],), ([],)], "x array<long>")
    for run in (1, 2, 3, 6, 8, 13):
        got = [(r["x"], r["sums"]) for r in over_runs(df, "x", "sums", run, lambda a, b: a + b).collect()]
        assert all(sums == [sum(x[i : i + run]) for i in range(len(x) - run + 1)] for x, sums in got)
