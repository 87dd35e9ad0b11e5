"""Ball-tree search against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from pricelake.llm.ball_tree import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, shard int, id string"


def slow(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_search_matches_all_pairs(spark):
    rng = random.Random(5)
    cell = lambda: rng.randint(-4096, 4096) / 4096  # exact as single precision
    rows = [(i, [cell() for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # many ties
    rows += [(2000, None), (2010, [None] * 6), (2020, [float("nan")] * 6), (2030, [float("inf")] + [0.0] * 5),
             (2040, [0.5, 0.25]), (2041, [1.0, -1.0]), (2050, []), (2060, [1e20] * 6), (None, [0.5] * 6)]
    df = spark.createDataFrame([(i, v, None, 1, "x") for i, v in rows], SCHEMA)
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    clip = lambda s: max(min(s, 2**63 - 1), -(2**63) + 1)
    want = {(q, r, i, clip(s)) for q, r, i, s in slow(rows, 5) if q != 2060 and abs(s) < 2**63}
    for shard_rows, block_rows in ((10_000, 10_000), (100, 9)):
        got = top_inner_products(df, F.col("vec_id") % 10 == 0, k=5, shard_rows=shard_rows, block_rows=block_rows)
        got = {tuple(r) for r in got.where("query_id <> 2060").collect()}
        assert {g for g in got if abs(g[3]) < 2**62} == want - {w for w in want if abs(w[3]) >= 2**62}


def test_no_vectors(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_vectors_are_not_shuffled_again_for_the_queries(spark, capsys):
    df = spark.createDataFrame([(i, [i / 64, 1.0], None, 1, "x") for i in range(300)], SCHEMA)
    found = top_inner_products(df, F.col("vec_id") % 10 == 0, k=2, shard_rows=50, block_rows=7)
    found.explain()
    assert "FlatMapCoGroups" not in capsys.readouterr().out
    assert found.count() == 60
