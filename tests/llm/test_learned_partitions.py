"""Learned partitions: recall and scores against comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import learned_partitions as L

SCHEMA = "vec_id long, embedding array<float>, id long, vector string, part int, query int"


def search(spark, rows, every=10, **options):
    table = spark.createDataFrame([(i, v, 1, "x", 2, 3) for i, v in rows], SCHEMA)
    found = {}
    for r in L.nearest_by_cosine(table, F.col("vec_id") % every == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def brute(rows, every=10, k=5):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    cosine = lambda a, b: float(a @ b / np.sqrt((a @ a) * (b @ b)))
    out = {}
    for i, q in good:
        if i % every == 0:
            near = sorted((-round(cosine(q, v), 12), j) for j, v in good if j != i and len(v) == len(q))[:k]
            out[i] = [(r, j, -s) for r, (s, j) in enumerate(near, 1)]
    return {i: near for i, near in out.items() if near}


def same(found, expected):
    assert found.keys() == expected.keys()
    for i, near in found.items():
        assert [n[:2] for n in near] == [n[:2] for n in expected[i]]
        assert np.allclose([n[2] for n in near], [n[2] for n in expected[i]], atol=1e-12)


def test_small_tables_are_searched_exactly_with_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(150, 6)))]
    rows += [(200 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0]) for i in range(60)]  # more copies than neighbours
    rows += [(300, [2.0, 4.0, 6.0, 0.0, 0.0, 2.0]), (310, None), (320, []), (330, [0.0] * 6), (340, [1.0, None] * 3), (350, [float("nan")] * 6),
             (360, [float("inf")] * 6), (370, [1.0, 2.0]), (371, [1.0, 3.0]), (380, [1.0]), (390, [1e30] * 6), (None, [1.0] * 6)]
    same(search(spark, rows), brute(rows))
    assert search(spark, []) == {}


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_over_learned_partitions(spark, clustered):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 12))
    if clustered:
        points = 0.3 * points + rng.normal(size=(40, 12))[rng.integers(0, 40, 6000)]
    points[4000:] = points[17]  # a third of all rows is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    found = search(spark, rows, 50, sample_rows=2000, partition_rows=250)
    expected = brute(rows, 50)
    hits = [len({n[1] for n in found[i]} & {n[1] for n in near}) for i, near in expected.items() if i < 4000]
    assert np.mean(hits) / 5 >= 0.9
    for i in (4000, 4050, 5950):
        assert [n[1] for n in found[i]] == [n[1] for n in expected[i]]


def test_partitions_are_balanced_and_keep_neighbours():
    rng = np.random.default_rng(2)
    points = L.unit(0.2 * rng.normal(size=(1200, 8)) + rng.normal(size=(30, 8))[rng.integers(0, 30, 1200)])
    graph = L.neighbour_graph(points, 8)
    placed = L.partition_graph(points, graph, 6)
    assert np.bincount(placed, minlength=6).max() <= 210
    assert (placed[graph] == placed[:, None]).mean() > 0.8
    assert (L.fit_router(points, placed, graph, 6).scores(points).argmax(axis=1) == placed).mean() > 0.8
