"""Exact top-k inner-product search with a ball tree per shard.

Vectors are dealt into shards of bounded size.  Each shard's ball tree is built
once and stored in the shared folder; queries then go to the trees in blocks,
and no vector travels again.  A query first enters the child with the higher
upper bound on the inner product and skips nodes that cannot beat its current
k-th score.  That score is shared: one shard is searched first, and its k-th
scores are the bar at which all others start.
"""

from __future__ import annotations

import math
import os
import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shared import mounted_folder

TOP_K = 10
SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
LEAF_ROWS = 128
_EXACT = 2.0**53
_LOWEST = np.iinfo(np.int64).min


class BallTree:
    """Balls over the rows of ``points``; leaves hold at most ``leaf_rows`` rows."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.leaf_rows, self.nodes = points, leaf_rows, []
        self._add(np.arange(len(points)))

    def _add(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        center = points.mean(axis=0)
        away = np.sqrt(((points - center) ** 2).sum(axis=1))
        node = len(self.nodes)
        self.nodes.append([center, away.max(), rows, None])
        if len(rows) > self.leaf_rows:
            # Split at the median along the line between two far points.
            one = points[away.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (one - other), kind="stable")
            half = len(rows) // 2
            self.nodes[node][3] = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        return node


def _whole(flat: np.ndarray, dim: int, scale: int) -> np.ndarray:
    return np.floor(flat.astype(np.float64) * scale).reshape(-1, dim)


def search_tree(ids: np.ndarray, tree: BallTree, query_ids: np.ndarray, queries: np.ndarray,
                bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best (scores, ids) of at least its ``bar`` among the
    tree's integer points of other ids; unused places hold the lowest integer."""
    points = tree.points
    scores = np.full((len(queries), k), _LOWEST, np.int64)
    found = np.zeros((len(queries), k), np.int64)
    worst = bar.copy()
    length = np.sqrt((queries**2).sum(axis=1))
    largest = np.abs(points).max(initial=0.0) * np.abs(queries).max(initial=0.0) * max(1, points.shape[1])

    def bound(node: int, active: np.ndarray) -> np.ndarray:
        center, radius = tree.nodes[node][:2]
        return (queries[active] @ center + length[active] * radius) + (0.5 + 1e-9 * largest)

    def products(active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if largest < _EXACT:
            return (queries[active] @ points[rows].T).astype(np.int64)
        whole = np.frompyfunc(int, 1, 1)  # beyond exact doubles: Python integers, held within 64 bits
        exact = whole(queries[active]) @ whole(points[rows]).T
        return np.clip(exact, _LOWEST + 1, 2**63 - 1).astype(np.int64)

    def visit(node: int, active: np.ndarray) -> None:
        active = active[bound(node, active) >= worst[active]]
        if not len(active):
            return
        rows, children = tree.nodes[node][2:]
        if children is None:
            got = products(active, rows)
            got[(query_ids[active][:, None] == ids[rows][None, :]) | (got < worst[active][:, None])] = _LOWEST
            hit = (got > _LOWEST).any(axis=1)
            active, got = active[hit], got[hit]
            got = np.concatenate([scores[active], got], axis=1)
            who = np.concatenate([found[active], np.broadcast_to(ids[rows], (len(active), len(rows)))], axis=1)
            # ~x reverses the order of integers without overflow.
            best = np.lexsort((who, ~got), axis=1)[:, :k]
            scores[active] = np.take_along_axis(got, best, axis=1)
            found[active] = np.take_along_axis(who, best, axis=1)
            worst[active] = np.maximum(worst[active], scores[active, k - 1])
            return
        first, second = children
        higher = bound(first, active) >= bound(second, active)
        visit(first, active[higher])
        visit(second, active)
        visit(first, active[~higher])

    visit(0, np.arange(len(queries)))
    return scores, found


def _vectors(table: pa.Table, scale: int) -> np.ndarray:
    dim = table.column("dim")[0].as_py()
    if not dim:
        return np.zeros((table.num_rows, 0))
    return _whole(table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False), dim, scale)


def _tree_file(folder: str, table: pa.Table) -> str:
    return os.path.join(folder, "-".join(str(table.column(c)[0].as_py()) for c in ("dim", "shard")))


def _plant(folder: str, scale: int):
    """Store the ball tree of a shard; a task that runs again replaces the file."""

    def run(table: pa.Table) -> pa.Table:
        path = _tree_file(folder, table)
        draft = f"{path}.{TaskContext.get().taskAttemptId()}"
        with open(draft, "wb") as file:
            pickle.dump((table.column("id").to_numpy(), BallTree(_vectors(table, scale))), file, protocol=5)
        os.replace(draft, path)
        return pa.table({"vectors": pa.array([table.num_rows], pa.int64())})

    return run


@lru_cache(maxsize=2)
def _stored_tree(path: str) -> tuple[np.ndarray, BallTree]:
    with open(path, "rb") as file:
        return pickle.load(file)


def _search(folder: str, k: int, scale: int):
    def run(asked: pa.Table) -> pa.Table:
        path = _tree_file(folder, asked)
        if not os.path.exists(path):  # no vector of this dimension lies in the shard
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        query_ids, bar = asked.column("id").to_numpy(), asked.column("bar").fill_null(_LOWEST).to_numpy()
        scores, found = search_tree(*_stored_tree(path), query_ids, _vectors(asked, scale), bar, k)
        q, place = np.nonzero(scores > _LOWEST)
        return pa.table({"query_id": query_ids[q], "vec_id": found[q, place], "score": scores[q, place]})

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                       k: int = TOP_K, scale: int = 1024, shard_rows: int = SHARD_ROWS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the largest inner product for each query row.

    ``is_query`` is a condition on ``id_col``.  Components become
    ``floor(scale * x)``, so scores are exact integers; ties go to the smaller
    id.  Candidates are all rows of the query's dimension with another id.

    Returns query_id, rank (from 1), vec_id and score.  Vectors that are null
    or hold null or non-finite components, and rows without an id, take no
    part.  Repeated candidate rows count each; a repeated query id is answered
    once, for its smallest vector.  An empty table gives an empty result, and
    scores beyond 64 bits are held at their limit.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    wanted = usable.where(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    wanted = wanted.groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, math.ceil(usable.count() / shard_rows))
    blocks = max(1, math.ceil(wanted.count() / block_rows))

    dim = F.size("vector").alias("dim")
    dealt = usable.select(dim, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "vector")
    asked = wanted.select(dim, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")

    folder = mounted_folder(vectors.sparkSession, "ball_trees")
    planted = dealt.groupBy("dim", "shard").applyInArrow(_plant(folder, scale), "vectors long")
    planted.agg(F.sum("vectors")).collect()  # one row; the trees stay in their files

    def search(queries: DataFrame, shard_count: int) -> DataFrame:
        each_shard = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1))))
        found = each_shard.groupBy("dim", "shard", "block").applyInArrow(
            _search(folder, k, scale), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    start = asked.withColumn("bar", F.lit(None).cast("long"))
    if shards > 1:
        first = search(start, 1).where(F.col("rank") == k)
        start = asked.join(first.select(F.col("query_id").alias("id"), F.col("score").alias("bar")), "id", "left")
    return search(start, shards).select("query_id", "rank", "vec_id", "score")
