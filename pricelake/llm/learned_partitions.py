"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample of the vectors is cut into balanced
partitions that keep neighbours together, and a softmax classifier learns in
which partitions a vector's neighbours lie.  It then places every vector of the
table in one partition, and sends each query to the most probable ones, whose
vectors are compared exactly.  How many partitions a query visits is measured:
queries of a second sample are answered by comparison with all vectors, and
enough partitions are visited to find the wanted share of their neighbours.

Partitions are stored once, as files in the shared folder that workers map.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shared import mounted_folder
from pricelake.session import cut_lineage

NEIGHBOURS = 5
WANTED_RECALL = 0.96
SAMPLE_ROWS = 8_192  # vectors that the partitions are learned from
MEASURED_QUERIES = 256  # queries that the number of visited partitions is measured on
PARTITION_ROWS = 4_096  # as long as the sample allows as many partitions
SAMPLE_ROWS_PER_PARTITION = 64
GRAPH_NEIGHBOURS = 16
PIECE_ROWS = 16_384  # a larger partition is stored in pieces
_QUERIES_AT_ONCE = 512
_NEAR = 1e-9  # far above the rounding of a cosine


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every unit row."""
    k = min(k, len(points) - 1)
    near = np.empty((len(points), k), np.int64)
    for first in range(0, len(points), 1024):
        scores = points[first : first + 1024] @ points.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        near[first : first + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def within_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """The best-scored partition of every row that has room; the highest scores go first."""
    choice = np.argsort(-scores, axis=1, kind="stable")
    placed, free = np.empty(len(scores), np.int64), np.full(scores.shape[1], capacity)
    waiting, tried = np.arange(len(scores)), np.zeros(len(scores), np.int64)
    while len(waiting):
        wanted, refused = choice[waiting, tried[waiting]], []
        for part in np.unique(wanted):
            rows = waiting[wanted == part]
            rows = rows[np.argsort(-scores[rows, part], kind="stable")]
            placed[rows[: free[part]]] = part
            refused.append(rows[free[part] :])
            free[part] -= min(free[part], len(rows))
        waiting = np.concatenate(refused)
        tried[waiting] += 1
    return placed


def partition_graph(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Balanced partitions of the graph's nodes that cut few of its edges.

    Nodes start with the nearest of ``parts`` centres; in each round they move
    to where most of their neighbours are, as far as there is room.
    """
    capacity = math.ceil(1.05 * len(points) / parts)
    centres = points[np.random.default_rng(0).choice(len(points), parts, replace=False)]
    for _ in range(rounds):
        placed = within_capacity(points @ centres.T, capacity)
        centres = np.stack([points[placed == p].mean(axis=0) if (placed == p).any() else centres[p] for p in range(parts)])
    nodes = np.repeat(np.arange(len(points)), graph.shape[1])
    for _ in range(rounds):
        links = np.bincount(nodes * parts + placed[graph].ravel(), minlength=len(points) * parts)
        links += np.bincount(graph.ravel() * parts + placed[nodes], minlength=len(points) * parts)
        held = links.reshape(-1, parts).astype(float)
        held[np.arange(len(points)), placed] += 0.5
        placed = within_capacity(held, capacity)
    return placed


@dataclass
class Router:
    """A softmax classifier of unit vectors; scores order the partitions."""

    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, points: np.ndarray) -> np.ndarray:
        return points @ self.weights + self.offsets


def fit_router(points: np.ndarray, placed: np.ndarray, graph: np.ndarray, parts: int, epochs: int = 25) -> Router:
    """Learn the share of each row's neighbourhood in every partition (Adam on the cross entropy)."""
    wanted = np.bincount(np.repeat(np.arange(len(points)), graph.shape[1]) * parts + placed[graph].ravel(),
                         minlength=len(points) * parts).reshape(-1, parts).astype(float)
    wanted[np.arange(len(points)), placed] += 1
    wanted /= wanted.sum(axis=1, keepdims=True)
    x = np.column_stack([points * np.sqrt(points.shape[1]), np.ones(len(points))])
    theta, mean, square = np.zeros((3, x.shape[1], parts))
    random, step = np.random.default_rng(0), 0
    for epoch in range(epochs):
        order = random.permutation(len(x))
        for first in range(0, len(x), 256):
            rows, step = order[first : first + 256], step + 1
            odds = x[rows] @ theta
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            slope = x[rows].T @ (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            theta -= 0.01 * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Router(theta[:-1] * np.sqrt(points.shape[1]), theta[-1])


def learn_partitions(vectors: np.ndarray, parts: int) -> Router:
    points = unit(vectors)
    graph = neighbour_graph(points, GRAPH_NEIGHBOURS)
    return fit_router(points, partition_graph(points, graph, parts), graph, parts)


def nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, cosine) of each query's k nearest points, and of points that tie with the last.

    The matrix product only finds them; their cosines are then computed pair by
    pair, so that equal vectors get equal ones wherever they lie.
    """
    found = []
    points = unit(points)
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        some = unit(queries[first : first + _QUERIES_AT_ONCE])
        scores = some @ points.T
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(points) else np.full(len(some), -np.inf)
        q, p = np.nonzero(scores >= least[:, None] - _NEAR)
        found.append((q + first, ids[p], (some[q] * points[p]).sum(axis=1)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query's rows (query, vec_id, score)."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _visits(candidates: DataFrame, asked: DataFrame, router: Router, dim: int, k: int, recall: float) -> int:
    """How many partitions a query must visit for the wanted recall, by comparison with all vectors."""
    sample = asked.orderBy(F.xxhash64("id", F.lit(1))).limit(MEASURED_QUERIES).collect()
    queries = np.array([r["vector"] for r in sample], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(1), dim)
                q, ids, scores = nearest(queries, np.arange(len(points)), points, k)
                part = router.scores(unit(points)).argmax(axis=1)
                order = np.argsort(-router.scores(unit(queries)), axis=1)
                visit = np.argsort(order, axis=1)[q, part[ids]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q), batch.column(0).take(pa.array(ids)), pa.array(scores), pa.array(visit)],
                    ["query", "vec_id", "score", "visit"])

    found = candidates.select("id", "vector").mapInArrow(run, "query long, vec_id long, score double, visit long")
    # The nearest of all is mostly the query itself, which every visit finds.
    counts = {r["visit"]: r["n"] for r in _best(found, k).where("place > 1").groupBy("visit").agg(F.count("*").alias("n")).collect()}
    reached, visits = 0, 0
    while visits < len(router.offsets) and reached < recall * sum(counts.values()):
        reached += counts.get(visits, 0)
        visits += 1
    return max(visits, 1)


def _store(folder: str, dim: int):
    """Write the vectors of each (part, piece), which come in a row, to a file of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            part, piece = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (piece[1:] != piece[:-1])]) if len(part) else []
            for a, b in zip(starts, [*starts[1:], len(part)]):
                path = os.path.join(folder, f"{part[a]}-{piece[a]}-{TaskContext.get().taskAttemptId()}")
                with open(path + ".ids", "ab") as ids, open(path + ".vectors", "ab") as vectors:
                    ids.write(batch.column(2)[a:b].to_numpy().tobytes())
                    vectors.write(_matrix(batch.column(3)[a:b], dim).tobytes())
                seen[path] = int(part[a])
        yield pa.RecordBatch.from_arrays([pa.array(list(seen.values()), pa.int32()), pa.array(list(seen), pa.string())], ["part", "path"])

    return run


def _search(dim: int, k: int):
    """Compare queries with the stored pieces of the partition that they visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = np.array(batch.column(0).to_pylist(), object)
            for path in sorted(set(paths)):
                mine = np.flatnonzero(paths == path)
                ids = np.fromfile(path + ".ids", np.int64)
                points = np.memmap(path + ".vectors", np.float64, "r").reshape(-1, dim)
                asked = batch.take(pa.array(mine))
                q, found, scores = nearest(_matrix(asked.column(2), dim), ids, points, k)
                yield _rows(asked.column(1).to_numpy()[q], found, scores)

    return run


def _nearest_of_dimension(candidates: DataFrame, asked: DataFrame, dim: int, k: int, recall: float, sample_rows: int,
                          partition_rows: int) -> DataFrame:
    """(query, vec_id, score) of the k nearest found for every row of ``asked``."""
    spark = candidates.sparkSession
    rows = candidates.count()
    parts = max(1, min(math.ceil(rows / partition_rows), min(rows, sample_rows) // SAMPLE_ROWS_PER_PARTITION))
    visits, router = 1, Router(np.zeros((dim, 1)), np.zeros(1))
    if parts > 1:
        sample = candidates.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
        router = learn_partitions(_matrix(sample.column(0).combine_chunks(), dim), parts)
        visits = _visits(candidates, asked, router, dim, k, recall)

    def route(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                order = np.argsort(-router.scores(unit(_matrix(batch.column(1), dim))), axis=1)[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(order.ravel().astype(np.int32)), count).cast(pa.list_(pa.int32()))],
                    ["id", "vector", "parts"])

        return run

    routed = "id long, vector array<double>, parts array<int>"
    placed = candidates.select("id", "vector").mapInArrow(route(1), routed).select(F.col("parts")[0].alias("part"), "id", "vector")
    placed = cut_lineage(placed)
    sizes = placed.groupBy("part").count().collect()  # one row per partition
    pieces = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r["part"], math.ceil(r["count"] / PIECE_ROWS))]), F.col("part"))
    piece = F.pmod(F.xxhash64("id"), pieces).cast("int")
    stored = cut_lineage(placed.select("part", piece.alias("piece"), "id", "vector").repartition("part", "piece")
                         .sortWithinPartitions("part", "piece").mapInArrow(_store(mounted_folder(spark, "partitions"), dim), "part int, path string"))
    visiting = asked.select("id", "vector").mapInArrow(route(visits), routed).select("id", "vector", F.explode("parts").alias("part"))
    # Every piece of a partition is searched; its queries are spread over tasks.
    meeting = visiting.join(stored, "part").select("path", "id", "vector")
    spread = F.pmod(F.xxhash64("id"), F.lit(max(1, asked.count() * visits // (parts * 8 * _QUERIES_AT_ONCE)))).cast("int")
    return _best(meeting.repartition("path", spread).sortWithinPartitions("path").mapInArrow(
        _search(dim, k), "query long, vec_id long, score double"), k)


def nearest_by_cosine(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                      k: int = NEIGHBOURS, recall: float = WANTED_RECALL, sample_rows: int = SAMPLE_ROWS,
                      partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """The k nearest vectors found for each query row, by largest cosine.

    ``is_query`` is a condition on ``id_col``.  Candidates are all rows of the
    query's dimension with another id, and ``recall`` is the share of the true
    neighbours to find.  Every row is indexed; only learning uses a sample of
    at most ``sample_rows``.  A table too small for two partitions is searched
    in full.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id.  Vectors that are null, zero or hold null or non-finite components, and
    rows without an id, take no part.  Of equal vectors, only the k + 1 smallest
    ids can be among the nearest, so only these are compared.  Repeated
    candidate rows count once; a repeated query id is answered once, for its
    smallest vector.  An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = lambda df: df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = rows(usable).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    candidates = cut_lineage(candidates.select("vector", "id").distinct())
    queries = cut_lineage(rows(usable.where(is_query)).groupBy("id").agg(F.min("vector").alias("vector")))
    # Equal query vectors are searched for once.
    asked = cut_lineage(queries.groupBy("vector").agg(F.min("id").alias("id")))

    found = None
    for dim in sorted(r[0] for r in asked.select(F.size("vector")).distinct().collect()):
        same = F.size("vector") == dim
        mine = _nearest_of_dimension(candidates.where(same), asked.where(same), dim, k + 1, recall, sample_rows, partition_rows)
        found = mine if found is None else found.unionByName(mine)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = found.groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))  # k + 1 each
    meant = queries.join(asked.select(F.col("id").alias("query"), F.col("vector").alias("asked")), F.col("vector") == F.col("asked"))
    each = meant.select(F.col("id").alias("query_id"), "query").join(lists, "query").select("query_id", F.inline("near"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.where(F.col("vec_id") != F.col("query_id")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
