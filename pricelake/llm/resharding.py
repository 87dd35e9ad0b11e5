"""Resharding by minimum-cost flow: equal bytes per shard, fewest bytes moved.

The flow runs from the old shards' sizes to the new capacities.  A byte that
stays in its shard costs nothing, a moved byte costs one, so the cheapest flow
names the transfers that move the fewest bytes.  Documents are then cut to the
transfers: within an old shard they are ordered by size, largest first, and
each transfer takes a contiguous block.  The largest documents stay, and
blocks end between small ones, which keeps the new sizes near equal.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.ordering import grouped_row_number
from pricelake.session import release, scratch_folder, write_scratch


def cheapest_flow(edges: list[tuple[object, object, int, int]], source: object, sink: object) -> list[int]:
    """Flow on each (from, to, capacity, cost) edge of a maximum flow of least cost.

    Successive shortest paths; the graph has a few edges per shard.
    """
    ends, room, cost, out = [], [], [], {}
    for a, b, capacity, price in edges:
        for tail, head, free, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(tail, []).append(len(ends))
            ends.append(head)
            room.append(free)
            cost.append(c)
    while True:
        dist, via, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in out.get(node, []):
                if room[e] and dist[node] + cost[e] < dist.get(ends[e], float("inf")):
                    dist[ends[e]], via[ends[e]] = dist[node] + cost[e], e
                    queue.append(ends[e])
        if sink not in dist:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        push = min(room[e] for e in path)
        for e in path:
            room[e] -= push
            room[e ^ 1] += push


def plan_transfers(old: dict[object, int], capacities: list[int]) -> list[tuple[object, int, int]]:
    """(old shard, new shard, bytes) of the cheapest flow, staying bytes first.

    Old shards named by a number below the count of new ones keep that place;
    other old shards are dissolved.  Moved bytes meet in a pool, which keeps
    the graph small, and are matched in order of the shards.
    """
    new = range(len(capacities))
    edges = [("from", ("old", s), size, 0) for s, size in old.items()]
    edges += [(("new", t), "to", capacity, 0) for t, capacity in enumerate(capacities)]
    stays = [s for s in old if s in new]
    edges += [(("old", s), ("new", s), old[s], 0) for s in stays]
    edges += [(("old", s), "pool", old[s], 1) for s in old]
    edges += [("pool", ("new", t), capacity, 0) for t, capacity in enumerate(capacities)]
    flow = {e[:2]: f for e, f in zip(edges, cheapest_flow(edges, "from", "to"))}
    plan = [(s, s, flow[("old", s), ("new", s)]) for s in stays]
    takers = deque([t, flow["pool", ("new", t)]] for t in new)
    for s in old:
        left = flow[("old", s), "pool"]
        while left:
            if not takers[0][1]:
                takers.popleft()
                continue
            part = min(left, takers[0][1])
            plan.append((s, takers[0][0], part))
            takers[0][1] -= part
            left -= part
    return [p for p in plan if p[2]]


def text_bytes(text: Column) -> Column:
    """Size of a row: UTF-8 bytes of its text (null: none) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long")


def assign_shards(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> tuple[DataFrame, list[tuple[int | None, int, int]]]:
    """``docs`` with a column ``shard`` (0 to shards - 1), and the transfers made.

    ``old_shard`` gives the integer shard a row lies in now (null: a shard of
    its own).  Only sizes and ids are shuffled to find where blocks start; the
    starts, at most one per transfer, are then looked up for each row.  Rows
    that agree in old shard, size and id go together.  An empty table has no
    transfers.
    """
    size = text_bytes(F.col(text_col))
    narrow = docs.select(old_shard.cast("long").alias("old"), (-size).alias("neg"), size.alias("size"),
                         F.col(id_col).cast("long").alias("id"))
    held = {r["old"]: r["size"] for r in narrow.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    total = sum(held.values())
    plan = plan_transfers(held, [total // shards + (i < total % shards) for i in range(shards)])

    spark, rows, at = docs.sparkSession, [], {}
    for old, new, moved in plan:
        start = at.get(old, 0)
        rows.append((old, new, start, start + moved))
        at[old] = start + moved
    blocks = spark.createDataFrame(rows, "b_old long, new int, lo long, hi long")
    placed = grouped_row_number(narrow, ["old"], [F.asc("neg"), F.asc("id")], "place", running={"before": "size"})
    middle = F.col("before") + F.floor(F.col("size") / 2)
    in_block = F.col("old").eqNullSafe(F.col("b_old")) & (middle >= F.col("lo")) & (middle < F.col("hi"))
    firsts = placed.join(F.broadcast(blocks), in_block).groupBy("old", "new").agg(
        F.min(F.struct("neg", "id")).alias("first"), F.min("place").alias("place")).collect()

    starts = sorted(firsts, key=lambda r: r["place"])
    cuts, ends = [], {}
    for r in reversed(starts):  # a block ends where the next one of its old shard starts
        first = (r["first"]["neg"], r["first"]["id"])
        cuts.append((r["old"], r["new"], first, ends.get(r["old"])))
        ends[r["old"]] = first
    key = "struct<neg: bigint, id: bigint>"
    table = spark.createDataFrame(cuts, f"c_old long, shard int, first {key}, next {key}")
    own = F.struct(F.col("_neg").alias("neg"), F.col("_id").alias("id"))
    held_by = F.col("_old").eqNullSafe(F.col("c_old")) & (own >= F.col("first")) & (
        F.col("next").isNull() | (own < F.col("next")))
    keyed = docs.drop("shard").withColumns(
        {"_old": old_shard.cast("long"), "_neg": -size, "_id": F.col(id_col).cast("long")})
    # One row per transfer: at most old plus new shards.
    out = keyed.join(F.broadcast(table), held_by).drop("_old", "_neg", "_id", "c_old", "first", "next")
    return out, plan


def rewrite_shards(assigned: DataFrame, transfers: list[tuple[int | None, int, int]], folder: str,
                   id_col: str = "doc_id", old_sizes: dict[int, int] | None = None) -> list[int]:
    """Write the shards whose rows changed to ``folder``/shard=N, ordered by id.

    ``old_sizes`` names the bytes of shards already stored; a shard that keeps
    all of them and receives none is left alone.  Returns the shards written.
    """
    keeps = {new for old, new, moved in transfers if old == new and (old_sizes or {}).get(old) == moved}
    changed = sorted({new for old, new, _ in transfers if old != new} | ({new for _, new, _ in transfers} - keeps))
    ranges = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (assigned.where(F.col("shard").isin(changed)).repartitionByRange(ranges, "shard", id_col)
     .sortWithinPartitions("shard", id_col).write.mode("overwrite").partitionBy("shard").parquet(folder))
    return changed


def reshard(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as equal shards and describe each stored row.

    Returns the id, size, text_crc32, shard and slot, the row's place in its
    shard by id from 0.  Null texts have no bytes (crc32 zero) and null ids
    come first.  Repeated rows keep a slot each.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                          old_shard.cast("long").alias("old"))
    assigned, transfers = assign_shards(columns, F.col("old"), shards, "id", "text")
    folder = scratch_folder(spark, "shards")
    rewrite_shards(assigned.drop("old"), transfers, folder, "id")
    stored = spark.read.schema("id long, text string, shard int").parquet(folder)
    described, narrow = write_scratch(stored.select(
        "id", text_bytes(F.col("text")).alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), "shard"))
    numbered = grouped_row_number(described, ["shard"], [F.asc("id"), F.asc("text_crc32"), F.asc("size")], "slot")
    release(narrow)
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
