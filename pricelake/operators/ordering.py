"""Consecutive numbering and running totals within groups of any size.

``row_number()`` over ``partitionBy(g)`` sorts each whole group in a single
task, and an unpartitioned window moves every row into one.  Here rows are
range-partitioned on (group, order), so a group holding a large share of all
rows is split across several ranges.  The ranges are written once: each range
numbers its own rows, and prefix sums of the (range, group) totals, taken from
the same written layout, supply each range's offset.  The result is exactly
the 1..n numbering of ``row_number()``; ``order`` must be a total order within
a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import cut_lineage


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over all shuffle partitions.

    Narrow rows compress well, so partitions merged by their bytes would hold
    many millions of them; a fixed number of partitions is never merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def grouped_row_number(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    name: str = "rn",
    num_ranges: int | None = None,
    running: dict[str, str] | None = None,
    within: dict[str, list[str]] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name`` = row_number() over (partition by ``partition`` order by ``order``).

    ``running`` maps new column names to bigint columns; each new column holds
    the sum of that column over the rows before this one in its group.
    ``within`` maps new column names to columns that split the groups further;
    each new column numbers the rows that agree in these, from the same layout.
    With ``few_groups`` (some hundred thousand at most, however many rows) the
    ranges' offsets are sent to every task, so rows are shuffled once after the
    layout instead of twice for each numbering.
    """
    running = running or {}
    if num_ranges is None:
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    layout = cut_lineage(
        df.repartitionByRange(num_ranges, *[F.col(c) for c in partition], *order)
        .withColumn("_range", F.spark_partition_id())
    )
    numbered = layout
    for i, (new, keys) in enumerate({name: partition, **{n: [*partition, *cols] for n, cols in (within or {}).items()}}.items()):
        numbered = _numbered(numbered, layout, keys, order, new, {} if i else running, few_groups)
    return numbered.select(*df.columns, name, *running, *(within or {}))


def _numbered(rows: DataFrame, layout: DataFrame, partition: list[str], order: list[Column], name: str,
              running: dict[str, str], few_groups: bool) -> DataFrame:
    """``rows`` of the written ``layout`` with their numbers and running totals within ``partition``."""
    in_range = Window.partitionBy("_range", *partition).orderBy(*order)
    local = rows.withColumn("_local", F.row_number().over(in_range))
    for new, col in running.items():
        before = F.sum(col).over(in_range.rowsBetween(Window.unboundedPreceding, -1))
        local = local.withColumn(new, F.coalesce(before, F.lit(0)).cast("bigint"))

    # One row per (range, group): at most groups + ranges rows for groups that
    # follow the ranges' order, and their parts for groups split further.
    keys = [f"_key{i}" for i in range(len(partition))]
    totals = {"_rows": F.count("*")} | {f"_sum_{new}": F.sum(col) for new, col in running.items()}
    sizes = layout.groupBy(F.col("_range").alias("_in"), *[F.col(c).alias(k) for c, k in zip(partition, keys)]).agg(
        *[total.alias(column) for column, total in totals.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_in", *keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in totals]
    )
    same = F.col("_range") == F.col("_in")
    for c, k in zip(partition, keys):
        same = same & F.col(c).eqNullSafe(F.col(k))
    return (
        local.join(F.broadcast(offsets) if few_groups else offsets, same)
        .withColumn(name, (F.col("_rows") + F.col("_local")).cast("bigint"))
        .withColumns({new: (F.col(new) + F.col(f"_sum_{new}")).cast("bigint") for new in running})
        .drop("_local", "_in", *keys, *totals)
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "seq", num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based column ``name`` numbering all rows by ``order``."""
    return grouped_row_number(df, [], order, name, num_ranges)
