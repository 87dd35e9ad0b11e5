"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import release, write_scratch


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of ``links``; root is the component's smallest node.

    Alternating star contraction: the large step hangs each node's larger
    neighbours on its smallest one, the small step its smaller neighbours.
    Both only need minima, which Spark combines before the shuffle, and joins
    whose large keys adaptive execution splits.  The number of rounds grows
    with the logarithm of the longest chain.  Each round is written to the
    shared folder, so a lost executor costs one round at most.  Null ends and
    self-links link nothing; an empty table gives an empty result.
    """
    edges = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
    )
    edges, folder = write_scratch(edges)
    seen = _signature(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        larger = (
            both.join(lowest, F.col("u") == F.col("node"))
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("node", "m").alias("v"))
            .distinct()
        )
        larger, between = write_scratch(larger)
        lowest = larger.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        smaller = (
            larger.join(lowest, F.col("u") == F.col("node"))
            .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select(F.col("e.u").alias("u"), F.col("e.m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        edges, after = write_scratch(smaller)
        release(folder, between)
        folder = after
        found = _signature(edges)
        if found == seen:
            break
        seen = found
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
