"""Watchlists to the requested symbol universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.columns import clean_symbol
from pricelake.operators.ordering import global_row_number


def union_watchlists(entries: DataFrame) -> DataFrame:
    """Distinct union of all lists in first-seen order.

    Entries are ordered by (list_id, position); each symbol keeps its first
    entry, ``seq`` numbers the first entries in that order and ``lists``
    counts the distinct lists holding the symbol.  No symbol filter applies.

    The per-symbol reduction is one hash aggregation; ``seq`` numbers the
    distinct symbols by range partitions, never in a single task.
    """
    clean = entries.select("list_id", "position", clean_symbol("symbol").alias("ticker")).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )
    firsts = clean.groupBy("ticker").agg(
        F.min(F.struct("list_id", "position")).alias("first"),
        F.count_distinct("list_id").alias("lists"),
    )
    flat = firsts.select(
        "ticker",
        F.col("first.list_id").alias("first_list_id"),
        F.col("first.position").alias("first_position"),
        F.col("lists").cast("bigint").alias("lists"),
    )
    numbered = global_row_number(flat, [F.col("first_list_id"), F.col("first_position"), F.col("ticker")])
    return numbered.select("ticker", "first_list_id", "first_position", "seq", "lists")


def watchlist_symbols(entries: DataFrame) -> DataFrame:
    """Just the distinct requested symbols (no ordering work)."""
    return (
        entries.select(clean_symbol("symbol").alias("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .distinct()
    )
