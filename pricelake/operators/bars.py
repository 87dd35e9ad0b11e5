"""Landed quotes to clean bars.

A delivery covers a date window, so one (symbol, session) arrives many
times; corrections re-send recent sessions with revised values.  The newest
delivery wins.  Copies of one (symbol, session) arrive in different
deliveries, and so in different files and tasks, so combining map-side
would cost a sort of every raw row for little reduction.  Instead raw rows
are hash-partitioned on (ticker, date) -- which also spreads a benchmark
symbol re-sent with every delivery over its sessions instead of one task --
and each key's few rows are compared against the maximum of the struct
(fetched_at, batch_id, open, high, low, close, volume).  Struct ordering puts
NULL fields first, which is the tie rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import bar_day, clean_symbol, nan_to_null, trading_date
from pricelake.schemas import OHLCV

LATEST_COLUMNS = ("ticker", "date", *OHLCV, "batch_id", "fetched_at")


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Clean symbol, bar day, NaN as NULL; keeps batch_id and fetched_at."""
    return quotes.select(
        "batch_id",
        clean_symbol("ticker").alias("ticker"),
        bar_day("ts").alias("date"),
        *[nan_to_null(c).alias(c) for c in OHLCV],
        "fetched_at",
    )


def has_any_value() -> Column:
    """True when at least one of the five bar values is present."""
    present = F.col(OHLCV[0]).isNotNull()
    for c in OHLCV[1:]:
        present = present | F.col(c).isNotNull()
    return present


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop rows whose five values are all missing; partial rows stay."""
    return bars.where(has_any_value())


def _version_struct() -> Column:
    return F.struct("fetched_at", "batch_id", *OHLCV)


def latest_bars(quotes: DataFrame, symbol_tasks: int | None = None) -> DataFrame:
    """One bar per (symbol, date): the newest delivery wins.

    Ties on fetched_at go to the greater batch_id, then to the values tuple
    that sorts last with NULLs first.  Values stay as delivered.  With
    ``symbol_tasks`` all rows of a symbol go to one of so many tasks, which
    saves windows over its history a further exchange, but suits only symbols
    that were not sent too often.
    """
    clean = drop_empty_bars(normalize_quotes(quotes))
    if symbol_tasks:
        clean = clean.repartition(symbol_tasks, "ticker")
    key = Window.partitionBy("ticker", "date")
    version = _version_struct()
    won = clean.withColumn("_best", F.max(version).over(key)).where(version == F.col("_best"))
    # Rows equal to the winner are exact repeats; keep one.  The frame is
    # already clustered on (ticker, date), so this adds no exchange.
    return won.select(*LATEST_COLUMNS).dropDuplicates(["ticker", "date"])


def as_of_bars(quotes: DataFrame, instant) -> DataFrame:
    """Bars as they were known before ``instant`` (no later corrections).

    ``instant`` is a timestamp column or an ISO text with zone, e.g.
    ``"2026-12-01T00:00:00Z"``.  The filter reaches the Parquet scan.
    """
    t = instant if isinstance(instant, Column) else F.lit(str(instant)).cast("timestamp")
    return latest_bars(quotes.where(F.col("fetched_at") < t))


def late_bar_revisions(quotes: DataFrame) -> DataFrame:
    """(symbol, date) pairs delivered with two or more distinct value tuples.

    first_* describe the oldest delivery (least fetched_at, then batch_id,
    then the tuple sorting first); last_* the winning one of latest_bars.
    One exchange on (ticker, date); every statistic is a window aggregate
    over that key's few rows.
    """
    clean = drop_empty_bars(normalize_quotes(quotes))
    key = Window.partitionBy("ticker", "date")
    version = _version_struct()
    stats = clean.select(
        "ticker",
        "date",
        F.size(F.collect_set(F.struct(*OHLCV)).over(key)).alias("versions"),
        F.min(version).over(key).alias("first"),
        F.max(version).over(key).alias("last"),
    )
    return (
        stats.where(F.col("versions") >= 2)
        .dropDuplicates(["ticker", "date"])
        .select(
            "ticker",
            "date",
            F.col("versions").cast("bigint").alias("versions"),
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            F.col("first.close").alias("first_close"),
            F.col("last.close").alias("last_close"),
        )
    )


def bars_in_window(bars: DataFrame, start, end) -> DataFrame:
    """Bars with start <= date < end (dates or date columns)."""
    s = start if isinstance(start, Column) else F.lit(start).cast("date")
    e = end if isinstance(end, Column) else F.lit(end).cast("date")
    return bars.where((F.col("date") >= s) & (F.col("date") < e))


def trading_days(quotes: DataFrame) -> DataFrame:
    """Per calendar day of ts: ISO weekday, trading date and row count."""
    days = quotes.select(bar_day("ts").alias("day")).groupBy("day").agg(F.count("*").alias("rows"))
    return days.select(
        "day",
        (F.weekday("day") + F.lit(1)).cast("int").alias("weekday"),
        trading_date("day").alias("trading_date"),
        "rows",
    )


def mark_defects(bars: DataFrame) -> DataFrame:
    """Add ``reasons``: why a clean bar can't be trusted; empty if it can.

    missing_price (any of the four prices is NULL), negative_volume and
    inverted (high below low), in this order.  A comparison with NULL is no
    defect, nor is a missing or zero volume.
    """
    no_price = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    reasons = F.array(
        F.when(no_price, F.lit("missing_price")),
        F.when(F.col("volume") < 0, F.lit("negative_volume")),
        F.when(F.col("high") < F.col("low"), F.lit("inverted")),
    )
    return bars.withColumn("reasons", F.array_compact(reasons))


def bar_gaps(quotes: DataFrame) -> DataFrame:
    """Longest runs of sessions that a symbol lacks between its first and last.

    A session is a trading date on which any symbol has a bar, so holidays
    neither count nor break a run.  The calendar holds one row per session,
    however many bars there are; each bar is joined to its place there and
    compared with the symbol's previous one.
    """
    seen = drop_empty_bars(normalize_quotes(quotes)).where(F.col("date").isNotNull())
    seen = seen.select("ticker", trading_date("date").alias("session")).distinct()
    in_order = Window.orderBy("day")
    calendar = seen.select(F.col("session").alias("day")).distinct().select(
        "day",
        F.row_number().over(in_order).alias("n"),
        F.lag("day").over(in_order).alias("preceding"),
        F.lead("day").over(in_order).alias("following"),
    )
    history = Window.partitionBy("ticker").orderBy("n")
    steps = seen.join(calendar, F.col("session") == F.col("day")).select(
        "ticker",
        F.lag("following").over(history).alias("gap_start"),
        F.col("preceding").alias("gap_end"),
        (F.col("n") - F.lag("n").over(history) - 1).cast("bigint").alias("sessions"),
    )
    return steps.where(F.col("sessions") > 0)
