"""Technical indicators and the next-bar label, per symbol in date order.

Every column is a window expression over one spec,
``partitionBy(ticker).orderBy(date)``, so the plan has a single exchange on
ticker and a single sort; dependent columns (a rolling deviation of a
return) stack further Window operators on the already sorted rows.  A
symbol's history is bounded by the session calendar (one row per session),
so no window partition grows with the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import params
from pricelake.functions.columns import clean_symbol, safe_ratio
from pricelake.functions.rolling import roll_mean, roll_stddev
from pricelake.operators.bars import latest_bars
from pricelake.schemas import BAR_COLUMNS, FEATURE_COLUMNS

# Landed rows of one symbol that go to a single task, and rows of a task on average.
SYMBOL_ROWS, TASK_ROWS = 100_000, 500_000


def symbol_window(partition=(), order=("date",)):
    return Window.partitionBy(*partition, "ticker").orderBy(*order)


def engineer_features(
    bars: DataFrame,
    short: int = params.WINDOW_SHORT,
    medium: int = params.WINDOW_MEDIUM,
    long: int = params.WINDOW_LONG,
    extra_long: int = params.WINDOW_EXTRA_LONG,
    rsi_period: int = params.RSI_PERIOD,
    atr_period: int = params.ATR_PERIOD,
    target_move: float = params.TARGET_MOVE,
    keep: tuple[str, ...] = (),
    with_history_rows: bool = False,
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """Add the 21 indicators and ``target`` to bars keyed (ticker, date).

    Column names stay fixed whatever the window sizes.  ``keep`` names extra
    input columns to carry through; ``with_history_rows`` adds ``n_rows``,
    the symbol's total row count, computed on the same window spec.
    ``partition`` adds leading window keys (a run day) so many runs share
    one plan.
    """
    w = symbol_window(partition)
    close, high, low, open_, volume = (F.col(c) for c in ("close", "high", "low", "open", "volume"))

    step1 = bars.select(
        *BAR_COLUMNS,
        *keep,
        F.lag("close", 1).over(w).alias("_p"),
        F.lag("close", 3).over(w).alias("_c3"),
        F.lag("close", short).over(w).alias("_c5"),
        F.lead("date", 1).over(w).alias("_next_date"),
        F.lead("high", 1).over(w).alias("_next_high"),
        F.lead("open", 1).over(w).alias("_next_open"),
        *([F.count("*").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_rows")]
          if with_history_rows else []),
    )
    p = F.col("_p")
    change = close - p
    step2 = step1.select(
        "*",
        F.greatest(high - low, F.abs(high - p), F.abs(low - p)).alias("_tr"),
        (safe_ratio(close, p) - 1).alias("daily_return"),
        F.when(change > 0, change).otherwise(F.lit(0.0)).alias("_gain"),
        F.when(change < 0, -change).otherwise(F.lit(0.0)).alias("_loss"),
    )
    ret = F.col("daily_return")
    step3 = step2.select(
        "*",
        roll_mean(volume, w, short).alias("vol_avg_5d"),
        roll_mean(volume, w, long).alias("vol_avg_20d"),
        roll_mean(F.col("_tr"), w, atr_period).alias("atr_14d"),
        roll_stddev(ret, w, long).alias("volatility_20d"),
        roll_mean(F.col("_gain"), w, rsi_period).alias("_avg_gain"),
        roll_mean(F.col("_loss"), w, rsi_period).alias("_avg_loss"),
        roll_mean(close, w, short).alias("sma_5d"),
        roll_mean(close, w, medium).alias("sma_10d"),
        roll_mean(close, w, long).alias("sma_20d"),
        roll_mean(close, w, extra_long).alias("sma_50d"),
    )
    next_move = F.col("_next_high") - F.col("_next_open")
    derived = {
        "vol_spike_ratio": safe_ratio(volume, F.col("vol_avg_20d")),
        "atr_pct": safe_ratio(F.col("atr_14d"), close),
        "rsi_14d": F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_ratio(F.col("_avg_gain"), F.col("_avg_loss"))),
        "price_vs_sma5": safe_ratio(close, F.col("sma_5d")) - 1,
        "price_vs_sma20": safe_ratio(close, F.col("sma_20d")) - 1,
        "price_vs_sma50": safe_ratio(close, F.col("sma_50d")) - 1,
        "return_1d": F.col("daily_return"),
        "return_3d": safe_ratio(close, F.col("_c3")) - 1,
        "return_5d": safe_ratio(close, F.col("_c5")) - 1,
        "gap": safe_ratio(open_, p) - 1,
        "intraday_range": high - low,
        "intraday_range_pct": safe_ratio(high - low, open_),
        "target": F.when(
            F.col("_next_date").isNotNull(),
            F.when(next_move >= F.lit(float(target_move)), F.lit(1.0)).otherwise(F.lit(0.0)),
        ),
    }
    out = step3.withColumns(derived)
    return out.select(
        *BAR_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        *keep,
        *(["n_rows"] if with_history_rows else []),
    )


def history_features(quotes: DataFrame, symbol_rows: int = SYMBOL_ROWS) -> DataFrame:
    """``engineer_features`` of the latest bars of every symbol's whole history.

    Rows are shuffled once, by symbol.  Only symbols with more than
    ``symbol_rows`` landed rows, such as a benchmark sent with every delivery,
    are reduced to their latest bars over many tasks first.
    """
    symbol, many = clean_symbol("ticker"), F.col("rows") > symbol_rows
    counts = quotes.groupBy("ticker").count().groupBy(symbol.alias("ticker")).agg(F.sum("count").alias("rows"))
    rows, frequent = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.collect_list(F.when(many, F.col("ticker")))).first()
    tasks = max(quotes.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    if not frequent:
        return engineer_features(latest_bars(quotes, tasks))
    often = F.coalesce(symbol.isin(frequent), F.lit(False))
    return engineer_features(latest_bars(quotes.where(~often), tasks)).unionByName(
        engineer_features(latest_bars(quotes.where(often))))


def drop_warmup_rows(features: DataFrame, columns=params.WARMUP_COLUMNS) -> DataFrame:
    """Drop rows still missing any of the warm-up indicators."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)
