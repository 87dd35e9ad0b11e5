"""Declared schemas of the landed tables and of the lake datasets.

Reading with a declared schema avoids inference, keeps types stable across
deliveries and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FETCH_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested", T.ArrayType(T.StringType())),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SYMBOL_PROFILES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

WATCHLIST_ENTRIES = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("predicted_probability", T.DoubleType()),
        T.StructField("rank", T.LongType()),
        T.StructField("sector_rank", T.LongType()),
        T.StructField("last_close", T.DoubleType()),
        T.StructField("top_features", T.StringType()),
        T.StructField("picked", T.BooleanType()),
    ]
)

METRIC_LOG = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("precision_at_5", T.DoubleType()),
        T.StructField("hit_rate", T.DoubleType()),
        T.StructField("num_tickers_scored", T.LongType()),
        T.StructField("positive_rate", T.DoubleType()),
    ]
)

LANDED = {
    "quotes": QUOTES,
    "fetch_batches": FETCH_BATCHES,
    "symbol_profiles": SYMBOL_PROFILES,
    "watchlist_entries": WATCHLIST_ENTRIES,
    "score_log": SCORE_LOG,
    "metric_log": METRIC_LOG,
}

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
OHLCV = ("open", "high", "low", "close", "volume")

# Lake datasets (the partition column dt is added on write).
BRONZE_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

TICKERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("quote_type", T.StringType()),
    ]
)

FEATURE_COLUMNS = (
    "vol_avg_5d",
    "vol_avg_20d",
    "vol_spike_ratio",
    "atr_14d",
    "atr_pct",
    "daily_return",
    "volatility_20d",
    "rsi_14d",
    "sma_5d",
    "sma_10d",
    "sma_20d",
    "sma_50d",
    "price_vs_sma5",
    "price_vs_sma20",
    "price_vs_sma50",
    "return_1d",
    "return_3d",
    "return_5d",
    "gap",
    "intraday_range",
    "intraday_range_pct",
    "target",
)

FEATURES = T.StructType(
    list(BRONZE_PRICES.fields)
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in ("name", "sector", "industry")]
)

PREDICTIONS = T.StructType(
    list(BRONZE_PRICES.fields)
    + [T.StructField(c, T.StringType()) for c in ("name", "sector", "industry")]
    + [
        T.StructField("predicted_probability", T.DoubleType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("rank", T.LongType()),
        T.StructField("sector_rank", T.LongType()),
        T.StructField("last_close", T.DoubleType()),
        T.StructField("top_features", T.StringType()),
        T.StructField("picked", T.BooleanType()),
    ]
)

MODEL_METRICS = T.StructType(
    [
        T.StructField("as_of_date", T.DateType()),
        T.StructField("precision_at_5", T.DoubleType()),
        T.StructField("hit_rate", T.DoubleType()),
        T.StructField("num_tickers_scored", T.LongType()),
        T.StructField("positive_rate", T.DoubleType()),
    ]
)
