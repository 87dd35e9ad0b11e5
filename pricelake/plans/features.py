"""Indicator jobs over the whole clean bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import indicators as I
from pricelake.plans.bars import LATEST_BARS_SQL
from pricelake.sources.landed import Landed


def indicators_sql(bars_sql: str) -> str:
    """DuckDB SQL adding the 21 indicators and the label to a bars query.

    ``bars_sql`` must return ticker, date, open, high, low, close, volume
    with one row per (ticker, date).
    """

    def roll(agg: str, x: str, n: int) -> str:
        frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        return f"CASE WHEN count({x}) OVER {frame} = {n} THEN {agg}({x}) OVER {frame} END"

    def ratio(a: str, b: str) -> str:
        return f"CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END"

    return f"""
WITH b AS ({bars_sql}),
l AS (
  SELECT ticker, date, open, high, low, close, volume,
    lag(close, 1) OVER w AS p, lag(close, 3) OVER w AS c3, lag(close, 5) OVER w AS c5,
    lead(date) OVER w AS nd, lead(high) OVER w AS nh, lead(open) OVER w AS no
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date)),
m AS (
  SELECT *, greatest(high - low, abs(high - p), abs(low - p)) AS tr,
    {ratio('close', 'p')} - 1 AS daily_return,
    CASE WHEN close - p > 0 THEN close - p ELSE 0.0 END AS gain,
    CASE WHEN close - p < 0 THEN p - close ELSE 0.0 END AS loss
  FROM l),
r AS (
  SELECT *,
    {roll('avg', 'volume', 5)} AS vol_avg_5d,
    {roll('avg', 'volume', 20)} AS vol_avg_20d,
    {roll('avg', 'tr', 14)} AS atr_14d,
    {roll('stddev_samp', 'daily_return', 20)} AS volatility_20d,
    {roll('avg', 'gain', 14)} AS g, {roll('avg', 'loss', 14)} AS lo,
    {roll('avg', 'close', 5)} AS sma_5d, {roll('avg', 'close', 10)} AS sma_10d,
    {roll('avg', 'close', 20)} AS sma_20d, {roll('avg', 'close', 50)} AS sma_50d
  FROM m)
SELECT ticker, date, open, high, low, close, volume,
  vol_avg_5d, vol_avg_20d, {ratio('volume', 'vol_avg_20d')} AS vol_spike_ratio,
  atr_14d, {ratio('atr_14d', 'close')} AS atr_pct, daily_return, volatility_20d,
  100.0 - 100.0 / (1.0 + {ratio('g', 'lo')}) AS rsi_14d,
  sma_5d, sma_10d, sma_20d, sma_50d,
  {ratio('close', 'sma_5d')} - 1 AS price_vs_sma5, {ratio('close', 'sma_20d')} - 1 AS price_vs_sma20,
  {ratio('close', 'sma_50d')} - 1 AS price_vs_sma50,
  daily_return AS return_1d, {ratio('close', 'c3')} - 1 AS return_3d, {ratio('close', 'c5')} - 1 AS return_5d,
  {ratio('open', 'p')} - 1 AS gap, high - low AS intraday_range, {ratio('high - low', 'open')} AS intraday_range_pct,
  CASE WHEN nd IS NULL THEN NULL WHEN nh - no >= 1.0 THEN 1.0 ELSE 0.0 END AS target
FROM r
"""


FULL_HISTORY_FEATURES_SQL = indicators_sql(
    f"SELECT ticker, date, open, high, low, close, volume FROM ({LATEST_BARS_SQL}) lb"
)


def full_history_features(spark: SparkSession, root: str) -> DataFrame:
    """The 21 indicators and next-bar label over every symbol's whole history."""
    return I.history_features(Landed(spark, root).quotes())
