"""Approximate statistics for very large histories.

Both use mergeable sketches that Spark combines map-side, so no group's
values are ever gathered in one place: a quantile summary
(``percentile_approx``) and HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import params


def approx_feature_medians(features: DataFrame, names=params.MODEL_FEATURES, accuracy: int = 1000) -> DataFrame:
    """Per feature: exact non-null count and an approximate median.

    The median is a value of the column whose rank lies within
    non_null / ``accuracy`` of the middle (0.1% by default, inside the 1%
    asked of it); one pass computes all features.
    """
    aggs = []
    for i, f in enumerate(names):
        aggs += [F.count(f).alias(f"n{i}"), F.percentile_approx(f, 0.5, accuracy).alias(f"m{i}")]
    wide = features.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").cast("bigint").alias("non_null"),
                     F.col(f"m{i}").cast("double").alias("approx_median"))
            for i, f in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def approx_sector_ticker_counts(bars: DataFrame, sectors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (sector, year): exact bar count and estimated distinct symbols.

    ``sectors`` holds one row per ticker; a ticker without one has a NULL
    sector.  The estimate never exceeds the bar count.
    """
    rows = bars.where(F.col("close").isNotNull()).join(sectors.select("ticker", "sector"), "ticker", "left")
    agg = rows.groupBy("sector", F.year("date").alias("year")).agg(
        F.count("*").alias("bars"), F.approx_count_distinct("ticker", rsd).alias("_approx")
    )
    return agg.select(
        "sector", F.col("year").cast("int"), "bars", F.least(F.col("_approx"), F.col("bars")).alias("approx_tickers")
    )
