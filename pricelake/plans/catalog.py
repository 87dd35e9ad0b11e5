"""Jobs that lay out and register stored outputs, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import bars as B
from pricelake.operators import indicators as I
from pricelake.operators import profiles as P
from pricelake.operators import sketches as S
from pricelake.schemas import METRIC_LOG, SCORE_LOG
from pricelake.session import lake_root, scratch_folder
from pricelake.sources import catalog as C
from pricelake.sources import lake as L
from pricelake.sources import versions as V
from pricelake.sources.landed import Landed

REGISTER_REPORT_TABLES_SQL = """
SELECT 'gold_all_predictions' AS table_name, dt, count(*) AS rows FROM score_log GROUP BY dt
UNION ALL
SELECT 'gold_model_metrics' AS table_name, dt, count(*) AS rows FROM metric_log GROUP BY dt
UNION ALL
SELECT 'gold_predictions' AS table_name, dt, count(*) AS rows FROM score_log WHERE picked GROUP BY dt
"""


def register_report_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Stored scores and metrics as dt-partitioned catalog tables; row counts
    per table and snapshot, read back through the catalog."""
    landed = Landed(spark, root)
    scores = landed.score_log()
    names = C.register_tables(
        spark,
        lake_root(spark, root),
        {
            "gold_predictions": scores.where(F.col("picked")),
            "gold_all_predictions": scores,
            "gold_model_metrics": landed.metric_log(),
        },
        database,
    )
    return C.partition_sizes(spark, names)


EXPORT_CSV_SQL = "SELECT * FROM score_log"


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores, picks and metrics as one CSV file per run day; the scores read back from theirs."""
    landed, lake = Landed(spark, root), lake_root(spark, root)
    scores = landed.score_log()
    L.export_csv(scores.where(F.col("picked")), lake, "stored/predictions")
    L.export_csv(scores, lake, "stored/all_predictions")
    L.export_csv(landed.metric_log(), lake, "stored/model_metrics")
    return L.read_csv(spark, lake, "stored/all_predictions", SCORE_LOG)


RETIRE_VERSIONS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY as_of_date ORDER BY dt) AS version,
    row_number() OVER (PARTITION BY as_of_date ORDER BY dt DESC) AS age FROM (SELECT DISTINCT * FROM metric_log))
SELECT as_of_date, version, dt, age = 1 AS is_current, precision_at_5, hit_rate, num_tickers_scored, positive_rate
FROM v WHERE age <= 3
"""


def retire_versions(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """The runs' metrics published one after another into a table partitioned by the
    evaluated date, and what is left of its versions after clean-up."""
    table = scratch_folder(spark, "metrics")
    V.write_versions(Landed(spark, root).metric_log().distinct(), table, "as_of_date", "dt")
    V.retire_versions(spark, table, keep, grace_seconds=0)
    return V.read_versions(spark, table, METRIC_LOG).select(
        "as_of_date", "version", "dt", "is_current", "precision_at_5", "hit_rate", "num_tickers_scored", "positive_rate")


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of the model features over the whole indicator history."""
    feats = I.history_features(Landed(spark, root).quotes())
    return S.approx_feature_medians(feats)


def approx_sector_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols traded per sector and year."""
    landed = Landed(spark, root)
    sectors = P.newest_profiles(landed.symbol_profiles()).select("ticker", "sector")
    return S.approx_sector_ticker_counts(B.latest_bars(landed.quotes()), sectors)
