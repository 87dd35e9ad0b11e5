"""Report jobs over the stored run outputs (score and metric snapshots)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import reports as R
from pricelake.sources.landed import Landed

# Shared SQL fragments (DuckDB) -------------------------------------------------

_HISTORY_SQL = """
  SELECT dt, coalesce(as_of_date, CAST(dt AS DATE)) AS as_of_date, ticker, name, sector, industry,
         predicted_probability, rank, sector_rank, last_close, top_features, picked
  FROM score_log
"""

_DEDUPE_PREDICTIONS_SQL = f"""
  SELECT DISTINCT h.* FROM ({_HISTORY_SQL}) h
  JOIN (SELECT as_of_date, ticker, max(dt) AS dt FROM ({_HISTORY_SQL}) GROUP BY ALL) m USING (as_of_date, ticker, dt)
"""

_SCORED_SQL = f"""
  SELECT * REPLACE (CASE WHEN isnan(predicted_probability) THEN NULL ELSE predicted_probability END
                    AS predicted_probability)
  FROM ({_DEDUPE_PREDICTIONS_SQL})
"""

_DAY_SQL = f"""
  SELECT * FROM ({_SCORED_SQL}) s WHERE as_of_date = (SELECT max(as_of_date) FROM ({_SCORED_SQL}))
"""

_DEDUPE_METRICS_SQL = """
  SELECT DISTINCT m.as_of_date, m.precision_at_5, m.hit_rate, m.num_tickers_scored, m.positive_rate, m.dt
  FROM metric_log m JOIN (SELECT as_of_date, max(dt) AS dt FROM metric_log GROUP BY 1) x USING (as_of_date, dt)
"""

_TOP_PICKS_SQL = """
  SELECT * REPLACE (CASE WHEN isnan(predicted_probability) THEN NULL ELSE predicted_probability END
                    AS predicted_probability)
  FROM score_log WHERE picked AND rank <= 5
"""

# Rounding half away from zero on the shortest decimal text of a double.
def _round_sql(x: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


# Snapshot reading -------------------------------------------------------------

SCAN_PREDICTION_HISTORY_SQL = _HISTORY_SQL


def scan_prediction_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored score snapshots, old and new layouts, each row with its scored date."""
    return R.prediction_history(Landed(spark, root).score_log())


DEDUPE_PREDICTIONS_SQL = _DEDUPE_PREDICTIONS_SQL


def dedupe_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Newest run's row per scored date and symbol."""
    return R.dedupe_predictions(Landed(spark, root).score_log())


DEDUPE_METRICS_SQL = _DEDUPE_METRICS_SQL


def dedupe_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest run's evaluation row per evaluated date."""
    return R.dedupe_metrics(Landed(spark, root).metric_log())


SCAN_LATEST_SNAPSHOT_SQL = "SELECT * FROM score_log WHERE dt = (SELECT max(dt) FROM score_log)"


def scan_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the newest score snapshot."""
    return R.latest_snapshot(Landed(spark, root).score_log())


LIST_SNAPSHOTS_SQL = """
SELECT 'metric_log' AS table_name, dt, count(*) AS rows FROM metric_log GROUP BY dt
UNION ALL
SELECT 'score_log' AS table_name, dt, count(*) AS rows FROM score_log GROUP BY dt
ORDER BY table_name, dt
"""


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates of the stored outputs with their row counts."""
    landed = Landed(spark, root)
    return R.snapshot_sizes({"metric_log": landed.metric_log(), "score_log": landed.score_log()})


# One scored date --------------------------------------------------------------

PREDICTION_DATES_SQL = f"""
SELECT as_of_date, count(DISTINCT ticker) AS picks FROM ({_HISTORY_SQL}) WHERE picked
GROUP BY as_of_date ORDER BY as_of_date DESC
"""


def prediction_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates with stored picks, newest first."""
    return R.prediction_dates(Landed(spark, root).score_log())


PICKS_FOR_DATE_SQL = f"""
SELECT rank, ticker, name, sector, industry, predicted_probability, last_close, sector_rank, top_features
FROM ({_DAY_SQL}) WHERE picked
"""


def picks_for_date(spark: SparkSession, root: str, d=None) -> DataFrame:
    """The picks of one scored date (default the newest) with display columns."""
    return R.picks_for_date(Landed(spark, root).score_log(), d)


HEADLINE_KPIS_SQL = f"""
SELECT (SELECT max(as_of_date) FROM ({_SCORED_SQL})) AS as_of_date,
  (SELECT count(*) FROM ({_DAY_SQL})) AS tickers_scored,
  (SELECT max(predicted_probability) FROM ({_DAY_SQL}) WHERE picked) AS best_probability,
  (SELECT avg(precision_at_5) FROM ({_DEDUPE_METRICS_SQL})) AS avg_precision_at_5,
  (SELECT avg(hit_rate) FROM ({_DEDUPE_METRICS_SQL})) AS avg_hit_rate
"""


def headline_kpis(spark: SparkSession, root: str, d=None) -> DataFrame:
    """Headline numbers for one scored date (default the newest)."""
    landed = Landed(spark, root)
    return R.headline_kpis(landed.score_log(), landed.metric_log(), d)


TOP_PROBABILITIES_SQL = f"""
SELECT ticker, predicted_probability, picked,
  (SELECT min(predicted_probability) FROM ({_DAY_SQL}) WHERE picked) AS pick_cutoff
FROM ({_DAY_SQL}) WHERE predicted_probability IS NOT NULL
ORDER BY predicted_probability DESC, ticker LIMIT 20
"""


def top_probabilities(spark: SparkSession, root: str, d=None) -> DataFrame:
    """One date's 20 highest probabilities and the lowest pick probability."""
    return R.top_probabilities(Landed(spark, root).score_log(), d)


PROBABILITY_HISTOGRAM_SQL = f"""
SELECT bin, (bin - 1) / 30.0 AS lower, bin / 30.0 AS upper, count(*) AS rows FROM (
  SELECT CAST(least(floor(predicted_probability * 30) + 1, 30) AS INTEGER) AS bin
  FROM ({_DAY_SQL}) WHERE predicted_probability BETWEEN 0 AND 1)
GROUP BY bin
"""


def probability_histogram(spark: SparkSession, root: str, d=None) -> DataFrame:
    """One date's probabilities counted in thirty equal bins on [0, 1]."""
    return R.probability_histogram(Landed(spark, root).score_log(), d)


PICKS_BY_SECTOR_SQL = f"""
SELECT sector, count(*) AS picks FROM ({_DAY_SQL}) WHERE picked AND sector IS NOT NULL GROUP BY sector
"""


def picks_by_sector(spark: SparkSession, root: str, d=None) -> DataFrame:
    """One date's picks per sector."""
    return R.picks_by_sector(Landed(spark, root).score_log(), d)


SECTOR_PROBABILITY_STATS_SQL = f"""
SELECT sector, avg(predicted_probability) AS avg_probability, max(predicted_probability) AS max_probability,
  count(*) AS rows
FROM ({_DAY_SQL}) WHERE sector IS NOT NULL GROUP BY sector
"""


def sector_probability_stats(spark: SparkSession, root: str, d=None) -> DataFrame:
    """One date's probabilities per sector over all scored symbols."""
    return R.sector_probability_stats(Landed(spark, root).score_log(), d)


# Evaluation metrics ------------------------------------------------------------

ROLLING_METRICS_SQL = f"""
SELECT as_of_date, precision_at_5, hit_rate,
  avg(precision_at_5) OVER w AS precision_5d_avg, avg(hit_rate) OVER w AS hit_rate_5d_avg
FROM ({_DEDUPE_METRICS_SQL}) WHERE (SELECT count(*) FROM ({_DEDUPE_METRICS_SQL})) >= 5
WINDOW w AS (ORDER BY as_of_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily evaluation metrics smoothed with five-day trailing means."""
    return R.rolling_metrics(Landed(spark, root).metric_log())


PERFORMANCE_SUMMARY_SQL = f"""
SELECT count(*) AS days_evaluated, avg(precision_at_5) AS avg_precision_at_5, avg(hit_rate) AS avg_hit_rate,
  max(precision_at_5) AS best_precision_at_5
FROM ({_DEDUPE_METRICS_SQL})
"""


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Model performance over each date's newest metrics."""
    return R.performance_summary(Landed(spark, root).metric_log())


METRICS_HISTORY_SQL = f"""
SELECT as_of_date, {_round_sql('precision_at_5', 3)} AS precision_at_5, {_round_sql('hit_rate', 3)} AS hit_rate,
  num_tickers_scored, {_round_sql('positive_rate', 3)} AS positive_rate
FROM ({_DEDUPE_METRICS_SQL}) ORDER BY as_of_date DESC LIMIT 30
"""


def metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most recent evaluated dates with their newest metrics, rounded."""
    return R.metrics_history(Landed(spark, root).metric_log())


METRICS_OVERALL_SQL = f"""
SELECT count(*) AS unique_days_evaluated,
  {_round_sql('sum(CAST(precision_at_5 AS DECIMAL(22, 12))) / count(precision_at_5)', 3)} AS avg_precision_at_5,
  {_round_sql('sum(CAST(hit_rate AS DECIMAL(22, 12))) / count(hit_rate)', 3)} AS avg_hit_rate,
  {_round_sql('min(precision_at_5)', 3)} AS min_precision, {_round_sql('max(precision_at_5)', 3)} AS max_precision,
  {_round_sql('avg(num_tickers_scored)', 0)} AS avg_tickers_scored
FROM ({_DEDUPE_METRICS_SQL})
"""


def metrics_overall(spark: SparkSession, root: str) -> DataFrame:
    """Model quality over all evaluated dates, newest metrics per date."""
    return R.metrics_overall(Landed(spark, root).metric_log())


MODEL_DRIFT_SQL = """
SELECT l7 AS last_7d_precision, o AS overall_precision, l7 - o AS drift FROM (
  SELECT avg(precision_at_5) FILTER (WHERE as_of_date >= DATE '2027-01-01' - INTERVAL 7 DAY) AS l7,
         avg(precision_at_5) AS o
  FROM metric_log WHERE precision_at_5 IS NOT NULL)
"""


def model_drift(spark: SparkSession, root: str, today=_dt.date(2027, 1, 1)) -> DataFrame:
    """Last week's mean precision against the all-time mean."""
    return R.model_drift(Landed(spark, root).metric_log(), today)


METRICS_RECENT_RAW_SQL = f"""
SELECT as_of_date, {_round_sql('precision_at_5', 3)} AS precision, hit_rate FROM metric_log
ORDER BY as_of_date DESC, dt DESC, precision_at_5 DESC NULLS LAST, hit_rate DESC NULLS LAST LIMIT 30
"""


def metrics_recent_raw(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most recent stored metric rows as written."""
    return R.metrics_recent_raw(Landed(spark, root).metric_log())


BACKTEST_SUMMARY_SQL = """
SELECT dt, count(*) AS days, count(precision_at_5) AS labelled_days,
  avg(precision_at_5) AS avg_precision_at_5, avg(hit_rate) AS avg_hit_rate
FROM (SELECT DISTINCT * FROM metric_log) GROUP BY dt
"""


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each run's stored walk-forward evaluation summarised."""
    return R.backtest_summary(Landed(spark, root).metric_log())


# Stored top-five picks ---------------------------------------------------------------

PICKS_FOR_RUN_SQL = """
SELECT rank, ticker, sector, industry, predicted_probability, last_close, top_features, as_of_date
FROM score_log WHERE dt = (SELECT max(dt) FROM score_log) AND picked AND rank <= 5 ORDER BY rank
"""


def picks_for_run(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """One run's top-five picks by rank (default the newest run)."""
    return R.picks_for_run(Landed(spark, root).score_log(), dt)


LATEST_PICKS_SQL = """
SELECT rank, ticker, sector, industry, predicted_probability, last_close, as_of_date
FROM score_log WHERE dt = (SELECT max(dt) FROM score_log) AND picked AND rank <= 5 ORDER BY rank
"""


def latest_picks(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's top-five picks by rank."""
    return R.latest_picks(Landed(spark, root).score_log())


SECTOR_PICK_STATS_SQL = f"""
SELECT sector, count(*) AS times_in_top5, avg(predicted_probability) AS avg_probability,
  min(predicted_probability) AS min_probability, max(predicted_probability) AS max_probability,
  count(DISTINCT as_of_date) AS unique_days
FROM ({_TOP_PICKS_SQL}) GROUP BY sector ORDER BY times_in_top5 DESC
"""


def sector_pick_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often each sector was among the top five picks."""
    return R.sector_pick_stats(Landed(spark, root).score_log())


FREQUENT_PICKS_SQL = f"""
SELECT ticker, sector, count(*) AS times_in_top5, avg(predicted_probability) AS avg_probability,
  avg(last_close) AS avg_close_price, min(as_of_date) AS first_picked, max(as_of_date) AS last_picked
FROM ({_TOP_PICKS_SQL}) GROUP BY ticker, sector
ORDER BY times_in_top5 DESC, ticker, sector NULLS FIRST LIMIT 20
"""


def frequent_picks(spark: SparkSession, root: str) -> DataFrame:
    """The twenty symbols most often among the top five picks."""
    return R.frequent_picks(Landed(spark, root).score_log())


DAILY_PROBABILITY_STATS_SQL = """
SELECT as_of_date, count(*) AS tickers_scored, avg(p) AS avg_probability, max(p) AS max_probability,
  min(p) AS min_probability
FROM (SELECT as_of_date, CASE WHEN isnan(predicted_probability) THEN NULL ELSE predicted_probability END AS p
      FROM score_log WHERE picked)
GROUP BY as_of_date ORDER BY as_of_date DESC NULLS LAST LIMIT 30
"""


def daily_probability_stats(spark: SparkSession, root: str) -> DataFrame:
    """Pick probability statistics for the 30 most recent scored dates."""
    return R.daily_probability_stats(Landed(spark, root).score_log())


PICKS_ROUNDED_SQL = f"""
SELECT rank, ticker, sector, {_round_sql('predicted_probability', 4)} AS prob, last_close, as_of_date
FROM ({_TOP_PICKS_SQL}) ORDER BY rank
"""


def picks_rounded(spark: SparkSession, root: str) -> DataFrame:
    """All stored top-five picks with probabilities rounded to four places."""
    return R.picks_rounded(Landed(spark, root).score_log())


# How the selection moves --------------------------------------------------------

SECTOR_ROTATION_SQL = f"""
SELECT CAST(date_trunc('week', as_of_date) AS DATE) AS week_start, sector, count(*) AS picks,
  count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('week', as_of_date)) AS share
FROM ({_DEDUPE_PREDICTIONS_SQL}) WHERE picked GROUP BY date_trunc('week', as_of_date), sector
"""


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's share of the stored picks per week."""
    return R.sector_rotation(Landed(spark, root).score_log())


PICK_TURNOVER_SQL = """
WITH days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM score_log)),
  picks AS (SELECT DISTINCT dt, upper(trim(ticker)) AS ticker FROM score_log WHERE picked)
SELECT dt, previous_dt, (SELECT count(*) FROM picks p WHERE p.dt = d.dt) AS picks,
  CASE WHEN previous_dt IS NOT NULL THEN (SELECT count(*) FROM picks p JOIN picks q USING (ticker)
    WHERE p.dt = d.dt AND q.dt = d.previous_dt) END AS kept
FROM days d
"""


def pick_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per run day, how many picks the previous run day had picked too."""
    return R.pick_turnover(Landed(spark, root).score_log())
