"""Analytic jobs over one run day's data, computed as pure plans.

These read the landed tables and build the run's prices, universe and
features in memory with the same operators the daily stages use, without
writing snapshots: they answer questions about a run (its model, its
universe, its quality) and leave the lake as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import params
from pricelake.functions.columns import clean_symbol
from pricelake.operators import bars as B
from pricelake.operators import indicators as I
from pricelake.operators import model as M
from pricelake.operators import profiles as P
from pricelake.operators import quality as Q
from pricelake.operators import reports as R
from pricelake.operators import runs as RN
from pricelake.operators.selection import diversified_top_k as select_top_k
from pricelake.operators.watchlists import watchlist_symbols
from pricelake.plans import bars, oracles, reports
from pricelake.session import cut_lineage, small_copy
from pricelake.sources.landed import Landed


class RunFrames:
    """Prices, parsed tickers, universe and features of run days, lazily."""

    def __init__(self, spark: SparkSession, root: str, *run_dates):
        self.spark = spark
        self.landed = Landed(spark, root)
        self.days = [RN.as_date(d) for d in run_dates]
        self._bars = None

    def bars(self) -> DataFrame:
        """The bars of all run days, materialised once: the universe and the
        features both start from them."""
        if self._bars is None:
            self._bars = cut_lineage(RN.watched_bars(self.landed.quotes(), self.landed.watchlist_entries(), self.days))
        return self._bars

    def prices(self) -> DataFrame:
        return RN.prices_of_runs(self.bars(), self.days)

    def parsed(self) -> DataFrame:
        """The run's symbols (price tickers, else the watchlists) with parsed profiles."""
        priced = self.prices().select("dt", "ticker").distinct()
        runs = self.spark.createDataFrame([(d.isoformat(),) for d in self.days], "dt string")
        without = runs.join(priced.select("dt").distinct(), "dt", "left_anti")
        priced = priced.unionByName(without.crossJoin(watchlist_symbols(self.landed.watchlist_entries())))
        return RN.run_tickers(priced, self.landed.symbol_profiles())

    def universe(self) -> DataFrame:
        return P.filter_universe(self.parsed())

    def features(self) -> DataFrame:
        """Several run days share their indicators."""
        if len(self.days) > 1:
            return RN.shared_run_features(self.bars(), cut_lineage(self.universe()), self.days)
        return RN.run_features(self.prices(), self.universe())


def model_coefficients(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """The run's fitted coefficients on the standardised scale, and the intercept."""
    feats = cut_lineage(RunFrames(spark, root, run_date).features())
    _, fit = RN.fit_folds(feats, RN.final_folds(feats))
    return M.coefficients_frame(spark, fit).select("feature", "position", "coefficient")


TRAINING_STATISTICS_SQL = f"""
WITH f AS (SELECT * FROM ({oracles.SILVER_FEATURES_SQL})),
t AS (SELECT * FROM f WHERE date < (SELECT max(date) FROM f) AND target IS NOT NULL),
long AS (
  SELECT u.feature, u.position, u.value, t.target FROM t,
  LATERAL (VALUES ('vol_spike_ratio', 1, t.vol_spike_ratio), ('atr_pct', 2, t.atr_pct),
    ('volatility_20d', 3, t.volatility_20d), ('rsi_14d', 4, t.rsi_14d), ('price_vs_sma5', 5, t.price_vs_sma5),
    ('price_vs_sma20', 6, t.price_vs_sma20), ('price_vs_sma50', 7, t.price_vs_sma50), ('return_1d', 8, t.return_1d),
    ('return_3d', 9, t.return_3d), ('return_5d', 10, t.return_5d), ('gap', 11, t.gap),
    ('intraday_range_pct', 12, t.intraday_range_pct), ('daily_return', 13, t.daily_return))
    AS u(feature, position, value)),
med AS (SELECT feature, median(value) AS median FROM long GROUP BY feature),
cls AS (SELECT count(*) AS n_rows, avg(target) AS positive_rate,
          count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg FROM t)
SELECT l.feature, CAST(l.position AS INTEGER) AS position, count(*) FILTER (WHERE l.value IS NULL) AS nulls,
  m.median,
  CASE WHEN m.median IS NOT NULL THEN avg(coalesce(l.value, m.median)) END AS mean,
  CASE WHEN m.median IS NOT NULL THEN stddev_pop(coalesce(l.value, m.median)) END AS stddev,
  any_value(c.n_rows) AS n_rows, any_value(c.positive_rate) AS positive_rate,
  any_value(CASE WHEN c.pos > 0 THEN c.n_rows / (2.0 * c.pos) END) AS weight_positive,
  any_value(CASE WHEN c.neg > 0 THEN c.n_rows / (2.0 * c.neg) END) AS weight_negative
FROM long l JOIN med m USING (feature) CROSS JOIN cls c
GROUP BY l.feature, l.position, m.median ORDER BY position
"""


def training_statistics(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """Per model feature: the preprocessing statistics and class balance of the fit."""
    feats = cut_lineage(RunFrames(spark, root, run_date).features())
    stats = M.training_statistics(RN.training_rows(feats), small_copy(RN.final_folds(feats)))
    return stats.select(
        "feature", "position", "nulls", "median", "mean", "stddev", "n_rows", "positive_rate", "weight_positive",
        "weight_negative",
    ).orderBy("position")


SECTOR_FEATURE_STATS_SQL = f"""
SELECT sector, count(DISTINCT ticker) AS unique_tickers, avg(rsi_14d) AS avg_rsi, avg(atr_14d) AS avg_atr,
  avg(vol_spike_ratio) AS avg_vol_spike, avg(volatility_20d) AS avg_volatility
FROM ({oracles.SILVER_FEATURES_SQL}) GROUP BY sector ORDER BY unique_tickers DESC, sector NULLS FIRST
"""


def sector_feature_stats(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """Main indicators averaged per sector over the run's feature rows."""
    feats = RunFrames(spark, root, run_date).features()
    return (
        feats.groupBy("sector")
        .agg(
            F.count_distinct("ticker").alias("unique_tickers"),
            F.avg("rsi_14d").alias("avg_rsi"),
            F.avg("atr_14d").alias("avg_atr"),
            F.avg("vol_spike_ratio").alias("avg_vol_spike"),
            F.avg("volatility_20d").alias("avg_volatility"),
        )
        .orderBy(F.desc("unique_tickers"), F.asc_nulls_first("sector"))
    )


UNIVERSE_BREAKDOWN_SQL = f"SELECT sector, count(*) AS tickers FROM ({oracles.UNIVERSE_SQL}) GROUP BY sector"


def universe_breakdown(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """The run's universe symbols per sector."""
    return P.universe_breakdown(RunFrames(spark, root, run_date).universe())


UNIVERSE_FUNNEL_SQL = f"""
WITH r AS (SELECT * FROM ({oracles.RAW_TICKERS_SQL})),
c AS (
  SELECT count(*) AS s0,
    count(*) FILTER (WHERE {oracles.QUOTE_TYPE_RULE}) AS s1,
    count(*) FILTER (WHERE {oracles.QUOTE_TYPE_RULE} AND {oracles.SYMBOL_NAME_RULE}) AS s2,
    count(*) FILTER (WHERE {oracles.QUOTE_TYPE_RULE} AND {oracles.SYMBOL_NAME_RULE} AND {oracles.SECTOR_RULE}) AS s3,
    count(*) FILTER (WHERE {oracles.QUOTE_TYPE_RULE} AND {oracles.SYMBOL_NAME_RULE} AND {oracles.SECTOR_RULE}
                     AND {oracles.EXCHANGE_RULE}) AS s4
  FROM r)
SELECT 0 AS step, 'parsed' AS name, s0 AS remaining, 0 AS removed FROM c
UNION ALL SELECT 1, 'quote_type', s1, s0 - s1 FROM c
UNION ALL SELECT 2, 'symbol_and_name', s2, s1 - s2 FROM c
UNION ALL SELECT 3, 'sector_or_industry', s3, s2 - s3 FROM c
UNION ALL SELECT 4, 'exchange', s4, s3 - s4 FROM c
"""


def universe_funnel(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """Parsed symbols left after each universe filter step, in order."""
    return P.universe_funnel(RunFrames(spark, root, run_date).parsed())


# --- data quality -------------------------------------------------------------------


def landed_prices(spark: SparkSession, root: str) -> DataFrame:
    """All landed quote rows as bars: empty rows dropped, symbol and day cleaned."""
    q = B.drop_empty_bars(B.normalize_quotes(Landed(spark, root).quotes()))
    return q.select("ticker", "date", "open", "high", "low", "close", "volume")


VALIDATE_PRICES_SQL = f"""
WITH q AS (SELECT * FROM ({bars._CLEAN_QUOTES_SQL}) x WHERE {bars._NON_EMPTY}),
c AS (
  SELECT count(*) FILTER (WHERE volume < 0) AS neg, count(*) - count(DISTINCT (ticker, date)) AS dup,
    count(*) FILTER (WHERE open IS NULL) + count(*) FILTER (WHERE high IS NULL)
      + count(*) FILTER (WHERE low IS NULL) + count(*) FILTER (WHERE close IS NULL) AS nulls,
    count(*) FILTER (WHERE high < low) AS inv, count(*) AS n FROM q)
SELECT 'required_columns' AS "check", true AS passed, 0 AS violations FROM c
UNION ALL SELECT 'no_negative_volume', neg = 0, neg FROM c
UNION ALL SELECT 'no_duplicate_ticker_date', dup = 0, dup FROM c
UNION ALL SELECT 'ohlc_non_null', nulls = 0, nulls FROM c
UNION ALL SELECT 'high_gte_low', inv = 0, inv FROM c WHERE nulls = 0
UNION ALL SELECT 'minimum_rows', n >= 10, CASE WHEN n < 10 THEN 1 ELSE 0 END FROM c
"""


def validate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks of the landed price rows."""
    return Q.validate_prices(landed_prices(spark, root)).orderBy("_order").drop("_order")


def validate_features(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE,
                      min_lookback: int = params.MIN_HISTORY_ROWS) -> DataFrame:
    """Quality checks of the run's feature rows."""
    feats = RunFrames(spark, root, run_date).features().drop("dt")
    return Q.validate_features(feats, min_lookback).orderBy("_order").drop("_order")


VALIDATE_PREDICTIONS_SQL = """
WITH s AS (SELECT * FROM score_log WHERE picked),
days AS (
  SELECT dt, as_of_date, count(*) AS n, count(*) - count(DISTINCT rank) AS dup,
    count(*) FILTER (WHERE NOT isnan(predicted_probability)
                     AND (predicted_probability < 0 OR predicted_probability > 1)) AS bad
  FROM s GROUP BY dt, as_of_date),
c AS (
  SELECT dt, sum(CASE WHEN as_of_date IS NOT NULL THEN dup ELSE 0 END) AS dup, sum(bad) AS bad,
    count(*) FILTER (WHERE n < 5) AS short FROM days GROUP BY dt)
SELECT dt, 'required_columns' AS "check", true AS passed, 0 AS violations FROM c
UNION ALL SELECT dt, 'no_duplicate_ranks', dup = 0, dup FROM c
UNION ALL SELECT dt, 'probability_range', bad = 0, bad FROM c
UNION ALL SELECT dt, 'top_k_picks', short = 0, short FROM c
"""


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks of every stored picks snapshot."""
    picks = Landed(spark, root).score_log().where(F.col("picked"))
    return Q.validate_predictions(picks, ["dt"]).orderBy("dt", "_order").drop("_order")


VALIDATE_METRICS_SQL = """
WITH c AS (
  SELECT dt, count(*) FILTER (WHERE precision_at_5 < 0 OR precision_at_5 > 1) AS p,
    count(*) FILTER (WHERE hit_rate < 0 OR hit_rate > 1) AS h FROM metric_log GROUP BY dt)
SELECT dt, 'required_columns' AS "check", true AS passed, 0 AS violations FROM c
UNION ALL SELECT dt, 'metric_columns', true, 0 FROM c
UNION ALL SELECT dt, 'precision_at_5_range', p = 0, p FROM c
UNION ALL SELECT dt, 'hit_rate_range', h = 0, h FROM c
"""


def validate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks of every stored metrics snapshot."""
    return Q.validate_metrics(Landed(spark, root).metric_log(), ["dt"]).orderBy("dt", "_order").drop("_order")


def validation_summary(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """Per layer: checks run, passed, and which failed."""
    landed = Landed(spark, root)
    picks = landed.score_log().where(F.col("picked"))
    metrics = landed.metric_log()
    feats = RunFrames(spark, root, run_date).features().drop("dt")
    latest_pick_dt = R.latest_dt(picks)
    latest_metric_dt = R.latest_dt(metrics)
    layers = {
        "prices": Q.validate_prices(landed_prices(spark, root)),
        "features": Q.validate_features(feats, params.MIN_HISTORY_ROWS),
        "predictions": Q.validate_predictions(picks.where(F.col("dt") == F.lit(latest_pick_dt))),
        "metrics": Q.validate_metrics(metrics.where(F.col("dt") == F.lit(latest_metric_dt))),
    }
    return Q.validation_summary(layers)


# --- selection and outcome ----------------------------------------------------------------


def diversified_top_k(spark: SparkSession, root: str, k: int = params.TOP_K) -> DataFrame:
    """Each date's sector-diversified top five by a stand-in score (RSI / 100)."""
    landed = Landed(spark, root)
    feats = I.history_features(landed.quotes())
    scored = feats.where(F.col("rsi_14d").isNotNull()).select(
        "date", "ticker", (F.col("rsi_14d") / 100.0).alias("score")
    )
    sectors = P.newest_profiles(landed.symbol_profiles()).select("ticker", "sector")
    rows = scored.join(sectors, "ticker", "left")
    picked = select_top_k(rows, ["date"], score="score", k=k)
    return picked.select("date", "ticker", "score", "sector", "sector_rank", "picked", "rank")


REALIZED_PICK_PRECISION_SQL = f"""
WITH picks AS (
  SELECT as_of_date, upper(trim(ticker)) AS ticker FROM ({reports.DEDUPE_PREDICTIONS_SQL}) WHERE picked),
lab AS (
  SELECT ticker, date AS as_of_date,
    CASE WHEN lead(date) OVER w IS NULL THEN NULL
         WHEN lead(high) OVER w - lead(open) OVER w >= 1.0 THEN 1.0 ELSE 0.0 END AS label
  FROM ({bars.LATEST_BARS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT p.as_of_date, count(*) AS picks, count(l.label) AS labelled, avg(l.label) AS precision_at_5,
  max(l.label) AS hit_rate
FROM picks p LEFT JOIN lab l USING (ticker, as_of_date) GROUP BY p.as_of_date
"""


def _outcomes(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """What followed each bar of ``symbols``: the label and the next bar's
    relative rise above its open."""
    bars = B.latest_bars(quotes).join(symbols, "ticker", "left_semi")
    w = I.symbol_window()
    high, open_ = F.lead("high").over(w), F.lead("open").over(w)
    label = F.when(high - open_ >= params.TARGET_MOVE, 1.0).otherwise(0.0)
    return bars.select("ticker", "date", F.when(F.lead("date").over(w).isNotNull(), label).alias("target"),
                       F.try_divide(high - open_, open_).alias("move"))


def realized_pick_precision(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily picks scored against what the next bar actually did.

    The label only needs each pick's next bar, so bars are limited to the
    picked symbols before the per-symbol window.
    """
    landed = Landed(spark, root)
    picks = (
        R.dedupe_predictions(landed.score_log())
        .where(F.col("picked"))
        .select("as_of_date", clean_symbol("ticker").alias("ticker"))
    )
    labels = _outcomes(landed.quotes(), picks.select("ticker").distinct()).withColumnRenamed("date", "as_of_date")
    joined = picks.join(labels, ["ticker", "as_of_date"], "left")
    return joined.groupBy("as_of_date").agg(
        F.count("*").alias("picks"),
        F.count("target").alias("labelled"),
        F.avg("target").alias("precision_at_5"),
        F.max("target").alias("hit_rate"),
    )


_OUTCOMES_SQL = f"""
SELECT ticker, date AS as_of_date,
  CASE WHEN lead(date) OVER w IS NULL THEN NULL
       WHEN lead(high) OVER w - lead(open) OVER w >= 1.0 THEN 1.0 ELSE 0.0 END AS label,
  (lead(high) OVER w - lead(open) OVER w) / nullif(lead(open) OVER w, 0) AS move
FROM ({bars.LATEST_BARS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

PROBABILITY_CALIBRATION_SQL = f"""
WITH s AS (SELECT upper(trim(ticker)) AS ticker, as_of_date, predicted_probability AS p
           FROM ({reports.DEDUPE_PREDICTIONS_SQL}) WHERE predicted_probability BETWEEN 0 AND 1)
SELECT least(CAST(floor(p * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS rows, avg(p) AS avg_probability,
  avg(label) AS observed_rate, avg((p - label) * (p - label)) AS brier
FROM s JOIN ({_OUTCOMES_SQL}) o USING (ticker, as_of_date) WHERE label IS NOT NULL GROUP BY 1
"""


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether stored probabilities match how often the next bar reached the target."""
    scores = Landed(spark, root).score_log()
    return R.probability_calibration(scores, _scored_outcomes(spark, root))


# NaN is found by its text: Parquet statistics leave it out, and isnan() is folded to false by them.
SELECTION_BENCHMARK_SQL = f"""
WITH s AS (
  SELECT upper(trim(ticker)) AS ticker, as_of_date, picked,
    row_number() OVER (PARTITION BY as_of_date ORDER BY CAST(predicted_probability AS VARCHAR) = 'nan', predicted_probability DESC, ticker) AS n
  FROM ({reports.DEDUPE_PREDICTIONS_SQL})),
c AS (
  SELECT ticker, as_of_date, 'diversified' AS selection FROM s WHERE picked
  UNION ALL SELECT ticker, as_of_date, 'plain' FROM s WHERE n <= 5
  UNION ALL SELECT ticker, as_of_date, 'universe' FROM s)
SELECT as_of_date, selection, count(*) AS picks, count(label) AS labelled, avg(label) AS "precision", avg(move) AS avg_move
FROM c LEFT JOIN ({_OUTCOMES_SQL}) o USING (ticker, as_of_date) GROUP BY as_of_date, selection
"""


def selection_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The diversified picks beside a plain top five and the whole universe."""
    return R.selection_benchmark(Landed(spark, root).score_log(), _scored_outcomes(spark, root))


def _scored_outcomes(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return _outcomes(landed.quotes(), landed.score_log().select(clean_symbol("ticker").alias("ticker")).distinct())


def score_past_date(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE,
                    score_date=params.DEFAULT_SCORE_DATE) -> DataFrame:
    """Scores, ranks and picks of a past date by a model that knows only what
    preceded it, beside what then happened."""
    feats = cut_lineage(RunFrames(spark, root, run_date).features())
    folds = small_copy(RN.past_date_folds(feats, score_date))
    stats, fit = RN.fit_folds(feats, folds)
    return RN.scored_folds(feats, folds, stats, fit).select(
        "ticker", F.col("fold_date").alias("as_of_date"), "sector", "predicted_probability", "rank", "sector_rank", "picked",
        "target")


def model_fold_diagnostics(spark: SparkSession, root: str, first=params.DEFAULT_BACKFILL_START,
                           last=params.DEFAULT_BACKFILL_END, days_per_batch: int = 20) -> DataFrame:
    """Size, class balance and fit quality of every walk-forward fit of the
    weekday runs in a range, to spot folds near separation.

    The runs of a batch share bars and indicators; finished feature rows are
    copied into each run, so the batch's size bounds that copying.
    """
    days, out = RN.weekdays(first, last), None
    if not days:
        raise ValueError(f"no weekday from {first} to {last}")
    for i in range(0, len(days), days_per_batch):
        feats = cut_lineage(RunFrames(spark, root, *days[i : i + days_per_batch]).features())
        found = RN.fold_diagnostics(feats, RN.backtest_folds(feats))
        out = found if out is None else out.unionByName(found)
    return out


def tune_regularization(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE,
                        penalties=params.PENALTIES) -> DataFrame:
    """Which penalty strength predicts unseen dates best, walk-forward."""
    feats = cut_lineage(RunFrames(spark, root, run_date).features())
    return RN.penalty_losses(feats, RN.backtest_folds(feats), penalties)


UNIVERSE_CHANGES_SQL = oracles.UNIVERSE_CHANGES_SQL


def universe_changes(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that entered or left the universe since the previous stored run day."""
    landed = Landed(spark, root)
    runs = landed.score_log().select("dt").where(F.col("dt").isNotNull()).distinct().collect()  # one per calendar day
    return RN.universe_changes(
        landed.quotes(), landed.watchlist_entries(), landed.symbol_profiles(), [r["dt"] for r in runs])
