"""Report datasets over stored run outputs (scores and evaluation metrics).

Runs write overlapping snapshots (``dt`` = run day): a scored date appears
in every rerun and an evaluated date in up to 30 runs.  Reports either read
the snapshots as stored or first keep the newest run's row per key
(``dedupe_predictions`` / ``dedupe_metrics``); each function says which.
All are aggregations, filters and small top-k selections; the newest-run
reductions are keyed aggregations with map-side combine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import clean_symbol, nan_to_null

SCORE_COLUMNS = (
    "dt", "as_of_date", "ticker", "name", "sector", "industry", "predicted_probability",
    "rank", "sector_rank", "last_close", "top_features", "picked",
)
METRIC_COLUMNS = ("as_of_date", "precision_at_5", "hit_rate", "num_tickers_scored", "positive_rate")


def _date_lit(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


# --- reading snapshots ------------------------------------------------------


def prediction_history(score_log: DataFrame) -> DataFrame:
    """All stored scores; a missing as_of_date (older layout) becomes dt's date."""
    return score_log.select(
        "dt",
        F.coalesce(F.col("as_of_date"), F.to_date("dt")).alias("as_of_date"),
        *SCORE_COLUMNS[2:],
    )


def newest_per_key(df: DataFrame, keys: list[str], order: str = "dt") -> DataFrame:
    """The row with the greatest ``order``, a day as text, per key; exact repeats collapse.

    One number per row, its day followed by a hash that settles ties, is
    reduced per key by hashing; only rows that hold their key's greatest number
    are kept.  Whole rows are neither sorted nor aggregated.
    """
    hash_bits = 46  # with 17 bits for the day: until the year 2328
    others = sorted(c for c in df.columns if c not in keys)
    day = F.coalesce(F.unix_date(F.col(order).try_cast("date")), F.lit(0)).cast("long")
    stamp = F.shiftleft(day, hash_bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*others), 64 - hash_bits))
    stamped = df.withColumn("_stamp", stamp)
    newest = stamped.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.max("_stamp").alias("_newest"))
    same = F.col("_stamp") == F.col("_newest")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return stamped.join(newest.hint("shuffle_hash"), same, "left_semi").select(*df.columns).distinct()


def dedupe_predictions(score_log: DataFrame) -> DataFrame:
    """Newest run's row per (as_of_date, ticker)."""
    return newest_per_key(prediction_history(score_log), ["as_of_date", "ticker"])


def dedupe_metrics(metric_log: DataFrame) -> DataFrame:
    """Newest run's row per as_of_date, so late labels replace NULL metrics."""
    cols = [*METRIC_COLUMNS, "dt"]
    return newest_per_key(metric_log.select(*cols), ["as_of_date"])


def latest_dt(df: DataFrame):
    """The greatest snapshot date (one scalar to the driver); None if empty."""
    return df.agg(F.max("dt")).first()[0]


def latest_snapshot(score_log: DataFrame) -> DataFrame:
    """Every row of the newest snapshot, exact repeats kept.

    The greatest dt is resolved first so the filter is a literal, which
    prunes partitions on a dt-partitioned table.
    """
    d = latest_dt(score_log)
    if d is None:
        return score_log.limit(0)
    return score_log.where(F.col("dt") == F.lit(d))


def snapshot_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, dt) with its row count, sorted."""
    parts = [df.groupBy("dt").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "dt", "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "dt")


# --- one scored date -----------------------------------------------------------


def scored_on(score_log: DataFrame, d=None) -> tuple[DataFrame, object]:
    """Newest-run rows of one as_of_date (default the newest) and that date.

    The date is filtered before the reduction, so only its rows are shuffled.
    NaN probabilities become NULL.
    """
    history = prediction_history(score_log)
    if d is None:
        d = history.agg(F.max("as_of_date")).first()[0]
    rows = newest_per_key(history.where(F.col("as_of_date") == _date_lit(d)), ["as_of_date", "ticker"])
    return rows.withColumn("predicted_probability", nan_to_null("predicted_probability")), d


def prediction_dates(score_log: DataFrame) -> DataFrame:
    """Dates with stored picks, newest first, with distinct picked tickers."""
    picks = prediction_history(score_log).where(F.col("picked"))
    return picks.groupBy("as_of_date").agg(F.count_distinct("ticker").alias("picks")).orderBy(F.desc("as_of_date"))


def picks_for_date(score_log: DataFrame, d=None) -> DataFrame:
    day, _ = scored_on(score_log, d)
    return day.where(F.col("picked")).select(
        "rank", "ticker", "name", "sector", "industry", "predicted_probability", "last_close", "sector_rank",
        "top_features",
    ).orderBy("rank", "ticker")


def headline_kpis(score_log: DataFrame, metric_log: DataFrame, d=None) -> DataFrame:
    day, d = scored_on(score_log, d)
    scored = day.agg(
        F.count("*").alias("tickers_scored"),
        F.max(F.when(F.col("picked"), F.col("predicted_probability"))).alias("best_probability"),
    )
    quality = dedupe_metrics(metric_log).agg(
        F.avg(nan_to_null("precision_at_5")).alias("avg_precision_at_5"),
        F.avg(nan_to_null("hit_rate")).alias("avg_hit_rate"),
    )
    return scored.crossJoin(quality).select(
        _date_lit(d).alias("as_of_date"), "tickers_scored", "best_probability", "avg_precision_at_5", "avg_hit_rate"
    )


def top_probabilities(score_log: DataFrame, d=None, n: int = 20) -> DataFrame:
    day, _ = scored_on(score_log, d)
    cutoff = day.agg(F.min(F.when(F.col("picked"), F.col("predicted_probability"))).alias("pick_cutoff"))
    top = (
        day.where(F.col("predicted_probability").isNotNull())
        .orderBy(F.desc("predicted_probability"), F.asc("ticker"))
        .limit(n)
        .select("ticker", "predicted_probability", "picked")
    )
    return top.crossJoin(cutoff).orderBy(F.desc("predicted_probability"), F.asc("ticker"))


def probability_histogram(score_log: DataFrame, d=None, bins: int = 30) -> DataFrame:
    day, _ = scored_on(score_log, d)
    p = F.col("predicted_probability")
    b = F.least(F.floor(p * F.lit(bins)).cast("int") + F.lit(1), F.lit(bins))
    return (
        day.where((p >= 0) & (p <= 1))
        .groupBy(b.alias("bin"))
        .agg(F.count("*").alias("rows"))
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
            (F.col("bin") / F.lit(float(bins))).alias("upper"),
            "rows",
        )
        .orderBy("bin")
    )


def picks_by_sector(score_log: DataFrame, d=None) -> DataFrame:
    day, _ = scored_on(score_log, d)
    return (
        day.where(F.col("picked") & F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.count("*").alias("picks"))
        .orderBy(F.desc("picks"), "sector")
    )


def sector_probability_stats(score_log: DataFrame, d=None) -> DataFrame:
    day, _ = scored_on(score_log, d)
    return (
        day.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.avg("predicted_probability").alias("avg_probability"),
            F.max("predicted_probability").alias("max_probability"),
            F.count("*").alias("rows"),
        )
        .orderBy(F.desc("avg_probability"), "sector")
    )


# --- evaluation metrics -------------------------------------------------------


def rolling_metrics(metric_log: DataFrame, window: int = 5) -> DataFrame:
    """Five-day trailing means of the newest metrics; empty below 5 days.

    The frame runs over one row per evaluated date, a table bounded by the
    calendar, so an unpartitioned window is safe here.
    """
    daily = dedupe_metrics(metric_log)
    w = Window.orderBy("as_of_date").rowsBetween(1 - window, 0)
    enough = daily.agg(F.count("*").alias("_days"))
    return (
        daily.crossJoin(enough)
        .where(F.col("_days") >= window)
        .select(
            "as_of_date",
            "precision_at_5",
            "hit_rate",
            F.avg("precision_at_5").over(w).alias("precision_5d_avg"),
            F.avg("hit_rate").over(w).alias("hit_rate_5d_avg"),
        )
        .orderBy("as_of_date")
    )


def performance_summary(metric_log: DataFrame) -> DataFrame:
    return dedupe_metrics(metric_log).agg(
        F.count("*").alias("days_evaluated"),
        F.avg("precision_at_5").alias("avg_precision_at_5"),
        F.avg("hit_rate").alias("avg_hit_rate"),
        F.max("precision_at_5").alias("best_precision_at_5"),
    )


def metrics_history(metric_log: DataFrame, n: int = 30) -> DataFrame:
    return (
        dedupe_metrics(metric_log)
        .orderBy(F.desc("as_of_date"))
        .limit(n)
        .select(
            "as_of_date",
            F.round("precision_at_5", 3).alias("precision_at_5"),
            F.round("hit_rate", 3).alias("hit_rate"),
            "num_tickers_scored",
            F.round("positive_rate", 3).alias("positive_rate"),
        )
        .orderBy(F.desc("as_of_date"))
    )


def metrics_overall(metric_log: DataFrame) -> DataFrame:
    # Means of decimals are exact, so a mean on a rounding tie does not depend on the order of rows.
    mean = lambda c: F.round(F.avg(F.col(c).cast("decimal(22,12)")), 3).cast("double")
    return dedupe_metrics(metric_log).agg(
        F.count("*").alias("unique_days_evaluated"),
        mean("precision_at_5").alias("avg_precision_at_5"),
        mean("hit_rate").alias("avg_hit_rate"),
        F.round(F.min("precision_at_5"), 3).alias("min_precision"),
        F.round(F.max("precision_at_5"), 3).alias("max_precision"),
        F.round(F.avg("num_tickers_scored"), 0).alias("avg_tickers_scored"),
    )


def model_drift(metric_log: DataFrame, today=_dt.date(2027, 1, 1), days: int = 7) -> DataFrame:
    """Last week's mean precision against the all-time mean, in one pass."""
    p = F.col("precision_at_5")
    recent = F.col("as_of_date") >= F.date_sub(_date_lit(today), days)
    agg = metric_log.where(p.isNotNull()).agg(
        F.avg(F.when(recent, p)).alias("last_7d_precision"),
        F.avg(p).alias("overall_precision"),
    )
    return agg.select("last_7d_precision", "overall_precision",
                      (F.col("last_7d_precision") - F.col("overall_precision")).alias("drift"))


def metrics_recent_raw(metric_log: DataFrame, n: int = 30) -> DataFrame:
    order = [F.desc("as_of_date"), F.desc("dt"), F.desc_nulls_last("precision_at_5"), F.desc_nulls_last("hit_rate")]
    return (
        metric_log.orderBy(*order)
        .limit(n)
        .select("as_of_date", F.round("precision_at_5", 3).alias("precision"), "hit_rate")
    )


def backtest_summary(metric_log: DataFrame) -> DataFrame:
    """Per run: evaluated days, labelled days, mean precision and hit rate."""
    return (
        metric_log.distinct()
        .groupBy("dt")
        .agg(
            F.count("*").alias("days"),
            F.count("precision_at_5").alias("labelled_days"),
            F.avg("precision_at_5").alias("avg_precision_at_5"),
            F.avg("hit_rate").alias("avg_hit_rate"),
        )
        .orderBy("dt")
    )


# --- stored top-five picks across all snapshots -----------------------------------------


def stored_top_picks(score_log: DataFrame, k: int = 5) -> DataFrame:
    """Picked rows ranked within the top k, every snapshot; a NaN probability is NULL."""
    return _top_picks(score_log, k).withColumn("predicted_probability", nan_to_null("predicted_probability"))


def _top_picks(score_log: DataFrame, k: int) -> DataFrame:
    return score_log.where(F.col("picked") & (F.col("rank") <= k))


def picks_for_run(score_log: DataFrame, dt: str | None = None, k: int = 5) -> DataFrame:
    if dt is None:
        dt = latest_dt(score_log)
    return (
        _top_picks(score_log.where(F.col("dt") == F.lit(dt)), k)
        .select("rank", "ticker", "sector", "industry", "predicted_probability", "last_close", "top_features",
                "as_of_date")
        .orderBy("rank", "ticker")
    )


def latest_picks(score_log: DataFrame, k: int = 5) -> DataFrame:
    return picks_for_run(score_log, None, k).drop("top_features")


def sector_pick_stats(score_log: DataFrame, k: int = 5) -> DataFrame:
    p = F.col("predicted_probability")
    return (
        stored_top_picks(score_log, k)
        .groupBy("sector")
        .agg(
            F.count("*").alias("times_in_top5"),
            F.avg(p).alias("avg_probability"),
            F.min(p).alias("min_probability"),
            F.max(p).alias("max_probability"),
            F.count_distinct("as_of_date").alias("unique_days"),
        )
        .orderBy(F.desc("times_in_top5"), F.asc_nulls_first("sector"))
    )


def frequent_picks(score_log: DataFrame, k: int = 5, n: int = 20) -> DataFrame:
    order = [F.desc("times_in_top5"), F.asc("ticker"), F.asc_nulls_first("sector")]
    return (
        stored_top_picks(score_log, k)
        .groupBy("ticker", "sector")
        .agg(
            F.count("*").alias("times_in_top5"),
            F.avg("predicted_probability").alias("avg_probability"),
            F.avg("last_close").alias("avg_close_price"),
            F.min("as_of_date").alias("first_picked"),
            F.max("as_of_date").alias("last_picked"),
        )
        .orderBy(*order)
        .limit(n)
    )


def daily_probability_stats(score_log: DataFrame, n: int = 30) -> DataFrame:
    p = F.col("predicted_probability")
    return (
        score_log.where(F.col("picked"))
        .withColumn("predicted_probability", nan_to_null("predicted_probability"))
        .groupBy("as_of_date")
        .agg(
            F.count("*").alias("tickers_scored"),
            F.avg(p).alias("avg_probability"),
            F.max(p).alias("max_probability"),
            F.min(p).alias("min_probability"),
        )
        .orderBy(F.desc_nulls_last("as_of_date"))
        .limit(n)
    )


def picks_rounded(score_log: DataFrame, k: int = 5) -> DataFrame:
    return (
        stored_top_picks(score_log, k)
        .select("rank", "ticker", "sector", F.round("predicted_probability", 4).alias("prob"), "last_close",
                "as_of_date")
        .orderBy("rank", "ticker", "as_of_date")
    )


# --- how the selection moves ---------------------------------------------------------------


def sector_rotation(score_log: DataFrame) -> DataFrame:
    """Each sector's share of a week's picks; weeks start on Monday, NULL is a sector."""
    picks = dedupe_predictions(score_log).where(F.col("picked"))
    counts = picks.groupBy(F.to_date(F.date_trunc("week", "as_of_date")).alias("week_start"), "sector").agg(
        F.count("*").alias("picks"))
    week = Window.partitionBy("week_start")
    return counts.withColumn("share", F.col("picks") / F.sum("picks").over(week))


def pick_turnover(score_log: DataFrame) -> DataFrame:
    """Per run day, its picks and how many of them the previous run day picked too."""
    days = score_log.select("dt").distinct()
    days = days.withColumn("previous_dt", F.lag("dt").over(Window.orderBy("dt")))  # one row per run day
    picks = score_log.where(F.col("picked")).select("dt", clean_symbol("ticker").alias("ticker")).distinct()
    before = picks.select(F.col("dt").alias("previous_dt"), "ticker", F.lit(1).alias("again"))
    per_day = picks.join(days, "dt").join(before, ["previous_dt", "ticker"], "left").groupBy("dt").agg(
        F.count("*").alias("picks"), F.count("again").alias("kept"))
    return days.join(per_day, "dt", "left").select(
        "dt", "previous_dt", F.coalesce("picks", F.lit(0)).alias("picks"),
        F.when(F.col("previous_dt").isNotNull(), F.coalesce("kept", F.lit(0))).alias("kept"))


# --- scores against what happened ------------------------------------------------


def _with_outcome(scores: DataFrame, outcomes: DataFrame, how: str) -> DataFrame:
    """Scores with the ``outcomes`` (ticker, date, target, ...) of their bar."""
    bars = outcomes.withColumnsRenamed({"ticker": "_bar", "date": "_date"})
    return scores.join(bars, (clean_symbol("ticker") == F.col("_bar")) & (F.col("as_of_date") == F.col("_date")), how)


def probability_calibration(score_log: DataFrame, outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted probabilities against observed label rates, in equal bins.

    Newest-run scores count, picked or not, if they lie in [0, 1] and their
    bar has a label.
    """
    p, y = F.col("predicted_probability"), F.col("target")
    scores = dedupe_predictions(score_log).where((p >= 0) & (p <= 1))  # NaN is greater than any number
    labelled = _with_outcome(scores, outcomes.where(y.isNotNull()), "inner")
    place = F.least(F.floor(p * bins).cast("int") + 1, F.lit(bins))
    return labelled.groupBy(place.alias("bin")).agg(
        F.count("*").alias("rows"), F.avg(p).alias("avg_probability"), F.avg(y).alias("observed_rate"),
        F.avg((p - y) * (p - y)).alias("brier"))


def selection_benchmark(score_log: DataFrame, outcomes: DataFrame, k: int = 5) -> DataFrame:
    """Outcome of the stored picks, of a plain top k, and of the whole universe.

    ``outcomes`` also holds ``move``, the next bar's relative rise above its
    open, which unlike the label doesn't depend on the share price.
    """
    p = nan_to_null("predicted_probability")
    best = Window.partitionBy("as_of_date").orderBy(p.desc_nulls_last(), "ticker")
    scores = dedupe_predictions(score_log).withColumn("_plain", F.row_number().over(best) <= k)
    chosen = F.array_compact(F.array(
        F.when(F.col("picked"), "diversified"), F.when(F.col("_plain"), "plain"), F.lit("universe")))
    return (
        _with_outcome(scores, outcomes, "left")
        .select("as_of_date", F.explode(chosen).alias("selection"), "target", "move")
        .groupBy("as_of_date", "selection")
        .agg(F.count("*").alias("picks"), F.count("target").alias("labelled"), F.avg("target").alias("precision"),
             F.avg("move").alias("avg_move"))
    )
