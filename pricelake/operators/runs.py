"""The daily run's data work, keyed by run day so many runs share one plan.

Every frame carries ``dt``, the run day as yyyy-MM-dd text (the snapshot
partition).  A single run is the one-element case; a backfill computes a
batch of run days in the same jobs: bars are reduced and indicators computed
once for all runs whose lookback windows hold them, and the model is fitted
for every (run, fold) group in the same Newton passes.
Each run sees only bars dated before its own day, so the result for a run
day does not depend on which other days are computed with it.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import params
from pricelake.operators import bars as B
from pricelake.operators import indicators as I
from pricelake.operators import model as M
from pricelake.operators import profiles as P
from pricelake.operators.ordering import dealt
from pricelake.operators.selection import diversified_top_k
from pricelake.operators.watchlists import watchlist_symbols
from pricelake.schemas import BAR_COLUMNS, FEATURE_COLUMNS
from pricelake.session import cut_lineage, small_copy


def as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def weekdays(first, last) -> list[_dt.date]:
    """Monday-to-Friday days from first to last, inclusive."""
    a, b = as_date(first), as_date(last)
    out = []
    while a <= b:
        if a.weekday() < 5:
            out.append(a)
        a += _dt.timedelta(days=1)
    return out


# --- bronze prices --------------------------------------------------------------


def watched_bars(quotes: DataFrame, watchlist_entries: DataFrame, run_dates: list,
                 lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Clean bars of watchlist symbols in the union of the runs' lookback windows.

    Every delivery counts, whenever it landed.  The window is pushed to the raw
    scan as a ts range; the symbol filter is a semi-join.
    """
    days = sorted({as_date(d) for d in run_dates})
    lo = days[0] - _dt.timedelta(days=lookback_days)
    hi = days[-1]
    ts = F.col("ts")
    scoped = quotes.where((ts >= F.lit(_dt.datetime.combine(lo, _dt.time()))) & (ts < F.lit(_dt.datetime.combine(hi, _dt.time()))))
    return B.latest_bars(scoped).join(watchlist_symbols(watchlist_entries), "ticker", "left_semi").select(*BAR_COLUMNS)


def prices_of_runs(bars: DataFrame, run_dates: list, lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Each run day d's share of ``bars``: those with d - lookback <= date < d."""
    run_list = F.array(*[F.lit(d) for d in sorted({as_date(d) for d in run_dates})])
    date = F.col("date")
    mine = F.filter(run_list, lambda r: (date < r) & (date >= F.date_sub(r, lookback_days)))
    return bars.select(*BAR_COLUMNS, F.explode(mine).alias("_run")).select(
        *BAR_COLUMNS, F.date_format("_run", "yyyy-MM-dd").alias("dt")
    )


def run_prices(quotes: DataFrame, watchlist_entries: DataFrame, run_dates: list,
               lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Per run day: the clean bars of watchlist symbols in its lookback window."""
    return prices_of_runs(watched_bars(quotes, watchlist_entries, run_dates, lookback_days), run_dates, lookback_days)


# --- bronze tickers ----------------------------------------------------------------


def run_tickers(run_symbols: DataFrame, symbol_profiles: DataFrame) -> DataFrame:
    """Per run: parsed newest profile of each of the run's symbols (raw tickers).

    ``run_symbols`` holds (dt, ticker).  The profile reduction runs once for
    all runs and is then joined to each run's symbols.
    """
    newest = P.newest_profiles(symbol_profiles).select(*P.PROFILE_COLUMNS)
    return run_symbols.select("dt", "ticker").distinct().join(newest, "ticker").select("dt", *P.PROFILE_COLUMNS)


def universe_changes(
    quotes: DataFrame,
    watchlist_entries: DataFrame,
    symbol_profiles: DataFrame,
    run_dates: list,
    lookback_days: int = params.LOOKBACK_DAYS,
) -> DataFrame:
    """Symbols entering or leaving the universe from one run day to the next,
    with profiles as they were known before each run day.

    A bar puts its symbol among the priced symbols of the run days from the
    next day until the symbol's next bar, or until the lookback ends.  So each
    (run day, symbol) comes from one bar, and bars are not copied into runs.
    A run day without prices takes the watchlists' symbols.
    """
    days = sorted({as_date(d) for d in run_dates})
    spark = quotes.sparkSession
    runs = spark.createDataFrame(
        [(i, d, days[i - 1] if i else None) for i, d in enumerate(days)], "run int, day date, previous date")
    if not days:
        days = [_dt.date.min + _dt.timedelta(days=lookback_days)]
    ts, watched = F.col("ts"), watchlist_symbols(watchlist_entries)
    scoped = quotes.where((ts >= F.lit(_dt.datetime.combine(days[0] - _dt.timedelta(days=lookback_days), _dt.time())))
                          & (ts < F.lit(_dt.datetime.combine(days[-1], _dt.time()))))
    sessions = B.drop_empty_bars(B.normalize_quotes(scoped)).select("ticker", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    until = F.least(following, F.date_add("date", lookback_days))
    numbered = F.array(*[F.struct(F.lit(i).alias("run"), F.lit(d).alias("day")) for i, d in enumerate(days)])
    priced = (
        sessions.join(watched, "ticker", "left_semi")
        .withColumn("_until", until)
        .select("ticker", F.inline(F.filter(numbered, lambda r: (r["day"] > F.col("date")) & (r["day"] <= F.col("_until")))))
    )
    priced = cut_lineage(priced)
    without = runs.join(priced.select("run").distinct(), "run", "left_anti")
    symbols = priced.unionByName(without.select("run", "day").crossJoin(watched))

    # Midnight UTC of the run day, whatever the session's time zone.
    start = F.timestamp_seconds(F.unix_date("day") * F.lit(86_400))
    known = (F.col("valid_from") < start) & (F.col("valid_to").isNull() | (F.col("valid_to") >= start))
    universe = P.filter_universe(symbols.join(P.symbol_history(symbol_profiles), "ticker").where(known))

    mine = Window.partitionBy("ticker").orderBy("run")
    run, last = F.col("run"), len(days) - 1
    entered = (run > 0) & ~F.lag("run").over(mine).eqNullSafe(run - 1)
    left = (run < last) & ~F.lead("run").over(mine).eqNullSafe(run + 1)
    change = lambda at, name: F.struct(at.alias("run"), F.lit(name).alias("change"))
    changes = universe.select("ticker", "sector", F.array_compact(F.array(
        F.when(entered, change(run, "entered")), F.when(left, change(run + 1, "left")))).alias("changes"))
    text = lambda c: F.date_format(c, "yyyy-MM-dd")
    return changes.select("ticker", "sector", F.inline("changes")).join(runs, "run").select(
        text("day").alias("dt"), text("previous").alias("previous_dt"), "ticker", "change", "sector")


# --- silver features ------------------------------------------------------------------


def run_features(
    prices: DataFrame,
    universe: DataFrame,
    min_rows: int = params.MIN_HISTORY_ROWS,
    warmup=params.WARMUP_COLUMNS,
) -> DataFrame:
    """Per run: indicators for the universe's bars, warm-up rows dropped,
    metadata attached.

    A run whose universe is empty keeps all its bars.  Symbols need at least
    ``min_rows`` bars in the run; that count is a full-frame window on the
    same (dt, ticker) spec as the indicators, so the plan has one exchange.
    """
    sizes = universe.groupBy("dt").agg(F.count("*").alias("_universe"))
    meta = universe.select("dt", "ticker", "name", "sector", "industry", F.lit(True).alias("_in_universe"))
    scoped = (
        prices.join(meta, ["dt", "ticker"], "left")
        .join(sizes, "dt", "left")
        .where(F.col("_in_universe") | (F.coalesce(F.col("_universe"), F.lit(0)) == 0))
    )
    feats = I.engineer_features(
        scoped.withColumnRenamed("dt", "_dt_run"),
        keep=("_dt_run", "name", "sector", "industry"),
        with_history_rows=True,
        partition=("_dt_run",),
    )
    kept = I.drop_warmup_rows(feats.where(F.col("n_rows") >= min_rows), warmup)
    return kept.select(
        F.col("_dt_run").alias("dt"), *BAR_COLUMNS, *FEATURE_COLUMNS, "name", "sector", "industry"
    )


def shared_run_features(bars: DataFrame, universe: DataFrame, run_dates: list, lookback_days: int = params.LOOKBACK_DAYS,
                        min_rows: int = params.MIN_HISTORY_ROWS) -> DataFrame:
    """``run_features`` of several runs over the same ``bars``, computed once for all of them.

    A run sees no bar before its lookback window, so its first rows lack some
    indicators; every other indicator looks back on rows that the run has, and
    is equal in all runs.  What a run lacks follows from a row's place in it:
    the numbers of a symbol's bars before the window's start and end.  Only
    finished rows are copied into the runs that keep them.
    """
    days = sorted({as_date(d) for d in run_dates})
    filled = {r[0] for r in universe.select("dt").distinct().collect()}
    meta = universe.select("dt", "ticker", "name", "sector", "industry", F.lit(True).alias("_in_universe"))
    if all(d.isoformat() in filled for d in days):
        bars = bars.join(universe.select("ticker").distinct(), "ticker", "left_semi")
    # Few bars become many rows, so they are spread over all tasks whatever their size.
    feats = I.engineer_features(dealt(bars, "ticker"))
    history, place = Window.partitionBy("ticker"), F.row_number().over(I.symbol_window())
    earlier = lambda day: F.count_if(F.col("date") < F.lit(day)).over(history)
    bounds = {}
    for i, day in enumerate(days):
        bounds |= {f"_lo{i}": earlier(day - _dt.timedelta(days=lookback_days)), f"_hi{i}": earlier(day)}
    placed = feats.select("*", place.alias("_n"), *[c.alias(name) for name, c in bounds.items()])
    runs = F.array(*[F.struct(F.lit(d.isoformat()).alias("dt"), F.lit(d.isoformat() in filled).alias("_filtered"),
                              (F.col("_n") - F.col(f"_lo{i}")).alias("_place"), (F.col(f"_hi{i}") - F.col("_n")).alias("_after"))
                     for i, d in enumerate(days)])
    # The warm-up ends with the first full long window.
    kept = F.filter(runs, lambda r: (r["_place"] >= params.WINDOW_LONG) & (r["_after"] >= 0) & (r["_place"] + r["_after"] >= min_rows))
    rows = I.drop_warmup_rows(placed).select(*BAR_COLUMNS, *FEATURE_COLUMNS, F.inline(kept))
    # Rows that an indicator looks back on, where a run's rows after the warm-up may lack some.
    needs = {"volatility_20d": params.WINDOW_LONG + 1, "sma_50d": params.WINDOW_EXTRA_LONG, "price_vs_sma50": params.WINDOW_EXTRA_LONG}
    rows = rows.withColumns({c: F.when(F.col("_place") >= n, F.col(c)) for c, n in needs.items()} | {
        "target": F.when(F.col("_after") > 0, F.col("target"))})
    return rows.join(meta, ["dt", "ticker"], "left").where(F.col("_in_universe") | ~F.col("_filtered")).select(
        "dt", *BAR_COLUMNS, *FEATURE_COLUMNS, "name", "sector", "industry")


# --- folds ---------------------------------------------------------------------------


def run_dates_table(features: DataFrame) -> DataFrame:
    """Distinct (dt, date) of the runs' feature rows, numbered per run.

    One row per run and session: bounded by the calendar, not the data.
    """
    d = features.select("dt", "date").distinct()
    w = Window.partitionBy("dt")
    return d.select(
        "dt",
        "date",
        F.row_number().over(w.orderBy("date")).alias("_asc"),
        F.row_number().over(w.orderBy(F.desc("date"))).alias("_desc"),
        F.count("*").over(w).alias("_dates"),
    )


def final_folds(features: DataFrame) -> DataFrame:
    """(dt, fold_date) = each run's newest feature date."""
    return features.groupBy("dt").agg(F.max("date").alias("fold_date"))


def past_date_folds(features: DataFrame, score_date) -> DataFrame:
    """(dt, fold_date) to score ``score_date`` instead of a run's newest date.

    A run without labelled rows before that date has no fold; one without rows
    on it scores its newest date.
    """
    day = F.lit(as_date(score_date))
    found = features.groupBy("dt").agg(
        F.count_if((F.col("date") < day) & F.col("target").isNotNull()).alias("_train"),
        F.count_if(F.col("date") == day).alias("_dated"),
        F.max("date").alias("_newest"),
    )
    chosen = F.when(F.col("_dated") > 0, day).otherwise(F.col("_newest"))
    return found.where("_train > 0").select("dt", chosen.alias("fold_date"))


def backtest_folds(features: DataFrame, test_days: int = params.TEST_DAYS, skip_first: int = 10) -> DataFrame:
    """The last ``test_days`` distinct dates of each run; if there are no more
    than that, all but the first ``skip_first``."""
    t = run_dates_table(features)
    many = F.col("_dates") > test_days
    chosen = F.when(many, F.col("_desc") <= test_days).otherwise(F.col("_asc") > skip_first)
    return t.where(chosen).select("dt", F.col("date").alias("fold_date"))


def fold_scoring_rows(features: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows dated on each fold's date (the rows that fold scores)."""
    f = folds.select("dt", F.col("fold_date").alias("date"))
    return features.join(F.broadcast(f), ["dt", "date"]).withColumn("fold_date", F.col("date"))


# --- fitting, scoring, selection ----------------------------------------------------------

KEYS = M.KEYS


def training_rows(features: DataFrame, feature_names=params.MODEL_FEATURES) -> DataFrame:
    """The labelled rows, from which each fold takes those dated before it."""
    return features.where(F.col("target").isNotNull()).select("dt", "date", "target", *feature_names)


def fit_folds(features: DataFrame, folds: DataFrame, min_rows: int = 1, penalty: float = 1.0) -> tuple[DataFrame, M.FitResult]:
    """Statistics of every fold, and the fits of those with ``min_rows`` training
    rows and both classes.

    ``features`` is read several times, so it should be a stored table.
    """
    rows = training_rows(features)
    stats = M.training_statistics(rows, small_copy(folds.select(*KEYS)))
    return stats, M.fit_logistic(rows, stats.where(F.col("n_rows") >= min_rows), penalty=penalty)


def fold_diagnostics(features: DataFrame, folds: DataFrame, min_rows: int = params.MIN_TRAIN_ROWS) -> DataFrame:
    """Size, class balance and quality of every fold's fit, one row per fold."""
    spark = features.sparkSession
    folds = small_copy(folds.select(*KEYS))
    stats, fit = fit_folds(features, folds, min_rows)
    fits = spark.createDataFrame(
        [(*k, f.passes, f.converged, f.loss, float(np.abs(f.theta[1:]).max())) for k, f in fit.folds.items()],
        "dt string, fold_date date, passes int, converged boolean, final_loss double, largest_coefficient double")
    n = F.coalesce("n_rows", F.lit(0)).cast("long")
    return folds.join(M.fold_sizes(stats), KEYS, "left").join(fits, KEYS, "left").select(
        F.to_date("dt").alias("run_date"), F.col("fold_date").alias("as_of_date"), n.alias("training_rows"),
        F.round(F.coalesce("positive_rate", F.lit(0.0)) * n).cast("long").alias("positives"), "positive_rate",
        F.col("passes").isNotNull().alias("fitted"), "passes", "converged", "final_loss", "largest_coefficient")


def penalty_losses(features: DataFrame, folds: DataFrame, penalties, min_rows: int = params.MIN_TRAIN_ROWS) -> DataFrame:
    """Mean log-loss on the folds' own dates for every penalty; the best is marked.

    Every fold is fitted on what preceded it, so its date is unseen.  Of equal
    losses the greater penalty is best.
    """
    spark = features.sparkSession
    rows, folds = training_rows(features), small_copy(folds.select(*KEYS))
    stats = M.training_statistics(rows, folds)
    unseen = fold_scoring_rows(features, folds).where(F.col("target").isNotNull())
    tried = spark.createDataFrame([(float(q),) for q in sorted(set(penalties))], "penalty double")
    scored = None
    for q in sorted(set(penalties)):
        fit = M.fit_logistic(rows, stats.where(F.col("n_rows") >= min_rows), penalty=float(q))
        mine = M.score(unseen, stats, fit).select(F.lit(float(q)).alias("penalty"), *KEYS, "target", "log_odds")
        scored = mine if scored is None else scored.unionByName(mine)
    against = F.when(F.col("target") == 1, -F.col("log_odds")).otherwise(F.col("log_odds"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    losses = scored.groupBy("penalty").agg(
        F.count_distinct(*KEYS).alias("folds"), F.count("*").alias("scored_rows"), F.avg(loss).alias("log_loss"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("log_loss"), F.desc("penalty")))  # one row per penalty
    none = F.lit(0).cast("long")
    return tried.join(losses, "penalty", "left").select(
        "penalty", F.coalesce("folds", none).alias("folds"), F.coalesce("scored_rows", none).alias("scored_rows"), "log_loss",
        (F.col("log_loss").isNotNull() & (place == 1)).alias("best"))


def scored_folds(features: DataFrame, folds: DataFrame, stats: DataFrame, fit, k: int = params.TOP_K,
                 quotas=None) -> DataFrame:
    """Score each fold's date with its fold's model and select its picks."""
    rows = fold_scoring_rows(features, folds)
    scored = M.score(rows, stats, fit)
    return diversified_top_k(scored, KEYS, score="predicted_probability", k=k, quotas=quotas)


def predictions(scored: DataFrame) -> DataFrame:
    """The gold prediction rows of each run's final fold."""
    return scored.select(
        "dt",
        *BAR_COLUMNS,
        "name",
        "sector",
        "industry",
        "predicted_probability",
        F.col("fold_date").alias("as_of_date"),
        "rank",
        "sector_rank",
        F.col("close").alias("last_close"),
        "top_features",
        "picked",
    )


def backtest_metrics(scored: DataFrame, evaluated: DataFrame) -> DataFrame:
    """One row per fold of ``evaluated`` (keys and the training set's
    positive_rate): precision@k and hit rate of its picks, and rows scored."""
    y = F.col("target")
    per_fold = scored.groupBy(*KEYS).agg(
        F.count("*").alias("num_tickers_scored"),
        F.avg(F.when(F.col("picked"), y)).alias("precision_at_5"),
        F.max(F.when(F.col("picked"), y)).alias("_best"),
    )
    return per_fold.join(F.broadcast(evaluated), KEYS).select(
        "dt",
        F.col("fold_date").alias("as_of_date"),
        "precision_at_5",
        F.when(F.col("_best").isNotNull(), F.when(F.col("_best") >= 1, F.lit(1.0)).otherwise(F.lit(0.0))).alias("hit_rate"),
        F.col("num_tickers_scored").cast("bigint"),
        "positive_rate",
    )
