"""What became of requested symbols, stored picks and stored runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import params
from pricelake.functions.columns import clean_symbol
from pricelake.operators import bars as B
from pricelake.operators import model as M
from pricelake.operators import profiles as P
from pricelake.operators import reports as R
from pricelake.operators import runs as RN
from pricelake.operators.watchlists import watchlist_symbols
from pricelake.plans import bars, reports
from pricelake.plans.analysis import RunFrames
from pricelake.schemas import OHLCV
from pricelake.session import cut_lineage, small_copy
from pricelake.sources.landed import Landed


def trace_symbols(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """Every watched symbol's way through a daily run, and where it dropped out."""
    run = RunFrames(spark, root, run_date)
    prices = run.prices().groupBy("ticker").agg(F.count("*").alias("price_rows"), F.max("date").alias("last_bar"))
    failed = F.coalesce(*[F.when(~F.coalesce(rule(), F.lit(False)), name) for _, name, rule in P.FUNNEL_STEPS], F.lit("passed"))
    parsed = cut_lineage(run.parsed().select("ticker", failed.alias("_filter")))
    filtered = not parsed.where("_filter = 'passed'").isEmpty()  # with an empty universe, all symbols get features
    features = cut_lineage(run.features().groupBy("ticker").agg(F.count("*").alias("feature_rows"), F.max("date").alias("_scored")))
    newest = features.agg(F.max("_scored")).first()[0]
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    outcome = F.when(F.col("price_rows") == 0, "no_prices")
    if filtered:
        outcome = outcome.when(F.col("_filter").isNull(), "no_profile").when(F.col("_filter") != "passed", F.col("_filter"))
    outcome = (outcome.when(F.col("price_rows") < params.MIN_HISTORY_ROWS, "short_history").when(F.col("feature_rows") == 0, "no_features")
               .when(F.col("_scored") < F.lit(newest), "not_current").otherwise("scorable"))
    return (
        watchlist_symbols(run.landed.watchlist_entries())
        .join(prices, "ticker", "left").join(parsed, "ticker", "left").join(features, "ticker", "left")
        .select("ticker", none("price_rows"), "last_bar", none("feature_rows"), "_filter", "_scored")
        .select("ticker", "price_rows", "last_bar", "feature_rows", outcome.alias("outcome"))
    )


def explain_scores(spark: SparkSession, root: str, run_date=params.DEFAULT_RUN_DATE) -> DataFrame:
    """What each feature adds to every scored symbol's log-odds."""
    feats = cut_lineage(RunFrames(spark, root, run_date).features())
    folds = small_copy(RN.final_folds(feats))
    stats, fit = RN.fit_folds(feats, folds)
    return M.contributions(RN.fold_scoring_rows(feats, folds), stats, fit).drop(*M.KEYS)


SIMULATE_TRADES_SQL = f"""
WITH s AS (SELECT upper(trim(ticker)) AS ticker, as_of_date, picked FROM ({reports.DEDUPE_PREDICTIONS_SQL})),
c AS (SELECT ticker, as_of_date, 'universe' AS selection FROM s UNION ALL
      SELECT ticker, as_of_date, 'diversified' FROM s WHERE picked),
b AS (SELECT ticker, date, open, CASE WHEN high - open >= 1.0 THEN open + 1 ELSE close END AS sale, high, close
      FROM ({bars.LATEST_BARS_SQL})),
t AS (SELECT c.*, CASE WHEN open > 0 AND high IS NOT NULL AND close IS NOT NULL THEN sale / open END AS x
      FROM c ASOF LEFT JOIN b ON c.ticker = b.ticker AND c.as_of_date < b.date),
d AS (SELECT as_of_date, selection, count(x) AS trades, coalesce(avg(x - 1), 0) AS gross_return,
        coalesce(avg(x * 0.999 / 1.001 - 1), 0) AS net_return FROM t GROUP BY ALL),
e AS (SELECT *, product(1 + net_return) OVER (PARTITION BY selection ORDER BY as_of_date) AS equity FROM d)
SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY selection ORDER BY as_of_date)) - 1 AS drawdown FROM e
"""


def simulate_trades(spark: SparkSession, root: str, cost: float = 0.001) -> DataFrame:
    """Returns of trading the stored picks, and the whole universe, in each symbol's next bar.

    A trade buys at the open and sells when the price has risen by the move
    that the model predicts, else at the close; ``cost`` is lost each time.
    """
    landed = Landed(spark, root)
    scores = R.dedupe_predictions(landed.score_log()).select(clean_symbol("ticker").alias("ticker"), "as_of_date", "picked")
    open_, high, close = (F.col(c) for c in ("open", "high", "close"))
    sale = F.when(high - open_ >= params.TARGET_MOVE, open_ + params.TARGET_MOVE).otherwise(close)
    gain = F.when((open_ > 0) & high.isNotNull() & close.isNotNull(), sale / open_)
    traded = B.latest_bars(landed.quotes()).join(scores.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "date", F.struct(gain.alias("gain")).alias("bar"), F.lit(None).cast("boolean").alias("picked"))
    # Latest dates first, and a day's scores before its bar: the last bar met is the next one.
    both = traded.unionByName(scores.select("ticker", F.col("as_of_date").alias("date"), F.lit(None).cast(traded.schema["bar"].dataType).alias("bar"), "picked"))
    back = Window.partitionBy("ticker").orderBy(F.desc("date"), F.col("bar").isNotNull())
    following = F.last("bar", ignorenulls=True).over(back)["gain"]
    chosen = F.array_compact(F.array(F.lit("universe"), F.when(F.col("picked"), "diversified")))
    trades = both.select("date", "bar", "picked", following.alias("gain")).where("bar IS NULL").select(
        F.col("date").alias("as_of_date"), F.explode(chosen).alias("selection"), "gain")
    none = lambda c: F.coalesce(c, F.lit(0.0))
    days = trades.groupBy("as_of_date", "selection").agg(
        F.count("gain").alias("trades"), none(F.avg(F.col("gain") - 1)).alias("gross_return"),
        none(F.avg(F.col("gain") * (1 - cost) / (1 + cost) - 1)).alias("net_return"))
    past = Window.partitionBy("selection").orderBy("as_of_date")  # one row per day
    days = days.withColumn("equity", F.product(F.col("net_return") + 1).over(past))
    return days.withColumn("drawdown", F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(past)) - 1)


RUNS_TO_REBUILD_SQL = f"""
WITH r AS (SELECT DISTINCT dt, CAST(dt AS DATE) AS d FROM score_log),
w AS (SELECT ticker FROM ({bars.UNION_WATCHLISTS_SQL})),
q AS (
  SELECT upper(trim(ticker)) AS ticker, CAST(ts AS DATE) AS date, fetched_at, batch_id,
    {', '.join(f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END AS {c}" for c in OHLCV)} FROM quotes),
v AS (SELECT * FROM q WHERE coalesce({', '.join(OHLCV)}) IS NOT NULL AND ticker IN (SELECT ticker FROM w)),
o AS (
  SELECT r.dt, r.d, v.*, v.fetched_at < r.d + INTERVAL 1 DAY AS known FROM r JOIN v ON v.date < r.d AND v.date >= r.d - INTERVAL 180 DAY),
n AS (
  SELECT dt, ticker, date, bool_or(known) AS before,
    arg_max({{{', '.join(f"'{c}': {c}" for c in OHLCV)}}}, (fetched_at, batch_id)) AS now,
    arg_max({{{', '.join(f"'{c}': {c}" for c in OHLCV)}}}, (fetched_at, batch_id)) FILTER (known) AS was
  FROM o GROUP BY dt, ticker, date)
SELECT r.dt, count(n.ticker) AS bars, count(*) FILTER (NOT before) AS added,
  count(*) FILTER (before AND now IS DISTINCT FROM was) AS revised,
  coalesce(bool_or(NOT before OR now IS DISTINCT FROM was) FILTER (n.ticker IS NOT NULL), false) AS rebuild
FROM r LEFT JOIN n USING (dt) GROUP BY r.dt
"""


def runs_to_rebuild(spark: SparkSession, root: str, lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Stored runs whose price window holds bars that came or changed after they ran.

    A delivered row is a symbol's bar from its own arrival until the next one's.
    Only late first rows, and rows that differ from the final bar, are matched
    with the runs that saw them; unchanged bars are counted per date.
    """
    landed = Landed(spark, root)
    days = sorted(r[0] for r in landed.score_log().select("dt").where("dt IS NOT NULL").distinct().collect())  # one per calendar day
    runs = spark.createDataFrame([(d,) for d in days], "dt string")
    dates = [RN.as_date(d) for d in days] or [_dt.date(1970, 1, 1)]
    ts = F.col("ts")
    scoped = landed.quotes().where((ts >= F.lit(_dt.datetime.combine(dates[0] - _dt.timedelta(days=lookback_days), _dt.time())))
                                   & (ts < F.lit(_dt.datetime.combine(dates[-1], _dt.time()))))
    rows = B.drop_empty_bars(B.normalize_quotes(scoped)).join(watchlist_symbols(landed.watchlist_entries()), "ticker", "left_semi")
    key = Window.partitionBy("ticker", "date")
    arrived = key.orderBy("fetched_at", "batch_id", *OHLCV)
    values, whole = F.struct(*OHLCV), arrived.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = cut_lineage(rows.select(
        "date", "fetched_at", F.lead("fetched_at").over(arrived).alias("until"), (F.row_number().over(arrived) == 1).alias("first"),
        (~values.eqNullSafe(F.last(values).over(whole))).alias("differs")))

    listed = F.array(*[F.struct(F.lit(d.isoformat()).alias("dt"), F.lit(d).alias("day"), F.lit(_dt.datetime.combine(
        d + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)).alias("ended")) for d in dates])
    date, fetched = F.col("date"), F.col("fetched_at")
    seen = F.filter(listed, lambda r: (date < r["day"]) & (date >= F.date_sub(r["day"], lookback_days)))
    added = F.filter(seen, lambda r: r["ended"] <= fetched)
    revised = F.filter(seen, lambda r: (fetched < r["ended"]) & (r["ended"] <= F.col("until")))
    count = lambda df, name: df.groupBy("dt").agg(F.sum("n").alias(name))
    each = lambda df, found: df.select(F.inline(found), F.lit(1).alias("n"))
    now = versions.where("first").groupBy("date").agg(F.count("*").alias("n")).select("n", F.inline(seen))
    late = versions.where(F.col("first") & (fetched >= F.date_add("date", 2)))  # others came before the next run ended
    changed = versions.where("differs AND until IS NOT NULL")
    out = runs.join(count(now, "bars"), "dt", "left").join(count(each(late, added), "added"), "dt", "left").join(
        count(each(changed, revised), "revised"), "dt", "left")
    out = out.select("dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars", "added", "revised")])
    return out.withColumn("rebuild", F.col("added") + F.col("revised") > 0)
