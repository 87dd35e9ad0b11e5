"""Jobs over landed deliveries: clean bars, revisions, delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import params
from pricelake.operators import bars as B
from pricelake.operators import deliveries as D
from pricelake.operators import profiles as P
from pricelake.operators import watchlists as WL
from pricelake.session import lake_root
from pricelake.sources import lake as L
from pricelake.sources.landed import Landed

# Shared SQL fragment: quotes with a clean symbol, bar day and NaN as NULL.
_CLEAN_QUOTES_SQL = """
  SELECT batch_id, upper(trim(ticker)) AS ticker, CAST(ts AS DATE) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         fetched_at
  FROM quotes
"""

_NON_EMPTY = "NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)"

LATEST_BARS_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}), c AS (SELECT * FROM q WHERE {_NON_EMPTY})
SELECT ticker, date, open, high, low, close, volume, batch_id, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC, batch_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
"""


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean bar per symbol and session from every delivery; newest wins."""
    return B.latest_bars(Landed(spark, root).quotes())


AS_OF_BARS_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}),
c AS (SELECT * FROM q WHERE {_NON_EMPTY} AND fetched_at < TIMESTAMPTZ '2026-12-01 00:00:00+00')
SELECT ticker, date, open, high, low, close, volume, batch_id, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC, batch_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
"""


def as_of_bars(spark: SparkSession, root: str, instant: str = params.DEFAULT_AS_OF_INSTANT) -> DataFrame:
    """Bars as known before ``instant``: backtests without later corrections."""
    return B.as_of_bars(Landed(spark, root).quotes(), instant)


LATE_BAR_REVISIONS_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}), c AS (SELECT * FROM q WHERE {_NON_EMPTY}),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, batch_id DESC,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
      volume DESC NULLS LAST) AS rn_last,
    row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at ASC, batch_id ASC,
      open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST, close ASC NULLS FIRST,
      volume ASC NULLS FIRST) AS rn_first
  FROM c)
SELECT ticker, date,
  count(DISTINCT (open, high, low, close, volume)) AS versions,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  max(CASE WHEN rn_first = 1 THEN close END) AS first_close,
  max(CASE WHEN rn_last = 1 THEN close END) AS last_close
FROM ranked GROUP BY ticker, date
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""


def late_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose values changed between deliveries: first and final values."""
    return B.late_bar_revisions(Landed(spark, root).quotes())


TRADING_DATE_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(isodow(CAST(ts AS DATE)) AS INTEGER) AS weekday,
  CAST(CASE isodow(CAST(ts AS DATE)) WHEN 6 THEN CAST(ts AS DATE) - INTERVAL 1 DAY
       WHEN 7 THEN CAST(ts AS DATE) - INTERVAL 2 DAY ELSE CAST(ts AS DATE) END AS DATE) AS trading_date,
  count(*) AS rows
FROM quotes GROUP BY 1
"""


def trading_date(spark: SparkSession, root: str) -> DataFrame:
    """Each bar day with its weekday and trading date (weekends to Friday)."""
    return B.trading_days(Landed(spark, root).quotes())


MISSING_SYMBOLS_SQL = f"""
WITH req AS (
  SELECT DISTINCT batch_id, upper(trim(t.sym)) AS ticker, fetched_at
  FROM (SELECT batch_id, fetched_at, unnest(requested) AS sym FROM fetch_batches) t
  WHERE t.sym IS NOT NULL),
landed AS (SELECT DISTINCT batch_id, ticker FROM ({_CLEAN_QUOTES_SQL}) q WHERE {_NON_EMPTY})
SELECT r.batch_id, r.ticker, r.fetched_at FROM req r
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.batch_id = r.batch_id AND l.ticker = r.ticker)
"""


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery, the requested symbols for which nothing usable landed."""
    landed = Landed(spark, root)
    return D.missing_symbols(landed.fetch_batches(), landed.quotes())


BATCH_QUALITY_REPORT_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}),
req AS (
  SELECT batch_id, count(DISTINCT upper(trim(sym))) AS requested
  FROM (SELECT batch_id, unnest(requested) AS sym FROM fetch_batches) GROUP BY batch_id),
agg AS (
  SELECT batch_id,
    count(DISTINCT CASE WHEN {_NON_EMPTY} THEN ticker END) AS landed,
    count(*) AS rows,
    count(*) FILTER (WHERE NOT ({_NON_EMPTY})) AS empty_rows,
    count(*) FILTER (WHERE {_NON_EMPTY} AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)) AS null_prices,
    count(*) FILTER (WHERE volume < 0) AS negative_volume,
    count(*) FILTER (WHERE high < low) AS inverted,
    count(*) - count(DISTINCT (ticker, date)) AS repeated,
    count(*) FILTER (WHERE isodow(date) >= 6) AS weekend
  FROM q GROUP BY batch_id)
SELECT b.batch_id, coalesce(r.requested, 0) AS requested, coalesce(a.landed, 0) AS landed,
  coalesce(a.rows, 0) AS rows, coalesce(a.empty_rows, 0) AS empty_rows,
  coalesce(a.null_prices, 0) AS null_prices, coalesce(a.negative_volume, 0) AS negative_volume,
  coalesce(a.inverted, 0) AS inverted, coalesce(a.repeated, 0) AS repeated, coalesce(a.weekend, 0) AS weekend
FROM fetch_batches b LEFT JOIN req r USING (batch_id) LEFT JOIN agg a USING (batch_id)
"""


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: requested versus landed symbols and defect counts."""
    landed = Landed(spark, root)
    return D.batch_quality_report(landed.fetch_batches(), landed.quotes())


UNION_WATCHLISTS_SQL = """
WITH e AS (
  SELECT list_id, position, upper(trim(symbol)) AS ticker FROM watchlist_entries
  WHERE upper(trim(symbol)) IS NOT NULL AND upper(trim(symbol)) <> ''),
f AS (
  SELECT ticker, arg_min(list_id, (list_id, position)) AS first_list_id,
         arg_min(position, (list_id, position)) AS first_position,
         count(DISTINCT list_id) AS lists
  FROM e GROUP BY ticker)
SELECT ticker, first_list_id, first_position,
  row_number() OVER (ORDER BY first_list_id, first_position, ticker) AS seq, lists
FROM f
"""


def union_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """The requested symbol universe: distinct union of watchlists in order."""
    return WL.union_watchlists(Landed(spark, root).watchlist_entries())


def safe_float(spark: SparkSession, root: str) -> DataFrame:
    """Market capitalisation values of raw profiles cleaned into numbers."""
    return P.market_cap_values(Landed(spark, root).symbol_profiles())


BAR_GAPS_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}),
seen AS (
  SELECT DISTINCT ticker, CAST(date - greatest(isodow(date) - 5, 0)::INTEGER AS DATE) AS session
  FROM q WHERE {_NON_EMPTY}),
span AS (SELECT ticker, min(session) AS lo, max(session) AS hi FROM seen GROUP BY ticker),
days AS (SELECT session, row_number() OVER (ORDER BY session) AS n FROM (SELECT DISTINCT session FROM seen)),
missed AS (
  SELECT s.ticker, d.session, d.n - row_number() OVER (PARTITION BY s.ticker ORDER BY d.session) AS island
  FROM span s JOIN days d ON d.session > s.lo AND d.session < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.ticker = s.ticker AND x.session = d.session))
SELECT ticker, min(session) AS gap_start, max(session) AS gap_end, count(*) AS sessions
FROM missed GROUP BY ticker, island
"""


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that symbols lack inside their history: indicators count rows,
    so gaps silently stretch their windows."""
    return B.bar_gaps(Landed(spark, root).quotes())


QUARANTINE_BARS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN high < low THEN 'inverted' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({LATEST_BARS_SQL}))
WHERE len(reasons) > 0
"""


def quarantine_bars(spark: SparkSession, root: str) -> DataFrame:
    """Split the clean bars into trusted and quarantined ones and store both;
    returns the quarantined bars with their reasons."""
    marked = B.mark_defects(B.latest_bars(Landed(spark, root).quotes()))
    lake = lake_root(spark, root)
    trusted = F.when(F.size("reasons") == 0, L.TRUSTED).otherwise(L.QUARANTINED)
    L.write_states(marked.withColumn("state", trusted), lake, L.BARS, [L.TRUSTED, L.QUARANTINED])
    return L.read_states(spark, lake, L.BARS, marked.schema, [L.QUARANTINED])


DELIVERY_LAG_SQL = f"""
WITH q AS ({_CLEAN_QUOTES_SQL}),
own AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, ticker, date
      ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM q WHERE {_NON_EMPTY}) WHERE rn = 1),
n AS (
  SELECT o.batch_id, count(*) AS bars, count(*) FILTER (
    WHERE l.batch_id <> o.batch_id AND (l.open IS DISTINCT FROM o.open OR l.high IS DISTINCT FROM o.high
      OR l.low IS DISTINCT FROM o.low OR l.close IS DISTINCT FROM o.close OR l.volume IS DISTINCT FROM o.volume)) AS revised
  FROM own o JOIN ({LATEST_BARS_SQL}) l USING (ticker, date) GROUP BY o.batch_id)
SELECT b.batch_id, b.window_end, b.fetched_at,
  (epoch(b.fetched_at) - epoch(b.window_end)) / 3600.0 AS lag_hours,
  coalesce(n.bars, 0) AS bars, coalesce(n.revised, 0) AS revised_bars, n.revised / n.bars AS revised_share
FROM fetch_batches b LEFT JOIN n USING (batch_id)
"""


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: hours between its window's end and its landing, and the
    share of its bars that a later delivery revised."""
    landed = Landed(spark, root)
    return D.delivery_lag(landed.fetch_batches(), landed.quotes())


def symbol_history(spark: SparkSession, root: str) -> DataFrame:
    """Symbol dimension with validity intervals, stored with its current
    versions apart, so that any past day's profiles can be looked up."""
    versions = P.symbol_history(Landed(spark, root).symbol_profiles())
    lake = lake_root(spark, root)
    state = F.when(F.col("valid_to").isNull(), L.CURRENT).otherwise(L.PAST)
    L.write_states(versions.withColumn("state", state), lake, L.SYMBOL_HISTORY, [L.CURRENT, L.PAST])
    return L.read_states(spark, lake, L.SYMBOL_HISTORY, versions.schema, [L.CURRENT, L.PAST])
