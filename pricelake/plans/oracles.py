"""Shared DuckDB SQL fragments for the daily run's tests.

Each fragment is written for DuckDB over views named like the landed tables
and states, independently of the Spark code, what a stage produces for the
default run day 2027-01-01.
"""

from __future__ import annotations

from pricelake.plans.bars import LATEST_BARS_SQL, UNION_WATCHLISTS_SQL
from pricelake.plans.features import indicators_sql

RUN_DAY = "DATE '2027-01-01'"

# The run's bronze prices: clean bars of watchlist symbols in [d - 180, d).
PRICES_SQL = f"""
SELECT lb.ticker, lb.date, lb.open, lb.high, lb.low, lb.close, lb.volume, '2027-01-01' AS dt
FROM ({LATEST_BARS_SQL}) lb
WHERE lb.date >= {RUN_DAY} - INTERVAL 180 DAY AND lb.date < {RUN_DAY}
  AND lb.ticker IN (SELECT ticker FROM ({UNION_WATCHLISTS_SQL}))
"""

# Every lookup whose payload is a JSON object, parsed.
LOOKUPS_SQL = """
WITH p AS (
  SELECT upper(trim(ticker)) AS ticker, fetched_at, try_cast(payload AS JSON) AS j FROM symbol_profiles),
v AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
parsed AS (
  SELECT ticker, fetched_at,
    CASE WHEN json_type(j, '$.longName') IS NOT NULL THEN j->>'$.longName'
         WHEN json_type(j, '$.shortName') IS NOT NULL THEN j->>'$.shortName' ELSE '' END AS name,
    CASE WHEN json_type(j, '$.sector') IS NULL THEN '' ELSE j->>'$.sector' END AS sector,
    CASE WHEN json_type(j, '$.industry') IS NULL THEN '' ELSE j->>'$.industry' END AS industry,
    CASE WHEN json_type(j, '$.marketCap') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER')
              AND isfinite(CAST(j->>'$.marketCap' AS DOUBLE))
         THEN try_cast(trunc(CAST(j->>'$.marketCap' AS DOUBLE)) AS BIGINT) END AS market_cap,
    CASE WHEN json_type(j, '$.exchange') IS NULL THEN '' ELSE j->>'$.exchange' END AS exchange,
    CASE WHEN json_type(j, '$.quoteType') IS NULL THEN '' ELSE j->>'$.quoteType' END AS quote_type
  FROM v)
SELECT ticker, name, sector, industry, market_cap, exchange, quote_type, fetched_at FROM parsed
"""

# The newest of them per symbol.
PARSED_PROFILES_SQL = f"""
SELECT ticker, name, sector, industry, market_cap, exchange, quote_type, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn FROM ({LOOKUPS_SQL})) WHERE rn = 1
"""

QUOTE_TYPE_RULE = "coalesce(quote_type IN ('EQUITY', '') AND quote_type NOT IN ('ETF', 'MUTUALFUND', 'WARRANT'), false)"
SYMBOL_NAME_RULE = """(ticker <> '' AND NOT contains(ticker, '/') AND NOT contains(ticker, '-') AND NOT contains(ticker, '^')
  AND NOT (suffix(ticker, 'W') OR suffix(ticker, 'R') OR suffix(ticker, 'U') OR suffix(ticker, 'P'))
  AND NOT contains(lower(coalesce(name, '')), ' warrant') AND NOT contains(lower(coalesce(name, '')), ' right')
  AND NOT contains(lower(coalesce(name, '')), ' unit') AND NOT contains(lower(coalesce(name, '')), ' preferred'))"""
SECTOR_RULE = """(coalesce(sector IN ('Technology', 'Healthcare', 'Communication Services'), false)
  OR coalesce(industry IN ('Electronic Gaming & Multimedia', 'Interactive Media & Services'), false))"""
EXCHANGE_RULE = "(exchange IS NULL OR exchange IN ('NMS', 'NGM', 'NCM', 'NAS', 'NASDAQ', ''))"

# The run's parsed (raw) tickers: newest profiles of the run's price symbols.
RAW_TICKERS_SQL = f"""
SELECT pp.ticker, pp.name, pp.sector, pp.industry, pp.market_cap, pp.exchange, pp.quote_type
FROM ({PARSED_PROFILES_SQL}) pp WHERE pp.ticker IN (SELECT ticker FROM ({PRICES_SQL}))
"""

UNIVERSE_SQL = f"""
SELECT * FROM ({RAW_TICKERS_SQL})
WHERE {QUOTE_TYPE_RULE} AND {SYMBOL_NAME_RULE} AND {SECTOR_RULE} AND {EXCHANGE_RULE}
"""

_SILVER_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM (
  SELECT p.*, count(*) OVER (PARTITION BY p.ticker) AS n_rows FROM ({PRICES_SQL}) p
  WHERE p.ticker IN (SELECT ticker FROM ({UNIVERSE_SQL})) OR (SELECT count(*) FROM ({UNIVERSE_SQL})) = 0)
WHERE n_rows >= 60
"""

SILVER_FEATURES_SQL = f"""
SELECT f.*, u.name, u.sector, u.industry
FROM ({indicators_sql(_SILVER_BARS_SQL)}) f LEFT JOIN ({UNIVERSE_SQL}) u USING (ticker)
WHERE f.rsi_14d IS NOT NULL AND f.atr_14d IS NOT NULL AND f.sma_20d IS NOT NULL AND f.vol_avg_20d IS NOT NULL
"""

# Universe of every stored run day with profiles as known then, compared from day to day.
UNIVERSE_CHANGES_SQL = f"""
WITH runs AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS n, lag(dt) OVER (ORDER BY dt) AS previous_dt
  FROM (SELECT DISTINCT dt FROM score_log WHERE dt IS NOT NULL)),
watched AS (SELECT ticker FROM ({UNION_WATCHLISTS_SQL})),
priced AS (
  SELECT DISTINCT r.dt, b.ticker FROM runs r JOIN ({LATEST_BARS_SQL}) b
    ON b.date < CAST(r.dt AS DATE) AND b.date >= CAST(r.dt AS DATE) - INTERVAL 180 DAY
  WHERE b.ticker IN (SELECT ticker FROM watched)),
symbols AS (
  SELECT * FROM priced UNION ALL
  SELECT r.dt, w.ticker FROM runs r, watched w WHERE r.dt NOT IN (SELECT dt FROM priced)),
known AS (
  SELECT s.dt, p.*, row_number() OVER (PARTITION BY s.dt, p.ticker ORDER BY p.fetched_at DESC) AS rn
  FROM symbols s JOIN ({LOOKUPS_SQL}) p ON p.ticker = s.ticker AND p.fetched_at < CAST(CAST(s.dt AS DATE) AS TIMESTAMPTZ)),
universe AS (
  SELECT r.n, k.ticker, k.sector FROM known k JOIN runs r USING (dt)
  WHERE rn = 1 AND {QUOTE_TYPE_RULE} AND {SYMBOL_NAME_RULE} AND {SECTOR_RULE} AND {EXCHANGE_RULE}),
changes AS (
  SELECT n, ticker, 'entered' AS change, sector FROM universe u
  WHERE n > 1 AND NOT EXISTS (SELECT 1 FROM universe o WHERE o.ticker = u.ticker AND o.n = u.n - 1)
  UNION ALL
  SELECT n + 1, ticker, 'left', sector FROM universe u
  WHERE NOT EXISTS (SELECT 1 FROM universe o WHERE o.ticker = u.ticker AND o.n = u.n + 1))
SELECT r.dt, r.previous_dt, c.ticker, c.change, c.sector FROM changes c JOIN runs r USING (n)
"""
