"""Profile parsing and the universe rules."""

import datetime as dt

from pricelake import schemas
from pricelake.operators import profiles as P

F1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
F2 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.SYMBOL_PROFILES)


def test_absent_keys_give_empty_text_and_explicit_nulls_stay_null(spark):
    rows = [
        ("AAA", F1, '{"shortName": "Short A", "sector": null, "marketCap": 12.9}'),
        ("BBB", F1, '{"longName": null, "shortName": "B", "quoteType": "EQUITY", "marketCap": "N/A"}'),
        ("CCC", F1, "{}"),
    ]
    got = {r["ticker"]: r.asDict() for r in P.parse_profiles(profiles(spark, rows)).collect()}
    assert got["AAA"]["name"] == "Short A" and got["AAA"]["sector"] is None and got["AAA"]["industry"] == ""
    assert got["AAA"]["market_cap"] == 12
    assert got["BBB"]["name"] is None and got["BBB"]["quote_type"] == "EQUITY" and got["BBB"]["market_cap"] is None
    assert got["CCC"]["name"] == "" and got["CCC"]["exchange"] == ""


def test_failed_lookups_never_win(spark):
    rows = [
        ("AAA", F1, '{"sector": "Technology"}'),
        ("AAA", F2, '{"sector": "Tech'),  # truncated, newer
        ("BBB", F2, None),
        ("CCC", F2, ""),
    ]
    got = P.newest_profiles(profiles(spark, rows)).collect()
    assert [(r["ticker"], r["sector"]) for r in got] == [("AAA", "Technology")]


def test_market_cap_values(spark):
    rows = [
        ("A", F1, '{"marketCap": 57484331.0}'),
        ("B", F1, '{"marketCap": "N/A"}'),
        ("C", F1, '{"marketCap": "Infinity"}'),
        ("D", F1, '{"marketCap": null}'),
        ("E", F1, '{"marketCap": " 12.5 "}'),
        ("F", F1, '{"other": 1}'),
    ]
    got = {r["ticker"]: (r["raw"], r["value"]) for r in P.market_cap_values(profiles(spark, rows)).collect()}
    assert got == {"A": ("57484331.0", 57484331.0), "B": ('"N/A"', None), "C": ('"Infinity"', None),
                   "D": ("null", None), "E": ('" 12.5 "', 12.5)}


def test_universe_rules(spark):
    cols = P.PROFILE_COLUMNS
    base = dict(name="Some Co", sector="Technology", industry="", market_cap=1, exchange="NMS", quote_type="EQUITY")

    def row(**kw):
        d = {**base, **kw}
        return tuple(d.get(c, kw.get("ticker")) for c in cols)

    rows = [
        row(ticker="AB.C"), row(ticker="AB-C"), row(ticker="ABW"), row(ticker=""),
        row(ticker="UNI", name="First United Corp"),
        row(ticker="NQT", quote_type=None), row(ticker="ETFX", quote_type="ETF"), row(ticker="EMQ", quote_type=""),
        row(ticker="NEX", exchange=None), row(ticker="OEX", exchange="NYQ"),
        row(ticker="IND", sector="Industrials", industry="Interactive Media & Services"),
        row(ticker="OUT", sector="Industrials"),
    ]
    df = spark.createDataFrame(rows, schemas.TICKERS)
    kept = sorted(r["ticker"] for r in P.filter_universe(df).collect())
    assert kept == ["AB.C", "EMQ", "IND", "NEX"]
    funnel = [(r["step"], r["name"], r["remaining"], r["removed"]) for r in P.universe_funnel(df).orderBy("step").collect()]
    assert funnel[0] == (0, "parsed", 12, 0)
    assert [f[2] for f in funnel] == [12, 10, 6, 5, 4]


def test_market_cap_text_is_that_of_the_top_level_key(spark):
    payload = '{"peer": {"marketCap": 7}, "marketCap": 1.50e3}'
    rows = spark.createDataFrame([("ABC", None, payload)], "ticker string, fetched_at timestamp, payload string")
    found = P.market_cap_values(rows).first()
    assert (found["raw"], found["value"]) == ("1.50e3", 1500.0)
