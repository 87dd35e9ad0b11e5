"""Physical plan shape: exchanges, pushed filters, partition pruning, no Python UDFs."""

import datetime as dt

from comparison import assert_same, data_dir
from pricelake.operators import bars as B
from pricelake.operators import indicators as I
from pricelake.operators import runs as RN
from pricelake.sources.landed import Landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines() if "Exchange hashpartitioning" in line)


def test_indicators_shuffle_once_after_the_dedupe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(I.engineer_features(B.latest_bars(Landed(spark, data_dir("sf0.001")).quotes())))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert exchanges(text) == 2  # (ticker, date) for the dedupe, ticker for the windows
    assert not any(node in text for node in PYTHON_NODES)


def test_history_is_shuffled_once_and_frequent_symbols_apart(spark):
    quotes = Landed(spark, data_dir("sf0.001")).quotes()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert exchanges(plan(I.history_features(quotes))) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    most = quotes.groupBy("ticker").count().agg({"count": "max"}).first()[0]
    expected = I.engineer_features(B.latest_bars(quotes)).toPandas()
    assert_same(I.history_features(quotes, most - 1).toPandas(), expected, ["ticker", "date"])


def test_run_window_reaches_the_scan(spark):
    landed = Landed(spark, data_dir("sf0.001"))
    text = plan(RN.run_prices(landed.quotes(), landed.watchlist_entries(), [dt.date(2027, 1, 1)]))
    assert "GreaterThanOrEqual(ts,2026-07-05T00:00)" in text and "LessThan(ts,2027-01-01T00:00)" in text
    assert "ReadSchema: struct<symbol:string>" in text  # only the column the semi-join needs
