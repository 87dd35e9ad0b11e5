"""Wide vendor frames; all bars are made up for the test."""

from pricelake.operators.deliveries import batch_quality_report, unpivot_wide_quotes
from pricelake.schemas import FETCH_BATCHES, QUOTES

BAR = "struct<Open: double, High: double, Low: double, Close: double, Volume: double>"
ONE, NAN_OPEN, EMPTY = (1.0, 2.0, 0.5, 1.5, 10.0), (float("nan"), 2.0, 0.5, 1.5, 10.0), (None,) * 5
WANTED = {(1, "A.B", "2026-01-05", 1.0), (1, "C", "2026-01-05", None), (2, "C", "2026-01-06", 1.0)}


def found(wide):
    rows = unpivot_wide_quotes(wide, ["batch"]).collect()
    assert all((r["high"], r["low"], r["close"], r["volume"]) == ONE[1:] for r in rows)
    return sorted(((r["batch"], r["ticker"], str(r["date"]), r["open"]) for r in rows), key=str)


def test_a_column_per_symbol(spark):
    wide = spark.createDataFrame(
        [(1, "2026-01-05 05:00:00", ONE, NAN_OPEN, (1.0,), "x"), (2, "2026-01-06 00:00:00", None, ONE, (1.0,), "x"),
         (2, "2026-01-07 00:00:00", EMPTY, None, None, None)],
        f"batch int, ts string, `A.B` {BAR}, C {BAR}, lacking struct<Open: double>, note string")
    assert found(wide) == sorted(WANTED, key=str)


def test_symbols_in_a_map(spark):
    wide = spark.createDataFrame(
        [(1, "2026-01-05 05:00:00", {"A.B": ONE, "C": NAN_OPEN}), (2, "2026-01-06 00:00:00", {"A.B": None, "C": ONE}),
         (2, "2026-01-07 00:00:00", {"A.B": EMPTY}), (3, "2026-01-07 00:00:00", None)],
        f"batch int, ts string, bars map<string, {BAR}>")
    assert found(wide) == sorted(WANTED, key=str)


def test_frames_without_symbols(spark):
    assert found(spark.createDataFrame([(1, "2026-01-05 05:00:00")], "batch int, ts string")) == []


def test_the_report_copies_no_row_per_count(spark):
    quotes, batches = spark.createDataFrame([], QUOTES), spark.createDataFrame([], FETCH_BATCHES)
    plan = batch_quality_report(batches, quotes)._jdf.queryExecution().analyzed().toString()
    assert "count(distinct" not in plan and "RepartitionByExpression [batch_id" in plan
