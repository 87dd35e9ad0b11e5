"""Hand-built delivery rows: ties, NaN, case, empty rows, late corrections."""

import datetime as dt

from pricelake import schemas
from pricelake.operators import bars as B
from pricelake.operators import deliveries as D

T0 = dt.datetime(2026, 1, 5, 0, 0)
F1 = dt.datetime(2026, 1, 6, 12, 0, tzinfo=dt.timezone.utc)
F2 = dt.datetime(2026, 1, 7, 12, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")


def quotes(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTES)


def test_newest_delivery_wins_and_older_late_rows_do_not(spark):
    rows = [
        (1, "abc ", T0, 1.0, 2.0, 0.5, 1.5, 100.0, F1),
        (2, "ABC", T0, 1.0, 2.5, 0.5, 1.7, 120.0, F2),  # correction, newer
        (3, "ABC", T0, 9.0, 9.0, 9.0, 9.0, 9.0, F1),  # older fetch, larger batch
    ]
    out = B.latest_bars(quotes(spark, rows)).collect()
    assert len(out) == 1 and out[0]["close"] == 1.7 and out[0]["batch_id"] == 2
    # adding an older delivery never changes the result
    more = rows + [(0, "ABC", T0, 5.0, 5.0, 5.0, 5.0, 5.0, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))]
    assert B.latest_bars(quotes(spark, more)).collect()[0]["close"] == 1.7


def test_ties_break_by_batch_then_values_with_nulls_first(spark):
    rows = [
        (5, "X", T0, None, 2.0, 1.0, 1.5, 10.0, F1),
        (5, "X", T0, 1.0, 2.0, 1.0, 1.5, 10.0, F1),
        (4, "X", T0, 7.0, 7.0, 7.0, 7.0, 7.0, F1),
    ]
    out = B.latest_bars(quotes(spark, rows)).collect()[0]
    assert out["batch_id"] == 5 and out["open"] == 1.0


def test_nan_is_missing_and_all_empty_rows_never_win(spark):
    rows = [
        (1, "Y", T0, 1.0, 2.0, 0.5, NAN, 10.0, F1),
        (2, "Y", T0, None, None, None, None, NAN, F2),  # newer but empty
    ]
    out = B.latest_bars(quotes(spark, rows)).collect()
    assert len(out) == 1 and out[0]["batch_id"] == 1 and out[0]["close"] is None


def test_late_revisions_report_first_and_last_close(spark):
    rows = [
        (1, "Z", T0, 1.0, 2.0, 0.5, 1.5, 10.0, F1),
        (1, "Z", T0, 1.0, 2.0, 0.5, 1.5, 10.0, F1),  # exact repeat
        (2, "Z", T0, 1.0, 2.1, 0.5, 1.6, 11.0, F2),
        (3, "W", T0, 1.0, 2.0, 0.5, 1.5, 10.0, F1),  # single version
    ]
    out = B.late_bar_revisions(quotes(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["ticker"], r["versions"], r["first_close"], r["last_close"]) == ("Z", 2, 1.5, 1.6)


def test_missing_symbols_and_batch_report(spark):
    batches = spark.createDataFrame(
        [(1, ["AAA", "bbb ", "CCC", "CCC"], dt.date(2026, 1, 1), dt.date(2026, 1, 9), 8, F1),
         (2, ["AAA"], dt.date(2026, 1, 1), dt.date(2026, 1, 9), 8, F2)],
        schemas.FETCH_BATCHES,
    )
    sat = dt.datetime(2026, 1, 10)
    q = quotes(spark, [
        (1, "AAA", T0, 1.0, 2.0, 0.5, 1.5, -5.0, F1),
        (1, "BBB", T0, None, None, None, None, None, F1),
        (1, "aaa", sat, 1.0, 0.5, 0.9, None, 1.0, F1),
    ])
    missing = sorted((r["batch_id"], r["ticker"]) for r in D.missing_symbols(batches, q).collect())
    assert missing == [(1, "BBB"), (1, "CCC"), (2, "AAA")]
    rep = {r["batch_id"]: r.asDict() for r in D.batch_quality_report(batches, q).collect()}
    assert rep[1]["requested"] == 3 and rep[1]["landed"] == 1 and rep[1]["rows"] == 3
    assert rep[1]["empty_rows"] == 1 and rep[1]["null_prices"] == 1 and rep[1]["negative_volume"] == 1
    assert rep[1]["inverted"] == 1 and rep[1]["weekend"] == 1 and rep[1]["repeated"] == 0
    assert rep[2] == {"batch_id": 2, "requested": 1, "landed": 0, "rows": 0, "empty_rows": 0, "null_prices": 0,
                      "negative_volume": 0, "inverted": 0, "repeated": 0, "weekend": 0}


def test_trading_date_moves_weekends_to_friday(spark):
    q = quotes(spark, [(1, "A", dt.datetime(2026, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, F1) for d in (9, 10, 11, 12)])
    got = {r["day"].day: (r["weekday"], r["trading_date"].day) for r in B.trading_days(q).collect()}
    assert got == {9: (5, 9), 10: (6, 9), 11: (7, 9), 12: (1, 12)}
