"""Histories over hand-built rows: gaps, revisions, profile versions, flat frames, past scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, data_dir
from pricelake import schemas
from pricelake.operators import bars as B
from pricelake.operators import deliveries as D
from pricelake.operators import profiles as P
from pricelake.plans import analysis
from pricelake.plans import bars as bar_plans

UTC = dt.timezone.utc
F1, F2 = dt.datetime(2026, 1, 20, 6, tzinfo=UTC), dt.datetime(2026, 1, 21, tzinfo=UTC)


def bar(batch, ticker, day, close=1.5, fetched=F1, volume=10.0):
    return (batch, ticker, dt.datetime(2026, 1, day), 1.0, 2.0, 0.5, close, volume, fetched)


def test_gaps_skip_days_without_sessions_and_count_saturdays_as_fridays(spark):
    # 9 January 2026 is a Friday; nobody trades on Thursday the 15th.
    rows = [bar(1, "ALL", d) for d in (8, 9, 12, 13, 14, 16)]
    rows += [bar(1, "GAP", 8), bar(1, "GAP", 10), bar(1, "GAP", 16), bar(1, "LATE", 14), bar(1, "LATE", 16)]
    found = B.bar_gaps(spark.createDataFrame(rows, schemas.QUOTES)).collect()
    assert [tuple(r) for r in found] == [("GAP", dt.date(2026, 1, 12), dt.date(2026, 1, 14), 3)]


def test_unchanged_repeats_are_no_revision(spark):
    batches = spark.createDataFrame(
        [(b, ["A"], dt.date(2026, 1, 1), dt.date(2026, 1, 20), 19, f) for b, f in ((1, F1), (2, F2), (3, F2))], schemas.FETCH_BATCHES)
    rows = [bar(1, "a ", 8), bar(1, "A", 8), bar(1, "A", 9), bar(2, "A", 8, fetched=F2), bar(2, "A", 9, close=1.6, fetched=F2)]
    found = D.delivery_lag(batches, spark.createDataFrame(rows, schemas.QUOTES)).orderBy("batch_id").collect()
    assert [tuple(r)[3:] for r in found] == [(6.0, 2, 1, 0.5), (24.0, 2, 0, 0.0), (24.0, 0, 0, None)]


def test_profile_versions_return_and_ignore_failed_lookups(spark):
    at = lambda d: dt.datetime(2026, 1, d, tzinfo=UTC)
    payloads = [(1, '{"sector": "Energy"}'), (2, '{"sector": "Energy"}'), (2, '{"sector": "Energy"}'), (3, None), (4, "{broken"),
                (5, '{"sector": null}'), (6, '{"sector": "Energy"}')]
    rows = spark.createDataFrame([("ABC", at(d), p) for d, p in payloads], schemas.SYMBOL_PROFILES)
    found = P.symbol_history(rows).orderBy("valid_from").select(
        "sector", F.unix_timestamp("valid_from"), F.unix_timestamp("valid_to"), "lookups").collect()
    day = lambda d: int(at(d).timestamp())
    assert [tuple(r) for r in found] == [
        ("Energy", day(1), day(5), 2), (None, day(5), day(6), 1), ("Energy", day(6), None, 1)]


def test_current_versions_are_the_newest_profiles(spark):
    root = data_dir("sf0.001")
    stored = bar_plans.symbol_history(spark, root)
    newest = P.newest_profiles(bar_plans.Landed(spark, root).symbol_profiles()).drop("fetched_at")
    assert_same(stored.where("valid_to IS NULL").select(*newest.columns).toPandas(), newest.toPandas())


def test_flat_frames_take_any_case_and_need_a_date(spark):
    frame = spark.createDataFrame(
        [(1, " abc", dt.datetime(2026, 1, 8), 1.0, float("nan"), "x")] * 2 + [(1, " abc", None, None, None, None)],
        "id int, asked string, DATE timestamp_ntz, Open double, CLOSE double, Extra string")
    found = [tuple(r) for r in D.normalize_flat_quotes(frame, "asked", ["id"]).collect()]
    assert found == [(1, "ABC", dt.date(2026, 1, 8), 1.0, None, None, None, None)] * 2 + [(1, "ABC", *[None] * 6)]
    assert D.normalize_flat_quotes(frame.drop("DATE"), "asked", ["id"]).count() == 0


def test_quarantine_and_trusted_bars_make_up_all_bars(spark):
    marked = B.mark_defects(B.latest_bars(spark.createDataFrame(
        [bar(1, "A", 8), bar(1, "B", 8, close=None, volume=-1.0), bar(1, "C", 8, volume=None)], schemas.QUOTES)))
    assert {r["ticker"]: r["reasons"] for r in marked.collect()} == {"A": [], "B": ["missing_price", "negative_volume"], "C": []}


@pytest.mark.parametrize("day,rows", [("2020-01-01", False), ("2026-12-15", True)])
def test_past_date_without_earlier_labels_gives_nothing(spark, day, rows):
    found = analysis.score_past_date(spark, data_dir("sf0.001"), score_date=day)
    assert {str(r["as_of_date"]) for r in found.collect()} == ({day} if rows else set())
