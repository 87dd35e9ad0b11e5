"""Laws the bar jobs must keep on the landed tables."""

from pyspark.sql import functions as F

from comparison import data_dir
from pricelake.operators import bars as B
from pricelake.sources.landed import Landed


def keys(df):
    return {(r["ticker"], r["date"]) for r in df.select("ticker", "date").collect()}


def test_as_of_bars_grow_with_time_and_end_at_latest_bars(spark):
    q = Landed(spark, data_dir("odd")).quotes()
    early = keys(B.as_of_bars(q, "2025-06-01T00:00:00Z"))
    late = keys(B.as_of_bars(q, "2026-12-01T00:00:00Z"))
    assert early <= late
    after_all = B.as_of_bars(q, "2100-01-01T00:00:00Z")
    assert sorted(map(tuple, after_all.collect())) == sorted(map(tuple, B.latest_bars(q).collect()))


def test_row_order_and_repeats_do_not_change_latest_bars(spark):
    q = Landed(spark, data_dir("sf0.001")).quotes()
    shuffled = q.unionByName(q.sample(fraction=0.3, seed=7)).repartition(5).orderBy(F.rand(3))
    assert sorted(map(tuple, B.latest_bars(shuffled).collect())) == sorted(map(tuple, B.latest_bars(q).collect()))
