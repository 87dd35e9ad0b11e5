"""Indicators shared by overlapping runs equal those of every run by itself."""

import datetime as dt

import pytest
from comparison import assert_same, data_dir

from pricelake import schemas
from pricelake.operators import runs as R
from pricelake.plans.analysis import RunFrames
from pricelake.sources.landed import Landed

KEY = ["dt", "ticker", "date"]


def test_windows_run_once_for_all_runs(spark):
    landed = Landed(spark, data_dir("sf0.001"))
    days = R.weekdays("2026-12-01", "2026-12-28")
    bars = R.watched_bars(landed.quotes(), landed.watchlist_entries(), days)
    none = spark.createDataFrame([], schemas.TICKERS).selectExpr("*", "'' AS dt")
    plan = R.shared_run_features(bars, none, days)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")  # copies are made above the windows, not below
    assert plan.count("Generate") == 1


def test_run_frames_of_several_days_share_their_windows(spark):
    frames = RunFrames(spark, data_dir("sf0.001"), *R.weekdays("2026-12-21", "2026-12-28"))
    plan = frames.features()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
    alone = R.run_features(frames.prices(), frames.universe()).toPandas()
    assert_same(frames.features().toPandas()[list(alone.columns)], alone, KEY, tol=1e-12)
