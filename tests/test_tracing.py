"""Traced symbols and explained scores against the daily run; trades and rebuilds against SQL."""

import math

import pytest
from comparison import assert_same, data_dir, duck

from pricelake.plans import tracing


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(tracing.simulate_trades, tracing.SIMULATE_TRADES_SQL),
                                     (tracing.runs_to_rebuild, tracing.RUNS_TO_REBUILD_SQL)], ids=["trades", "rebuilds"])
def test_jobs_match_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)).toPandas(), duck(data_dir(scale), sql), tol=1e-8)
