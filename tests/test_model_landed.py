"""Coefficients and walk-forward metrics over the landed tables, against plain numpy."""

import numpy as np
import pytest

from comparison import data_dir, duck
from pricelake import params
from pricelake.plans import analysis, oracles
from test_model import END, DAYS, dense_solution


@pytest.fixture(scope="module")
def features():
    rows = duck(data_dir("sf0.001"), oracles.SILVER_FEATURES_SQL)
    rows["date"] = rows["date"].dt.date
    return rows


def solve(rows):
    return dense_solution(rows.assign(dt="run", date=DAYS[0]))["run", END]


def test_coefficients(spark, features):
    past = features[(features["date"] < features["date"].max()) & features["target"].notna()]
    expected = solve(past)[0]
    got = {r["feature"]: r["coefficient"] for r in analysis.model_coefficients(spark, data_dir("sf0.001")).collect()}
    assert got.keys() == expected.keys()
    assert all(got[f] == pytest.approx(c, abs=1e-7) for f, c in expected.items())


def picked(day):
    """The best of each sector within its quota, then the best others up to five."""
    chosen, day = [], day.sort_values(["score", "ticker"], ascending=[False, True])
    for sector, quota in params.SECTOR_QUOTAS.items():
        chosen += list(day.index[day["sector"] == sector][:quota])
    return chosen + [i for i in day.index if i not in chosen][: max(0, params.TOP_K - len(chosen))]
