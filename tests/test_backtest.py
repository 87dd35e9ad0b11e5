"""Walk-forward fold choice and per-fold precision / hit rate."""

import datetime as dt

from pricelake.operators import runs as RN

D0 = dt.date(2026, 1, 1)


def dates_frame(spark, n, run="2027-01-01"):
    return spark.createDataFrame([(run, D0 + dt.timedelta(days=i)) for i in range(n)], "dt string, date date")


def test_fold_dates(spark):
    assert RN.backtest_folds(dates_frame(spark, 30)).count() == 20  # no more than 30: all but the first 10
    folds = RN.backtest_folds(dates_frame(spark, 31)).collect()
    assert len(folds) == 30 and min(r["fold_date"] for r in folds) == D0 + dt.timedelta(days=1)


def test_precision_and_hit_rate(spark):
    d1, d2 = D0, D0 + dt.timedelta(days=1)
    scored = spark.createDataFrame(
        [("r", d1, f"A{i}", True, None) for i in range(5)]  # no pick labelled
        + [("r", d2, "B0", True, 1.0), ("r", d2, "B1", True, 0.0), ("r", d2, "B2", True, None),
           ("r", d2, "B3", True, None), ("r", d2, "B4", True, None), ("r", d2, "B5", False, 1.0)],
        "dt string, fold_date date, ticker string, picked boolean, target double",
    )
    evaluated = spark.createDataFrame([("r", d1, 0.5), ("r", d2, 0.0)], "dt string, fold_date date, positive_rate double")
    got = {r["as_of_date"]: r for r in RN.backtest_metrics(scored, evaluated).collect()}
    assert got[d1]["precision_at_5"] is None and got[d1]["hit_rate"] is None
    assert got[d1]["num_tickers_scored"] == 5 and got[d1]["positive_rate"] == 0.5
    assert got[d2]["precision_at_5"] == 0.5 and got[d2]["hit_rate"] == 1.0 and got[d2]["num_tickers_scored"] == 6
    assert got[d2]["positive_rate"] == 0.0
