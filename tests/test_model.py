"""Model statistics and fit against an independent dense solve in numpy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake import params
from pricelake.operators import runs as RN

FEATS = params.MODEL_FEATURES
FIRST = dt.date(2026, 3, 2)
DAYS = [FIRST + dt.timedelta(days=i) for i in range(10)]
CUT, END = DAYS[6], DAYS[-1] + dt.timedelta(days=1)


def make_rows(seed=7, n=400, groups=("a", "b")):
    rng = np.random.default_rng(seed)
    frames = []
    for gi, g in enumerate(groups):
        x = rng.normal(size=(n, len(FEATS)))
        x[:, 12] = x[:, 7]  # two identical features, as in the real set
        logits = 0.8 * x[:, 0] - 0.5 * x[:, 3] + 0.3 * gi
        y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
        df = pd.DataFrame(x, columns=list(FEATS))
        df.loc[rng.random(n) < 0.1, "gap"] = np.nan  # some missing values
        df.loc[rng.random(n) < 0.5, "atr_pct"] = 3.0  # ties
        if g == "b":
            df["price_vs_sma50"] = np.nan  # dropped feature in one group
            df["rsi_14d"] = 1.5  # constant feature
        df["target"] = y
        df["dt"], df["date"] = g, [DAYS[i] for i in rng.integers(0, len(DAYS), n)]
        df.loc[df["date"] < CUT, "rsi_14d"] += 2.0 if g == "a" else 0.0  # a median that moves between folds
        frames.append(df)
    return pd.concat(frames, ignore_index=True)


def dense_solution(pdf, penalty=1.0):
    out = {}
    for g, d in ((k, d[d["date"] < k[1]]) for k0, d in pdf.groupby("dt") for k in ((k0, CUT), (k0, END))):
        x = d[list(FEATS)].astype(float)
        kept = [c for c in FEATS if x[c].notna().any()]
        x = x[kept]
        med = x.median()
        x = x.fillna(med)
        mu, sd = x.mean(), x.std(ddof=0).replace(0, 1.0)
        z = ((x - mu) / sd).to_numpy()
        y = d["target"].to_numpy()
        n = len(y)
        w = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
        a = np.column_stack([np.ones(n), z])
        th = np.zeros(a.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-a @ th))
            grad = a.T @ (w * (p - y))
            grad[1:] += penalty * th[1:]
            h = (a * (w * p * (1 - p))[:, None]).T @ a
            h[1:, 1:] += penalty * np.eye(len(kept))
            step = np.linalg.solve(h, grad)
            th -= step
            if abs(step).max() < 1e-13:
                break
        out[g] = (dict(zip(["intercept", *kept], th)), med, mu, sd)
    return out


def to_spark(spark, pdf):
    rows = spark.createDataFrame(pdf.astype({c: float for c in FEATS}))
    return rows.select("dt", "date", "target", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in FEATS])


def two_folds(spark, *runs):
    return spark.createDataFrame([(r, d) for r in runs for d in (CUT, END)], "dt string, fold_date date")


def test_penalties_are_compared_on_unseen_dates(spark):
    pdf = make_rows(groups=("a",))
    folds = spark.createDataFrame([("a", DAYS[6]), ("a", DAYS[7])], "dt string, fold_date date")
    got = {r["penalty"]: r for r in RN.penalty_losses(to_spark(spark, pdf), folds, [1, 1000]).collect()}
    for penalty, r in got.items():
        losses = []
        for day in DAYS[6:8]:
            past = pdf[pdf["date"] < day].assign(date=DAYS[0])
            theta, med, mu, sd = dense_solution(past, penalty)["a", END]
            now = pdf[pdf["date"] == day]
            z = ((now[list(FEATS)].astype(float).fillna(med) - mu) / sd).to_numpy()
            odds = theta["intercept"] + z @ np.array([theta[f] for f in FEATS])
            losses += list(np.logaddexp(0.0, np.where(now["target"] == 1, -odds, odds)))
        assert (r["folds"], r["scored_rows"]) == (2, len(losses))
        assert r["log_loss"] == pytest.approx(np.mean(losses), abs=1e-8)
    assert [p for p, r in got.items() if r["best"]] == [min(got, key=lambda p: got[p]["log_loss"])]


def test_diagnostics_cover_skipped_folds(spark):
    rows = to_spark(spark, make_rows(groups=("2026-04-01",)))
    folds = spark.createDataFrame([("2026-04-01", d) for d in (DAYS[0], DAYS[1], END)], "dt string, fold_date date")
    found = {r["as_of_date"]: r for r in RN.fold_diagnostics(rows, folds, min_rows=100).collect()}
    none, few, all_ = found[DAYS[0]], found[DAYS[1]], found[END]
    assert (none["training_rows"], none["positives"], none["positive_rate"], none["fitted"]) == (0, 0, None, False)
    assert 0 < few["training_rows"] < 100 and not few["fitted"] and few["passes"] is None and few["final_loss"] is None
    assert all_["training_rows"] == 400 and all_["fitted"] and all_["converged"] and all_["final_loss"] > 0
    assert all_["positives"] == round(400 * all_["positive_rate"])
