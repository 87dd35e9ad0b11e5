"""Approximate summaries checked against exact brute-force answers."""

import numpy as np

from comparison import data_dir
from pricelake.operators import bars as B
from pricelake.operators import indicators as I
from pricelake.operators import profiles as P
from pricelake.plans import catalog
from pricelake.sources.landed import Landed


def test_approx_medians_rank_within_one_percent(spark):
    root = data_dir("sf0.01")
    got = {r["feature"]: r for r in catalog.approx_feature_medians(spark, root).collect()}
    feats = I.engineer_features(B.latest_bars(Landed(spark, root).quotes())).toPandas()
    assert len(got) == 13
    for f, r in got.items():
        vals = np.sort(feats[f].dropna().to_numpy())
        assert r["non_null"] == len(vals)
        lo = np.searchsorted(vals, r["approx_median"], "left")
        hi = np.searchsorted(vals, r["approx_median"], "right")
        assert hi > lo  # the value occurs in the column
        mid = len(vals) / 2
        assert lo - 0.01 * len(vals) <= mid <= hi + 0.01 * len(vals)


def test_approx_distinct_symbols(spark):
    root = data_dir("sf0.01")
    got = catalog.approx_sector_ticker_counts(spark, root).toPandas()
    landed = Landed(spark, root)
    bars = B.latest_bars(landed.quotes()).where("close is not null").toPandas()
    sectors = P.newest_profiles(landed.symbol_profiles()).select("ticker", "sector").toPandas()
    m = bars.merge(sectors, on="ticker", how="left")
    m["year"] = [d.year for d in m["date"]]
    m["sector"] = m["sector"].fillna("<null>")
    exact = m.groupby(["sector", "year"]).agg(bars=("ticker", "size"), tickers=("ticker", "nunique"))
    assert len(got) == len(exact)
    close = 0
    for _, r in got.iterrows():
        e = exact.loc[(r["sector"] if r["sector"] is not None else "<null>", r["year"])]
        assert r["bars"] == e["bars"] and r["approx_tickers"] <= r["bars"]
        close += abs(r["approx_tickers"] - e["tickers"]) <= 0.05 * e["tickers"]
    assert close >= 0.95 * len(got)
