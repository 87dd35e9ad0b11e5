"""Indicator warm-up, full-window rules, zero denominators and the label."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators.indicators import engineer_features


def bars(spark, closes, start=dt.date(2026, 1, 1), ticker="T", highs=None, opens=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        h = highs[i] if highs else (None if c is None else c + 0.5)
        rows.append((ticker, start + dt.timedelta(days=i), o, h, None if c is None else c - 0.5, c, 1000.0 + i))
    return spark.createDataFrame(rows, schemas.BRONZE_PRICES)


def first_row(df, col):
    rows = df.orderBy("date").select(col).collect()
    for i, r in enumerate(rows, 1):
        if r[0] is not None:
            return i
    return None


def test_warmup_rows_of_each_window(spark):
    closes = [100.0 + (1 if i % 2 else -1) * (i % 7) for i in range(60)]
    f = engineer_features(bars(spark, closes))
    assert first_row(f, "atr_14d") == 14
    assert first_row(f, "rsi_14d") == 14
    assert first_row(f, "volatility_20d") == 21
    assert first_row(f, "sma_50d") == 50
    assert first_row(f, "vol_avg_20d") == 20
    assert first_row(f, "return_5d") == 6


def test_rsi_rising_flat_falling(spark):
    rising = engineer_features(bars(spark, [float(i) + 1 for i in range(20)], ticker="R"))
    flat = engineer_features(bars(spark, [5.0] * 20, ticker="F"))
    falling = engineer_features(bars(spark, [100.0 - i for i in range(20)], ticker="D"))
    assert all(r[0] is None for r in rising.select("rsi_14d").collect())
    assert all(r[0] is None for r in flat.select("rsi_14d").collect())
    vals = [r[0] for r in falling.orderBy("date").select("rsi_14d").collect()]
    assert vals[13:] == [0.0] * 7


def test_null_close_blanks_the_windows_holding_it(spark):
    closes = [10.0 + i for i in range(15)]
    closes[7] = None
    f = engineer_features(bars(spark, closes)).orderBy("date").select("sma_5d").collect()
    nulls = [i + 1 for i, r in enumerate(f) if r[0] is None]
    assert nulls == [1, 2, 3, 4, 8, 9, 10, 11, 12]


def test_zero_denominators_give_null_without_error(spark):
    rows = [("Z", dt.date(2026, 1, 1) + dt.timedelta(days=i), 0.0, 0.0, 0.0, 0.0, 0.0) for i in range(25)]
    f = engineer_features(spark.createDataFrame(rows, schemas.BRONZE_PRICES)).collect()
    for r in f:
        for c in ("vol_spike_ratio", "atr_pct", "daily_return", "gap", "intraday_range_pct", "price_vs_sma5"):
            assert r[c] is None


def test_next_bar_label(spark):
    opens = [10.0, 10.0, 10.0, 10.0]
    highs = [10.5, 11.0, None, 10.2]
    f = engineer_features(bars(spark, [10.0, 10.0, 10.0, 10.0], highs=highs, opens=opens))
    got = [r[0] for r in f.orderBy("date").select("target").collect()]
    # next move exactly 1.0 -> 1; next high missing -> 0; last row -> NULL
    assert got == [1.0, 0.0, 0.0, None]


def test_input_order_and_partitioning_do_not_matter(spark):
    closes = [50.0 + (i * 37 % 11) for i in range(70)]
    a = engineer_features(bars(spark, closes)).orderBy("date").collect()
    b = engineer_features(bars(spark, closes).repartition(7).orderBy(F.rand(1))).orderBy("date").collect()
    assert a == b
