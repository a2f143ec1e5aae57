"""Eight bars with short periods, values worked out by hand from the indicator definitions."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.operators import indicators as ind
from tickforge.operators.samples import supervised_windows
from tickforge.operators.scaling import minmax_scale, scaler_state, unscale_value
from tickforge.operators.series import number_series, with_split

DAYS = [19, 22, 23, 24, 25, 26, 29, 30]
OPEN = [9, 11, 12, 12, 14, 17, 14, 12]
HIGH = [11, 13, 12, 15, 16, 17, 14, 14]
LOW = [8, 10, 9, 12, 13, 14, 11, 11]
CLOSE = [10, 12, 11, 14, 15, 16, 13, 13]
KEYS = ["symbol"]
N = None


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        ("X", dt.date(2024, 4, d), float(o), float(h), float(lo), float(c), 100.0)
        for d, o, h, lo, c in zip(DAYS, OPEN, HIGH, LOW, CLOSE)
    ]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double, volume double")
    return number_series(df, KEYS)


def column(df, name):
    return [r[name] for r in df.orderBy("rn").select(name).collect()]


def approx(values, expected, tol=1e-4):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and abs(v - e) < tol, (values, expected)


def test_sma(bars):
    approx(column(ind.add_sma(bars, KEYS, (3,)), "sma_3"), [N, N, 11, 12.3333, 13.3333, 15, 14.6667, 14])


def test_ema_adjusted(bars):
    approx(column(ind.add_ema_adjusted(bars, KEYS, (3,)), "ema_3"), [10, 11.3333, 11.1429, 12.6667, 13.871, 14.9524, 13.9685, 13.4824])


def test_macd_line(bars):
    out = ind.add_ema_adjusted(bars, KEYS, (2, 3)).withColumn("line", F.col("ema_2") - F.col("ema_3"))
    approx(column(out, "line"), [0, 0.1667, 0.011, 0.4083, 0.4927, 0.5037, -0.1506, -0.2098])


def test_momentum(bars):
    approx(column(ind.add_momentum(bars, KEYS), "momentum"), [0, 2, -1, 3, 1, 1, -3, 0])


def test_rsi_mean_only_gains_gives_zero(bars):
    approx(column(ind.add_rsi_mean(bars, KEYS, 3, name="r"), "r"), [0, 0, 66.6667, 71.4286, 66.6667, 0, 25, 25])


def test_rsi_wilder(bars):
    approx(column(ind.add_rsi_wilder(bars, KEYS, 3, name="r"), "r"), [N, N, N, 85.3659, 88.9908, 91.9732, 41.4469, 41.4469])


def test_ema_seeded(bars):
    approx(column(ind.add_ema_seeded(bars, KEYS, 3, name="e"), "e"), [N, N, 11, 12.5, 13.75, 14.875, 13.9375, 13.4688])


def test_macd_full(bars):
    out = ind.add_macd_full(bars, KEYS, fast=2, slow=3, signal=2)
    approx(column(out, "macd"), [N, N, 0, 0.5, 0.5833, 0.5694, -0.1227, -0.1971])
    approx(column(out, "macd_signal"), [N, N, N, 0.25, 0.4722, 0.537, 0.0972, -0.099])
    approx(column(out, "macd_hist"), [N, N, N, 0.25, 0.1111, 0.0324, -0.2199, -0.0981])


def test_stochastic(bars):
    out = ind.add_stochastic(bars, KEYS, k=3, smooth_k=2, d=2)
    approx(column(out, "stoch_k"), [N, N, N, 71.6667, 84.5238, 82.8571, 56.6667, 33.3333])
    approx(column(out, "stoch_d"), [N, N, N, N, 78.0952, 83.6905, 69.7619, 45])


def test_scaling_and_pooled_range(bars):
    scaled = minmax_scale(bars, KEYS, ["close"], keep_state=True)
    row = scaled.filter(F.col("rn") == 7).first()
    assert row["close"] == pytest.approx(0.5)
    assert unscale_value(F.lit(0.5), F.lit(10.0), F.lit(16.0)) is not None
    back = scaled.select(unscale_value(F.col("close"), F.col("_min_close"), F.col("_max_close")).alias("c")).orderBy("c")
    assert sorted(r["c"] for r in back.collect()) == pytest.approx(sorted(float(c) for c in CLOSE))
    state = scaler_state(bars, KEYS, ["open", "high", "low", "close"]).first()
    assert (state["price_min"], state["price_max"]) == (8.0, 17.0)


def test_split_and_windows(bars):
    split = with_split(bars)
    assert column(split, "split") == ["train"] * 6 + ["test"] * 2
    one = supervised_windows(split, KEYS, ["close"], 1)
    assert one.filter("split = 'train'").count() == 5 and one.filter("split = 'test'").count() == 1
    two = supervised_windows(split, KEYS, ["close"], 2)
    assert two.filter("split = 'train'").count() == 4 and two.filter("split = 'test'").count() == 0
