"""Window-function indicators against plain recurrences, including series long enough to be chunked."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.functions.decay import chunk_geometry, with_decayed_sums
from tickforge.operators import indicators as ind
from tickforge.operators.series import number_series

from tests import plain_indicators as NF

KEYS = ["symbol"]


def series_frame(spark, closes_by_symbol: dict[str, np.ndarray], spread: float = 0.01):
    rows = []
    start = dt.date(2000, 1, 3)
    for sym, closes in closes_by_symbol.items():
        for i, c in enumerate(closes):
            c = float(c)
            rows.append((sym, start + dt.timedelta(days=i), c, c * (1 + spread), c * (1 - spread), c, 100.0))
    df = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double, volume double")
    return number_series(df, KEYS)


def ordered(df, sym, col):
    return np.array([np.nan if r[col] is None else r[col] for r in df.filter(F.col("symbol") == sym).orderBy("rn").select(col).collect()])


@pytest.fixture(scope="module")
def long_series(spark):
    rng = np.random.default_rng(7)
    closes = 1e5 + np.cumsum(rng.normal(0, 50, size=10_000))
    return closes, series_frame(spark, {"L": closes})


def test_chunks_are_used_for_long_series():
    chunk, overlap = chunk_geometry([1 - 2 / 27])
    assert chunk < 10_000 and overlap > 0


def test_decayed_sum_matches_recurrence_on_10000_rows(long_series):
    closes, df = long_series
    w = 0.8  # span 9: the fastest decay, so the smallest chunks
    out = with_decayed_sums(df, KEYS, {"ds": (F.col("close"), w)})
    got = ordered(out, "L", "ds")
    want = np.empty(len(closes))
    acc = 0.0
    for i, c in enumerate(closes):
        acc = acc * w + c
        want[i] = acc
    assert np.all(np.isfinite(got))
    assert np.allclose(got, want, rtol=1e-9)


def test_adjusted_and_seeded_means_match_recurrences(long_series):
    closes, df = long_series
    out = ind.add_ema_seeded(ind.add_ema_adjusted(df, KEYS, (12, 26)), KEYS, 10)
    assert np.allclose(ordered(out, "L", "ema_26"), NF._ema_adjusted(closes, 26), rtol=1e-9)
    assert np.allclose(ordered(out, "L", "ema_12"), NF._ema_adjusted(closes, 12), rtol=1e-9)
    assert np.allclose(ordered(out, "L", "ema_10"), NF._ema_seeded(closes, 10), rtol=1e-9, equal_nan=True)


def test_wilder_matches_recurrence(long_series):
    closes, df = long_series
    out = ind.add_rsi_wilder(df, KEYS, 14)
    assert np.allclose(ordered(out, "L", "rsi_14"), NF._rsi_wilder(closes), rtol=1e-8, equal_nan=True)


def test_feature_sets_match_numpy_versions(spark):
    rng = np.random.default_rng(3)
    closes = 10 + np.cumsum(rng.normal(0, 0.2, size=400))
    df = series_frame(spark, {"A": closes})
    trend = ind.trend_features(df, KEYS)
    osc = ind.oscillator_features(df, KEYS)
    o, h, lo, c = closes, closes * 1.01, closes * 0.99, closes
    t_np = NF.trend_matrix(o, h, lo, c)
    o_np = NF.oscillator_matrix(o, h, lo, c)
    from tickforge.sources.schemas import OSCILLATOR_FEATURES, TREND_FEATURES

    for j, name in enumerate(TREND_FEATURES):
        assert np.allclose(ordered(trend, "A", name), t_np[:, j], rtol=1e-9, atol=1e-9), name
    for j, name in enumerate(OSCILLATOR_FEATURES):
        assert np.allclose(ordered(osc, "A", name), o_np[:, j], rtol=1e-9, atol=1e-9), name


def test_results_do_not_depend_on_other_symbols_or_row_order(spark):
    rng = np.random.default_rng(11)
    a = 50 + np.cumsum(rng.normal(0, 1, 300))
    b = 20 + np.cumsum(rng.normal(0, 1, 120))
    alone = ind.oscillator_features(series_frame(spark, {"A": a}), KEYS)
    mixed_input = series_frame(spark, {"A": a, "B": b}).orderBy(F.rand(5)).repartition(7)
    mixed = ind.oscillator_features(mixed_input, KEYS)
    for col in ["rsi_14", "macd", "macd_signal", "stoch_k", "stoch_d", "ema_10"]:
        assert np.allclose(ordered(alone, "A", col), ordered(mixed, "A", col), rtol=1e-12, atol=1e-12), col


def test_later_bar_never_changes_earlier_rows(spark):
    rng = np.random.default_rng(5)
    closes = 30 + np.cumsum(rng.normal(0, 1, 200))
    short = ind.trend_features(series_frame(spark, {"A": closes[:150]}), KEYS)
    full = ind.trend_features(series_frame(spark, {"A": closes}), KEYS)
    for col in ["sma_10", "sma_100", "ema_26", "ema_12", "macd_line", "rsi_mean_14"]:
        assert np.allclose(ordered(short, "A", col), ordered(full, "A", col)[:150], rtol=1e-12), col


def test_edge_series(spark):
    flat = series_frame(spark, {"F": np.full(40, 5.0)}, spread=0.0)
    rising = series_frame(spark, {"R": np.arange(1, 41, dtype=float)})
    short = series_frame(spark, {"S": np.array([1.0, 2.0, 3.0, 2.0, 1.0])})
    f = ind.oscillator_features(flat, KEYS)
    assert np.all(ordered(f, "F", "stoch_k") == 0) and np.all(ordered(f, "F", "rsi_14") == 0)
    assert np.all(np.isnan(ordered(ind.add_rsi_wilder(flat, KEYS), "F", "rsi_14")))
    assert np.all(ordered(ind.trend_features(flat, KEYS), "F", "rsi_mean_14") == 0)
    r = ind.add_rsi_wilder(rising, KEYS)
    assert np.allclose(ordered(r, "R", "rsi_14")[14:], 100.0)
    assert np.all(ordered(ind.add_rsi_mean(rising, KEYS), "R", "rsi_mean_14") == 0)
    s = ind.trend_features(short, KEYS)
    assert np.all(ordered(s, "S", "sma_10") == 0)
    assert np.all(np.isnan(ordered(ind.add_sma(short, KEYS, (10,)), "S", "sma_10")))


def test_rsi_keeps_its_value_through_a_long_flat_stretch(spark):
    closes = np.concatenate((100 + np.cumsum(np.random.default_rng(3).normal(0, 1, 3000)), np.full(3000, 90.0)))
    got = ordered(ind.add_rsi_wilder(series_frame(spark, {"F": closes}), KEYS), "F", "rsi_14")
    assert np.isclose(got[3000:], got[3000], rtol=1e-9).all()


def test_lines_that_fade_towards_each_other_do_not_cross(spark):
    """A rise, 400 flat closes and a small fall: MACD has been below its signal all the while."""
    closes = [10.0 + i for i in range(100)] + [109.0] * 400 + [108.0] * 3
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), i + 1, c) for i, c in enumerate(closes)]
    series = ind.add_macd_full(spark.createDataFrame(rows, "symbol string, bar_date date, rn int, close double"), ["symbol"])
    crossings = ind.add_crossovers(series, ["symbol"], "macd", "macd_signal", F.col("close"), fades=True)
    assert [(r["rn"], r["direction"]) for r in crossings.orderBy("rn").collect() if r["rn"] > 105] == []
    assert ind.add_crossovers(series, ["symbol"], "macd", "macd_signal", F.col("close")).where("rn > 480 and direction = 'down'").count() == 1
