"""The trained price model against plain least squares, on bars made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickforge.operators import linear_model as LM
from tickforge.plans import forecasting, trend_model
from tickforge.sources.schemas import BARS_SCHEMA, HOLIDAYS_SCHEMA, PRICE_COLUMNS, TREND_FEATURES

L, H = 10, 5


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A random walk, a rising price, a constant one, a series too short to train on, and one too short to forecast."""
    rng = np.random.default_rng(2)
    day = dt.date(2024, 1, 1)
    closes = {
        "WALK": 50 + np.cumsum(rng.normal(0, 1, 150)) % 20,
        "RISE": np.linspace(1, 9, 90),
        "FLAT": np.full(80, 3.0),
        "SHRT": 5 + rng.random(11),
        "TINY": 5 + rng.random(9),
    }
    rows = []
    for symbol, series in closes.items():
        for i, close in enumerate(series.tolist()):
            up, down = (0.0, 0.0) if symbol == "FLAT" else rng.random(2).tolist()
            at = day + dt.timedelta(days=i)
            rows.append((symbol, "MYX", f"{at} 09:00:00", close, close + up, close - min(down, 0.5), close, 100.0, dt.datetime(2025, 1, 1)))
    path = str(tmp_path_factory.mktemp("bars"))
    spark.createDataFrame(rows, BARS_SCHEMA).repartition(5).write.parquet(f"{path}/bars.parquet")
    last = day + dt.timedelta(days=79)
    spark.createDataFrame([("MYX", last + dt.timedelta(days=1), "a"), ("SGX", last + dt.timedelta(days=2), "b")], HOLIDAYS_SCHEMA).write.parquet(f"{path}/holidays.parquet")
    return path


@pytest.fixture(scope="module")
def series(spark, made_up):
    """Scaled features of each symbol in date order, with the number of train rows and the close range."""
    rows = forecasting.scaled_split_rows(spark, made_up).toPandas().sort_values("bar_date")
    return {
        s: (part[TREND_FEATURES].to_numpy(), int((part["split"] == "train").sum()), part["_min_close"].iloc[0], part["_max_close"].iloc[0])
        for s, part in rows.groupby("symbol")
    }


def windows(rows: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some rows, and the prices that follow ``step`` rows later."""
    ends = range(L, len(rows) - step + 1)
    return np.array([rows[e - L : e].ravel() for e in ends]).reshape(-1, L * len(TREND_FEATURES)), np.array([rows[e + step - 1, :4] for e in ends]).reshape(-1, 4)


@pytest.fixture(scope="module")
def plain_model(series):
    """For each step, intercepts and coefficients by least squares over rows that carry the penalty."""
    found = {}
    for step in range(1, H + 1):
        parts = [windows(rows[:train], step) for rows, train, _, _ in series.values()]
        x, y = np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])
        penalty = np.sqrt(len(x) * 1e-5) * np.eye(x.shape[1])
        weights = np.linalg.lstsq(np.vstack([x - x.mean(axis=0), penalty]), np.vstack([y - y.mean(axis=0), np.zeros((x.shape[1], 4))]), rcond=None)[0]
        intercepts = y.mean(axis=0) - x.mean(axis=0) @ weights
        found[step] = intercepts, weights, ((x @ weights + intercepts - y) ** 2).mean(axis=0), len(x)
    return found


def test_fit_equals_least_squares_and_replaces_the_stored_model(spark, made_up, plain_model):
    for _ in range(2):
        rows = trend_model.trend_model_fit(spark, made_up).collect()
    assert trend_model.stored_model(spark, made_up).count() == len(rows) == 4 * H
    assert all(r["features"] == TREND_FEATURES for r in trend_model.stored_model(spark, made_up).collect())
    for r in rows:
        intercepts, weights, errors, samples = plain_model[r["step"]]
        i = PRICE_COLUMNS.index(r["target"])
        assert r["samples"] == samples
        assert np.allclose(r["coefficients"], weights[:, i], atol=1e-7)
        assert np.isclose(r["intercept"], intercepts[i], atol=1e-7) and np.isclose(r["mse_scaled"], errors[i], rtol=1e-6, atol=1e-12)


def test_errors_per_symbol_step_and_split(spark, made_up, series, plain_model):
    found = {(r["symbol"], r["step"], r["split"]): r for r in trend_model.trend_model_errors(spark, made_up).collect()}
    wanted = {}
    for symbol, (rows, train, _, _) in series.items():
        for step, (intercepts, weights, _, _) in plain_model.items():
            for split, part in (("train", rows[:train]), ("test", rows[train:])):
                x, y = windows(part, step)
                if len(x):
                    wanted[symbol, step, split] = len(x), ((x @ weights + intercepts - y) ** 2).mean()
    assert {k: r["samples"] for k, r in found.items()} == {k: n for k, (n, _) in wanted.items()}
    assert all(np.isclose(found[k]["mse_scaled"], e, rtol=1e-5, atol=1e-12) for k, (_, e) in wanted.items())


def test_backtest_predicts_exactly_the_rows_with_a_whole_window(spark, made_up, series, plain_model):
    intercepts, weights, _, _ = plain_model[1]
    table = trend_model.trend_model_backtest(spark, made_up).toPandas().sort_values("bar_date")
    for symbol, (rows, train, low, high) in series.items():
        part = table[table["symbol"] == symbol]
        wanted = np.full((2, len(rows)), np.nan)
        for i in range(len(rows)):
            if L <= i < train or i >= train + L:
                wanted[int(i >= train), i] = (rows[i - L : i].ravel() @ weights + intercepts)[3] * (high - low) + low
        assert np.allclose(part[["train_predicted_close", "test_predicted_close"]].to_numpy(dtype=float).T, wanted, atol=1e-5, equal_nan=True)


def test_forecasts(spark, made_up, series, plain_model):
    rows = {(r["symbol"], r["step"]): r for r in trend_model.trend_model_forecast(spark, made_up).collect()}
    assert {s for s, _ in rows} == {"WALK", "RISE", "FLAT", "SHRT"} and len(rows) == 4 * H
    assert all(rows["FLAT", s][c] == 3.0 for s in range(1, H + 1) for c in PRICE_COLUMNS)
    # The flat series ends on Wednesday 2024-03-20, and the day after is a holiday.
    assert [str(rows["FLAT", s]["bar_date"]) for s in range(1, H + 1)] == ["2024-03-22", "2024-03-25", "2024-03-26", "2024-03-27", "2024-03-28"]
    scaled, _, low, high = series["SHRT"]
    for step, (intercepts, weights, _, _) in plain_model.items():
        assert np.isclose(rows["SHRT", step]["close"], (scaled[-L:].ravel() @ weights + intercepts)[3] * (high - low) + low, atol=1e-5)


def test_known_functions_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for symbol in ("a", "b"):
        prices = rng.random((300, 4))
        for i in range(2, 300):
            prices[i] = 0.1 + 0.5 * prices[i - 1] + 0.3 * prices[i - 2, ::-1]
            prices[i, 0] = rng.random()
        rows += [(symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), "train", *p.tolist()) for i, p in enumerate(prices)]
    schema = "symbol string, bar_date date, split string, open double, high double, low double, close double"
    train = spark.createDataFrame(rows, schema)
    fit = lambda df: LM.fit(LM.direct_samples(df, ["symbol"], PRICE_COLUMNS, 2, 1), PRICE_COLUMNS, 2, 1, penalty=1e-12).collect()
    for r in fit(train)[1:]:
        wanted = np.zeros(8)
        i = PRICE_COLUMNS.index(r["target"])
        wanted[3 - i], wanted[4 + i] = 0.3, 0.5
        assert np.allclose(r["coefficients"], wanted, atol=1e-5) and np.isclose(r["intercept"], 0.1, atol=1e-5)


def test_no_bars_give_no_model(spark, tmp_path):
    spark.createDataFrame([], BARS_SCHEMA).write.parquet(f"{tmp_path}/bars.parquet")
    spark.createDataFrame([], HOLIDAYS_SCHEMA).write.parquet(f"{tmp_path}/holidays.parquet")
    for job in (trend_model.trend_model_fit, trend_model.trend_model_errors, trend_model.trend_model_backtest, trend_model.trend_model_forecast):
        assert job(spark, str(tmp_path)).count() == 0
