"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.sqlcheck import run_sql
from tickforge.plans import ingest
from tickforge.plans.ingest_sql import ACTIVE_SYMBOLS_EXACT_SQL, VALID_TRADES_CTES


def test_quantiles_within_one_percent_rank(spark, small_dir):
    got = ingest.trade_quantity_quantiles_approx(spark, small_dir).toPandas()
    trades = run_sql(f"WITH {VALID_TRADES_CTES} SELECT exchange, symbol, quantity FROM valid_trades", small_dir)
    for _, row in got.iterrows():
        q = np.sort(trades[(trades.exchange == row.exchange) & (trades.symbol == row.symbol)].quantity.to_numpy())
        n = len(q)
        assert row.trades == n
        for p, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            positions = np.flatnonzero(q == row[col]) + 1
            assert len(positions), (row.symbol, col)
            target = math.ceil(p * n)
            assert np.min(np.abs(positions - target)) <= math.ceil(0.01 * n), (row.symbol, col)


def test_distinct_symbols_within_five_percent(spark, small_dir):
    got = ingest.active_symbols_per_day_approx(spark, small_dir).toPandas()
    exact = run_sql(ACTIVE_SYMBOLS_EXACT_SQL, small_dir)
    for frame in (got, exact):
        frame["trade_date"] = pd.to_datetime(frame["trade_date"])
    merged = got.merge(exact, on=["exchange", "trade_date"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged.trades == merged.trades_exact).all()
    assert (abs(merged.symbols_est - merged.symbols_est_exact) <= 0.05 * merged.symbols_est_exact).all()
