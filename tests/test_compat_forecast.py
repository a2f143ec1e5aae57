"""The compatibility forecast's first step, stated independently in SQL, and its weekday dating."""

from __future__ import annotations

import pandas as pd

from tests.sqlcheck import run_sql
from tickforge.plans import forecasting
from tickforge.plans.features_sql import TREND_CTES

# Step 1 reads the window of rows N-2L+1..N-L (L = 10; shorter series count back from their end), scales each price by its
# own range over the history and unscales with the pooled price range; the four
# outputs are read back as close, open, low and high.
FIRST_STEP_SQL = f"""WITH {TREND_CTES},
ranges AS (
  SELECT symbol, min(open) AS lo_o, max(open) AS hi_o, min(high) AS lo_h, max(high) AS hi_h,
    min(low) AS lo_l, max(low) AS hi_l, min(close) AS lo_c, max(close) AS hi_c,
    least(min(open), min(high), min(low), min(close)) AS pmin,
    greatest(max(open), max(high), max(low), max(close)) AS pmax, max(n) AS n
  FROM trend GROUP BY symbol
),
win AS (
  SELECT t.symbol,
    avg(CASE WHEN hi_o = lo_o THEN 0 ELSE (open - lo_o) / (hi_o - lo_o) END) AS p0,
    avg(CASE WHEN hi_h = lo_h THEN 0 ELSE (high - lo_h) / (hi_h - lo_h) END) AS p1,
    avg(CASE WHEN hi_l = lo_l THEN 0 ELSE (low - lo_l) / (hi_l - lo_l) END) AS p2,
    avg(CASE WHEN hi_c = lo_c THEN 0 ELSE (close - lo_c) / (hi_c - lo_c) END) AS p3,
    any_value(pmin) AS pmin, any_value(pmax) AS pmax
  FROM trend t JOIN ranges r USING (symbol)
  WHERE r.n > 10 AND t.rn - CASE WHEN r.n >= 20 THEN r.n - 19 ELSE greatest(1, 2 * r.n - 29) END BETWEEN 0 AND 9
  GROUP BY t.symbol
)
SELECT symbol,
  pmin + (pmax - pmin) * p1 AS open, pmin + (pmax - pmin) * p3 AS high,
  pmin + (pmax - pmin) * p2 AS low, pmin + (pmax - pmin) * p0 AS close
FROM win"""


def test_first_step_and_dates(spark, small_dir):
    got = forecasting.forecast_window_mean_compat(spark, small_dir).toPandas()
    want = run_sql(FIRST_STEP_SQL, small_dir).set_index("symbol")
    first = got[got.step == 1].set_index("symbol")
    assert set(first.index) == set(want.index)
    for col in ["open", "high", "low", "close"]:
        assert (abs(first[col] - want.loc[first.index, col]) < 2e-4).all(), col
    dates = pd.to_datetime(got.bar_date)
    assert (dates.dt.weekday < 5).all()
    assert got.groupby("symbol").step.apply(sorted).map(list).eq([[1, 2, 3, 4, 5]] * got.symbol.nunique()).all()
