"""Reference SQL (DuckDB dialect) for splits, scaling, windows, requests, calendars and window-mean forecasts.

The recursive forecast is a recursive CTE that carries the last ``L`` values
of each price as a list, which states the recursion step by step instead of
through the library's array fold.
"""

from tickforge.plans.bars_sql import CLEAN_BARS_CTES
from tickforge.plans.features_sql import TREND_CTES

FEATURES = ["open", "high", "low", "close", "sma_10", "sma_50", "sma_100", "ema_26", "ema_12", "macd_line", "rsi_mean_14"]
PRICES = ["open", "high", "low", "close"]


def _scaled(c: str) -> str:
    return (
        f"CASE WHEN max({c}) OVER (PARTITION BY symbol) = min({c}) OVER (PARTITION BY symbol) THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER (PARTITION BY symbol)) / (max({c}) OVER (PARTITION BY symbol) - min({c}) OVER (PARTITION BY symbol)) END"
    )


SPLIT_CTES = f"""{TREND_CTES},
split_rows AS (
  SELECT *, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM trend
),
scaled AS (
  SELECT symbol, bar_date, rn, n, split,
    min(close) OVER (PARTITION BY symbol) AS min_close, max(close) OVER (PARTITION BY symbol) AS max_close,
    least({', '.join(f'min({c}) OVER (PARTITION BY symbol)' for c in PRICES)}) AS price_min,
    greatest({', '.join(f'max({c}) OVER (PARTITION BY symbol)' for c in PRICES)}) AS price_max,
    {', '.join(f'{_scaled(c)} AS {c}' for c in FEATURES)}
  FROM split_rows
)"""

CHRONO_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT symbol, bar_date, CAST(rn AS INTEGER) AS rn, split FROM split_rows"

MINMAX_SCALE_SQL = f"WITH {SPLIT_CTES}\nSELECT symbol, bar_date, {', '.join(FEATURES)} FROM scaled"

SCALER_STATE_SQL = f"""WITH {TREND_CTES}
SELECT symbol, [{', '.join(repr(c) for c in FEATURES)}] AS features,
  [{', '.join(f'min({c})' for c in FEATURES)}] AS mins,
  [{', '.join(f'max({c})' for c in FEATURES)}] AS maxs,
  least({', '.join(f'min({c})' for c in PRICES)}) AS price_min,
  greatest({', '.join(f'max({c})' for c in PRICES)}) AS price_max
FROM trend GROUP BY symbol"""

_VEC = "[" + ", ".join(FEATURES) + "]"

SUPERVISED_WINDOWS_SQL = f"""WITH {SPLIT_CTES},
w AS (
  SELECT symbol, bar_date, split,
    list({_VEC}) OVER (PARTITION BY symbol, split ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x,
    [open, high, low, close] AS y
  FROM scaled
)
SELECT * FROM w WHERE len(x) = 10"""

INFERENCE_WINDOWS_SQL = f"""WITH {SPLIT_CTES},
w AS (
  SELECT symbol, bar_date,
    list({_VEC}) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled
)
SELECT * FROM w WHERE len(x) = 10"""

SCORED_CTES = f"""{SPLIT_CTES},
scored AS (
  SELECT *,
    count(*) OVER ws AS cnt,
    {', '.join(f'avg({c}) OVER ws AS p_{c}' for c in PRICES)}
  FROM scaled
  WINDOW ws AS (PARTITION BY symbol, split ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)"""

WINDOW_MEAN_PREDICTIONS_SQL = f"""WITH {SCORED_CTES}
SELECT symbol, bar_date, split, [open, high, low, close] AS y, [p_open, p_high, p_low, p_close] AS pred
FROM scored WHERE cnt = 10"""

PREDICTION_ERROR_WINDOW_MEAN_SQL = f"""WITH {SCORED_CTES}
SELECT symbol, split, count(*) AS samples,
  avg(({' + '.join(f'(p_{c} - {c}) * (p_{c} - {c})' for c in PRICES)}) / 4.0) AS mse_scaled,
  sqrt(avg(({' + '.join(f'(p_{c} - {c}) * (p_{c} - {c})' for c in PRICES)}) / 4.0)) AS rmse_scaled
FROM scored WHERE cnt = 10 GROUP BY symbol, split"""

BACKTEST_WINDOW_MEAN_SQL = f"""WITH {SCORED_CTES},
b AS (
  SELECT t.symbol, t.bar_date, t.close AS original_close,
    s.p_close * (s.max_close - s.min_close) + s.min_close AS pc, s.cnt, s.split
  FROM trend t JOIN scored s USING (symbol, bar_date)
)
SELECT symbol, bar_date, original_close,
  CASE WHEN cnt = 10 AND split = 'train' THEN pc END AS train_predicted_close,
  CASE WHEN cnt = 10 AND split = 'test' THEN pc END AS test_predicted_close
FROM b"""

BACKTEST_WINDOW_MEAN_COMPAT_SQL = f"""WITH {SCORED_CTES},
b AS (
  SELECT t.symbol, t.bar_date, t.close AS original_close,
    s.price_min + (s.price_max - s.price_min) * s.p_open AS pc, s.cnt, s.split
  FROM trend t JOIN scored s USING (symbol, bar_date)
)
SELECT symbol, bar_date, original_close,
  CASE WHEN cnt = 10 AND split = 'train' THEN pc END AS train_predicted_close,
  CASE WHEN cnt = 10 AND split = 'test' THEN pc END AS test_predicted_close
FROM b"""

# Trading days: a per-exchange calendar with open days numbered.
CALENDAR_CTES = """
hol AS (SELECT DISTINCT exchange, holiday FROM holidays),
cal_days AS (
  SELECT e.exchange, CAST(d AS DATE) AS cal_date
  FROM (SELECT DISTINCT exchange FROM holidays) e,
    unnest(generate_series(DATE '2016-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS g(d)
),
calendar AS (
  SELECT c.exchange, c.cal_date,
    isodow(c.cal_date) <= 5 AND h.holiday IS NULL AS is_open
  FROM cal_days c LEFT JOIN hol h ON h.exchange = c.exchange AND h.holiday = c.cal_date
)"""

TRADING_CALENDAR_SQL = f"""WITH {CALENDAR_CTES}
SELECT exchange, cal_date, is_open,
  CAST(sum(CASE WHEN is_open THEN 1 ELSE 0 END) OVER (PARTITION BY exchange ORDER BY cal_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS open_days
FROM calendar"""

NEXT_TRADING_DAYS_SQL = f"""WITH {CLEAN_BARS_CTES}, {CALENDAR_CTES},
last AS (SELECT exchange, symbol, max(bar_date) AS last_date FROM clean_bars GROUP BY ALL),
ranked AS (
  SELECT l.exchange, l.symbol, l.last_date, c.cal_date AS bar_date,
    row_number() OVER (PARTITION BY l.exchange, l.symbol ORDER BY c.cal_date) AS step
  FROM last l JOIN calendar c ON c.exchange = l.exchange AND c.cal_date > l.last_date AND c.is_open
)
SELECT exchange, symbol, last_date, CAST(step AS INTEGER) AS step, bar_date FROM ranked WHERE step <= 5"""


def _recursive_forecast(tails: str, key: str, max_steps: str) -> str:
    """Recursive CTE text: ``fc(key..., lookback, step, open, high, low, close)``."""
    lists = ", ".join(f"h_{c}" for c in PRICES)
    nxt = ", ".join(f"list_append(h_{c}[2:], list_avg(h_{c})) AS h_{c}" for c in PRICES)
    vals = ", ".join(f"list_avg(h_{c}) AS {c}" for c in PRICES)
    return f"""
fc_rec AS (
  SELECT {key}, lookback, 0 AS step, {lists}, {', '.join(f'CAST(NULL AS DOUBLE) AS {c}' for c in PRICES)}
  FROM {tails}
  UNION ALL
  SELECT {key}, lookback, step + 1, {nxt}, {vals}
  FROM fc_rec WHERE step < {max_steps}
),
fc AS (SELECT {key}, lookback, step, {', '.join(PRICES)} FROM fc_rec WHERE step >= 1)"""


FORECAST_CTES = f"""{TREND_CTES}, {CALENDAR_CTES},
tails AS (
  SELECT symbol, 10 AS lookback, {', '.join(f'list({c} ORDER BY bar_date) AS h_{c}' for c in PRICES)}, max(bar_date) AS last_date
  FROM trend WHERE rn > n - 10 AND n >= 10 GROUP BY symbol
),{_recursive_forecast('tails', 'symbol', '5')},
dates AS (
  SELECT t.symbol, c.cal_date AS bar_date,
    row_number() OVER (PARTITION BY t.symbol ORDER BY c.cal_date) AS step
  FROM tails t JOIN calendar c ON c.exchange = 'MYX' AND c.cal_date > t.last_date AND c.is_open
),
forecast AS (
  SELECT f.symbol, CAST(f.step AS INTEGER) AS step, d.bar_date, f.open, f.high, f.low, f.close
  FROM fc f JOIN dates d ON d.symbol = f.symbol AND d.step = f.step
)"""

FORECAST_WINDOW_MEAN_SQL = f"WITH RECURSIVE {FORECAST_CTES}\nSELECT * FROM forecast"

FORECAST_SPLICE_WINDOW_MEAN_SQL = f"""WITH RECURSIVE {FORECAST_CTES}
SELECT symbol, bar_date, close AS original_close, CASE WHEN rn = n THEN close END AS predicted_close
FROM trend WHERE rn > n - 12 AND symbol IN (SELECT symbol FROM forecast)
UNION ALL
SELECT symbol, bar_date, NULL AS original_close, close AS predicted_close FROM forecast"""

HISTORY_WITH_FORECAST_SQL = f"""WITH RECURSIVE {FORECAST_CTES}
SELECT symbol, bar_date, open, high, low, close, false AS is_forecast FROM trend
UNION ALL
SELECT symbol, bar_date, open, high, low, close, true AS is_forecast FROM forecast"""

INTAKE_CTES = f"""{CLEAN_BARS_CTES},
sizes AS (SELECT symbol, least(count(*), 2000) AS series_n FROM clean_bars WHERE exchange = 'MYX' GROUP BY symbol),
norm AS (
  SELECT request_id, submitted_at, upper(symbol) AS symbol, lower(trim(kind)) AS kind,
    CASE WHEN regexp_full_match(lookback, '[0-9]+') AND try_cast(lookback AS INTEGER) >= 1 THEN try_cast(lookback AS INTEGER) END AS lookback,
    CASE WHEN regexp_full_match(horizon, '[0-9]+') AND try_cast(horizon AS INTEGER) >= 1 THEN try_cast(horizon AS INTEGER) END AS horizon
  FROM requests
),
intake AS (
  SELECT n.request_id, n.submitted_at, n.symbol, n.kind, n.lookback, n.horizon,
    CASE
      WHEN n.kind IS NULL OR n.kind NOT IN ('lstm', 'gru') THEN 'bad_kind'
      WHEN n.lookback IS NULL THEN 'bad_lookback'
      WHEN n.horizon IS NULL THEN 'bad_horizon'
      WHEN n.symbol IS NULL OR n.symbol = '' OR s.series_n IS NULL THEN 'unknown_symbol'
      WHEN s.series_n - floor(0.8 * s.series_n) <= n.lookback THEN 'too_few_bars'
    END AS reason
  FROM norm n LEFT JOIN sizes s ON s.symbol = n.symbol
)"""

REQUEST_INTAKE_SQL = f"""WITH {INTAKE_CTES}
SELECT request_id, submitted_at, symbol, kind, lookback, horizon,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM intake"""

UNKNOWN_SYMBOLS_SQL = f"""WITH {CLEAN_BARS_CTES}
SELECT upper(symbol) AS symbol, count(*) AS requests FROM requests
WHERE symbol IS NOT NULL AND upper(symbol) NOT IN (SELECT symbol FROM clean_bars WHERE exchange = 'MYX')
GROUP BY 1"""

REQUESTS_LATEST_SQL = f"""WITH {INTAKE_CTES}
SELECT symbol, kind,
  arg_max(request_id, {{'s': submitted_at, 'r': request_id}}) AS request_id,
  arg_max(lookback, {{'s': submitted_at, 'r': request_id}}) AS lookback,
  arg_max(horizon, {{'s': submitted_at, 'r': request_id}}) AS horizon,
  max(submitted_at) AS submitted_at,
  count(*) AS requests
FROM intake WHERE reason IS NULL GROUP BY symbol, kind"""

FORECAST_REQUESTS_WINDOW_MEAN_SQL = f"""WITH RECURSIVE {INTAKE_CTES}, {TREND_CTES.replace(CLEAN_BARS_CTES + ',', '', 1)}, {CALENDAR_CTES},
acc AS (SELECT * FROM intake WHERE reason IS NULL),
pairs AS (SELECT symbol, lookback, max(horizon) AS horizon FROM acc GROUP BY ALL),
tails AS (
  SELECT p.symbol, p.lookback, {', '.join(f'list(t.{c} ORDER BY t.bar_date) AS h_{c}' for c in PRICES)}
  FROM pairs p JOIN trend t ON t.symbol = p.symbol AND t.rn > t.n - p.lookback
  GROUP BY p.symbol, p.lookback
),
fc_rec AS (
  SELECT symbol, lookback, 0 AS step, {', '.join(f'h_{c}' for c in PRICES)}, {', '.join(f'CAST(NULL AS DOUBLE) AS {c}' for c in PRICES)}
  FROM tails
  UNION ALL
  SELECT r.symbol, r.lookback, r.step + 1, {', '.join(f'list_append(r.h_{c}[2:], list_avg(r.h_{c})) AS h_{c}' for c in PRICES)},
    {', '.join(f'list_avg(r.h_{c}) AS {c}' for c in PRICES)}
  FROM fc_rec r JOIN pairs p ON p.symbol = r.symbol AND p.lookback = r.lookback
  WHERE r.step < p.horizon
),
last AS (SELECT symbol, max(bar_date) AS last_date FROM trend GROUP BY symbol),
dates AS (
  SELECT l.symbol, c.cal_date AS bar_date, row_number() OVER (PARTITION BY l.symbol ORDER BY c.cal_date) AS step
  FROM last l JOIN calendar c ON c.exchange = 'MYX' AND c.cal_date > l.last_date AND c.is_open
)
SELECT a.request_id, a.symbol, a.kind, CAST(f.step AS INTEGER) AS step, d.bar_date, f.open, f.high, f.low, f.close
FROM acc a
JOIN fc_rec f ON f.symbol = a.symbol AND f.lookback = a.lookback AND f.step BETWEEN 1 AND a.horizon
JOIN dates d ON d.symbol = a.symbol AND d.step = f.step"""
