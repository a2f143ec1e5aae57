"""Reference SQL (DuckDB dialect) for the feature and indicator jobs.

Exponential means are written as plain running sums of ``x * w^-rn`` scaled by
``w^rn`` over the whole series (no chunking), which is exact for series of a
few thousand rows. Seeded means enter rows first..seed as ``x w^(rn-seed) / n``
so the sum at the seed row is the plain mean.
"""

from tickforge.plans.bars_sql import CLEAN_BARS_CTES


def _ema_adjusted(x: str, n: int, part: str) -> str:
    w = 1.0 - 2.0 / (n + 1.0)
    return (
        f"(sum({x} * pow({w!r}, -rn)) OVER ({part} ROWS UNBOUNDED PRECEDING)"
        f" / sum(pow({w!r}, -rn)) OVER ({part} ROWS UNBOUNDED PRECEDING))"
    )


def _ema_seeded(x: str, n: int, first: int, part: str) -> str:
    a = 2.0 / (n + 1.0)
    w = 1.0 - a
    s = first + n - 1
    z = f"(CASE WHEN rn BETWEEN {first} AND {s} THEN {x} * pow({w!r}, rn - {s}) / {n} WHEN rn > {s} THEN {a!r} * {x} ELSE 0 END)"
    return f"(CASE WHEN rn >= {s} THEN pow({w!r}, rn) * sum({z} * pow({w!r}, -rn)) OVER ({part} ROWS UNBOUNDED PRECEDING) END)"


def _sma(x: str, n: int, part: str) -> str:
    return f"(CASE WHEN count({x}) OVER ({part} ROWS {n - 1} PRECEDING) = {n} THEN avg({x}) OVER ({part} ROWS {n - 1} PRECEDING) END)"


P_SYM = "PARTITION BY symbol ORDER BY bar_date"
P_EX = "PARTITION BY exchange, symbol ORDER BY bar_date"

# The capped MYX series: latest 2,000 clean bars per symbol, renumbered.
MYX_SERIES_CTES = f"""{CLEAN_BARS_CTES},
myx_all AS (
  SELECT symbol, bar_date, open, high, low, close, volume,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rdesc,
    count(*) OVER (PARTITION BY symbol) AS n_all
  FROM clean_bars WHERE exchange = 'MYX'
),
series AS (
  SELECT symbol, bar_date, open, high, low, close, volume,
    CAST(least(n_all, 2000) - rdesc + 1 AS BIGINT) AS rn, CAST(least(n_all, 2000) AS BIGINT) AS n
  FROM myx_all WHERE rdesc <= 2000
)"""


def _trend_ctes(source: str, part: str) -> str:
    return f"""
trend_d AS (
  SELECT *, coalesce(close - lag(close) OVER ({part}), 0) AS d FROM {source}
),
trend_raw AS (
  SELECT *,
    {_sma('close', 10, part)} AS sma_10,
    {_sma('close', 50, part)} AS sma_50,
    {_sma('close', 100, part)} AS sma_100,
    {_ema_adjusted('close', 26, part)} AS ema_26,
    {_ema_adjusted('close', 12, part)} AS ema_12,
    avg(CASE WHEN d > 0 THEN d END) OVER ({part} ROWS 13 PRECEDING) AS up14,
    avg(CASE WHEN d < 0 THEN -d END) OVER ({part} ROWS 13 PRECEDING) AS down14
  FROM trend_d
),
trend AS (
  SELECT symbol, bar_date, rn, n,
    coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
    coalesce(close, 0) AS close, coalesce(volume, 0) AS volume,
    coalesce(sma_10, 0) AS sma_10, coalesce(sma_50, 0) AS sma_50, coalesce(sma_100, 0) AS sma_100,
    coalesce(ema_26, 0) AS ema_26, coalesce(ema_12, 0) AS ema_12,
    coalesce(ema_12 - ema_26, 0) AS macd_line,
    CASE WHEN rn >= 14 THEN coalesce(100 * up14 / (up14 + down14), 0) ELSE 0 END AS rsi_mean_14
  FROM trend_raw
)"""


TREND_COLS = "symbol, bar_date, open, high, low, close, volume, sma_10, sma_50, sma_100, ema_26, ema_12, macd_line, rsi_mean_14"

TREND_CTES = f"{MYX_SERIES_CTES},{_trend_ctes('series', P_SYM)}"

TREND_FEATURES_SQL = f"WITH {TREND_CTES}\nSELECT {TREND_COLS} FROM trend"

LATEST_TREND_SNAPSHOT_SQL = f"WITH {TREND_CTES}\nSELECT {TREND_COLS} FROM trend WHERE rn = n"


def _oscillator_ctes(source: str, part: str) -> str:
    return f"""
osc_d AS (
  SELECT *, close - lag(close) OVER ({part}) AS d FROM {source}
),
osc_a AS (
  SELECT *,
    pow({13 / 14!r}, rn) * sum(greatest(coalesce(d, 0), 0) * pow({13 / 14!r}, -rn)) OVER ({part} ROWS UNBOUNDED PRECEDING) AS gain,
    pow({13 / 14!r}, rn) * sum(abs(d) * pow({13 / 14!r}, -rn)) OVER ({part} ROWS UNBOUNDED PRECEDING) AS move,
    {_ema_seeded('close', 12, 1, part)} AS e12,
    {_ema_seeded('close', 26, 1, part)} AS e26,
    {_ema_seeded('close', 10, 1, part)} AS ema_10,
    {_sma('close', 10, part)} AS sma_10,
    CASE WHEN rn >= 14 THEN
      CASE WHEN max(high) OVER ({part} ROWS 13 PRECEDING) = min(low) OVER ({part} ROWS 13 PRECEDING) THEN 0
      ELSE 100 * (close - min(low) OVER ({part} ROWS 13 PRECEDING))
        / (max(high) OVER ({part} ROWS 13 PRECEDING) - min(low) OVER ({part} ROWS 13 PRECEDING)) END
    END AS stoch_raw
  FROM osc_d
),
osc_b AS (
  SELECT *,
    CASE WHEN rn >= 26 THEN e12 - e26 END AS macd,
    CASE WHEN rn >= 16 THEN avg(stoch_raw) OVER ({part} ROWS 2 PRECEDING) END AS stoch_k,
    CASE WHEN rn >= 15 AND move <> 0 THEN 100 * gain / move END AS rsi_14
  FROM osc_a
),
osc_c AS (
  SELECT *,
    {_ema_seeded('macd', 9, 26, part)} AS macd_signal,
    CASE WHEN rn >= 18 THEN avg(stoch_k) OVER ({part} ROWS 2 PRECEDING) END AS stoch_d
  FROM osc_b
),
oscillator AS (
  SELECT *, macd - macd_signal AS macd_hist FROM osc_c
)"""


OSC_COLS = "symbol, bar_date, open, high, low, close, volume, rsi_14, macd, macd_hist, macd_signal, stoch_k, stoch_d, sma_10, ema_10"
OSC_FILLED = (
    "symbol, bar_date, coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low, "
    "coalesce(close, 0) AS close, coalesce(volume, 0) AS volume, coalesce(rsi_14, 0) AS rsi_14, "
    "coalesce(macd, 0) AS macd, coalesce(macd_hist, 0) AS macd_hist, coalesce(macd_signal, 0) AS macd_signal, "
    "coalesce(stoch_k, 0) AS stoch_k, coalesce(stoch_d, 0) AS stoch_d, coalesce(sma_10, 0) AS sma_10, "
    "coalesce(ema_10, 0) AS ema_10"
)

OSCILLATOR_CTES = f"{MYX_SERIES_CTES},{_oscillator_ctes('series', P_SYM)}"

OSCILLATOR_FEATURES_SQL = f"WITH {OSCILLATOR_CTES}\nSELECT {OSC_FILLED} FROM oscillator"

LATEST_OSCILLATOR_SNAPSHOT_SQL = f"WITH {OSCILLATOR_CTES}\nSELECT {OSC_FILLED} FROM oscillator WHERE rn = n"

# Every clean series of both exchanges, uncapped.
FULL_SERIES_CTES = f"""{CLEAN_BARS_CTES},
full_series AS (
  SELECT exchange, symbol, bar_date, open, high, low, close, volume,
    row_number() OVER ({P_EX}) AS rn
  FROM clean_bars
)"""

FULL_OSC_CTES = f"{FULL_SERIES_CTES},{_oscillator_ctes('full_series', P_EX)}"
FULL_TREND_CTES = f"{FULL_SERIES_CTES},{_trend_ctes('full_series', P_EX)}"

SMA_SQL = f"""WITH {FULL_SERIES_CTES}
SELECT exchange, symbol, bar_date, close,
  {_sma('close', 10, P_EX)} AS sma_10, {_sma('close', 50, P_EX)} AS sma_50, {_sma('close', 100, P_EX)} AS sma_100
FROM full_series"""

EMA_ADJUSTED_SQL = f"""WITH {FULL_SERIES_CTES}
SELECT exchange, symbol, bar_date, close,
  {_ema_adjusted('close', 12, P_EX)} AS ema_12, {_ema_adjusted('close', 26, P_EX)} AS ema_26
FROM full_series"""

MACD_LINE_SQL = f"""WITH {FULL_SERIES_CTES},
e AS (SELECT *, {_ema_adjusted('close', 12, P_EX)} AS ema_12, {_ema_adjusted('close', 26, P_EX)} AS ema_26 FROM full_series)
SELECT exchange, symbol, bar_date, close, ema_12, ema_26, ema_12 - ema_26 AS macd_line FROM e"""

MOMENTUM_SQL = f"""WITH {FULL_SERIES_CTES}
SELECT exchange, symbol, bar_date, close, coalesce(close - lag(close) OVER ({P_EX}), 0) AS momentum FROM full_series"""

RSI_MEAN_SQL = f"""WITH {FULL_TREND_CTES.replace('trend AS (', 'trend_unused AS (')}
SELECT exchange, symbol, bar_date, close,
  CASE WHEN rn >= 14 THEN coalesce(100 * up14 / (up14 + down14), 0) ELSE 0 END AS rsi_mean_14
FROM trend_raw"""

RSI_WILDER_SQL = f"WITH {FULL_OSC_CTES}\nSELECT exchange, symbol, bar_date, close, rsi_14 FROM oscillator"

EMA_SEEDED_SQL = f"WITH {FULL_OSC_CTES}\nSELECT exchange, symbol, bar_date, close, ema_10 FROM oscillator"

MACD_FULL_SQL = f"WITH {FULL_OSC_CTES}\nSELECT exchange, symbol, bar_date, close, macd, macd_signal, macd_hist FROM oscillator"

STOCHASTIC_SQL = f"WITH {FULL_OSC_CTES}\nSELECT exchange, symbol, bar_date, close, stoch_k, stoch_d FROM oscillator"


def _crossover(fast: str, slow: str, source: str) -> str:
    return f"""
x AS (
  SELECT *, round({fast} - {slow}, 9) AS s, lag(round({fast} - {slow}, 9)) OVER ({P_EX}) AS ps FROM {source}
)
SELECT exchange, symbol, bar_date,
  CASE WHEN ps <= 0 AND s > 0 THEN 'up' ELSE 'down' END AS direction, {fast}, {slow}
FROM x WHERE s IS NOT NULL AND ps IS NOT NULL AND ((ps <= 0 AND s > 0) OR (ps >= 0 AND s < 0))"""


MACD_CROSSOVERS_SQL = f"WITH {FULL_OSC_CTES},{_crossover('macd', 'macd_signal', 'oscillator')}"
STOCHASTIC_CROSSOVERS_SQL = f"WITH {FULL_OSC_CTES},{_crossover('stoch_k', 'stoch_d', 'oscillator')}"
SMA_CROSSOVERS_SQL = f"""WITH {FULL_SERIES_CTES},
sm AS (SELECT *, {_sma('close', 50, P_EX)} AS sma_50, {_sma('close', 100, P_EX)} AS sma_100 FROM full_series),
{_crossover('sma_50', 'sma_100', 'sm')}"""

# Stand-in bars from order lines.
_LINE_BARS = """
SELECT symbol, bar_date,
  arg_min(l_extendedprice, {{'s': l_shipdate, 'o': l_orderkey, 'l': coalesce(l_linenumber, -2147483648), 'p': l_extendedprice}}) AS open,
  max(l_extendedprice) AS high, min(l_extendedprice) AS low,
  arg_max(l_extendedprice, {{'s': l_shipdate, 'o': l_orderkey, 'l': coalesce(l_linenumber, -2147483648), 'p': l_extendedprice}}) AS close,
  sum(l_quantity) AS volume
FROM (SELECT *, {symbol} AS symbol, CAST(l_shipdate AS DATE) AS bar_date FROM lineitem) t
WHERE symbol IS NOT NULL AND bar_date IS NOT NULL AND l_extendedprice IS NOT NULL {where}
GROUP BY symbol, bar_date"""

LINEITEM_WIDE_BARS_SQL = _LINE_BARS.format(symbol="'S' || CAST(l_suppkey AS VARCHAR)", where="AND isodow(bar_date) <= 5")
LINEITEM_LONG_BARS_SQL = _LINE_BARS.format(symbol="l_returnflag", where="")

LINEITEM_TREND_SNAPSHOT_SQL = f"""WITH wide AS ({LINEITEM_WIDE_BARS_SQL}),
wide_series AS (
  SELECT *, row_number() OVER ({P_SYM}) AS rn, count(*) OVER (PARTITION BY symbol) AS n FROM wide
),{_trend_ctes('wide_series', P_SYM)}
SELECT {TREND_COLS} FROM trend WHERE rn = n"""
