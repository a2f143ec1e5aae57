"""Technical indicators as window functions over each series.

Every function takes a DataFrame with the series key columns, ``bar_date``,
``rn`` (1-based position) and the price columns, and adds indicator columns.
Frames count rows, not calendar days. Plain frame windows share one sort of
the series; exponential smoothing runs through :mod:`tickforge.functions.decay`,
which needs no Python and no per-row recursion.

Definitions (``d`` is the change in close from the previous row):

- ``sma_n``: mean close of the last n rows; NULL while fewer than n exist.
- ``ema_n`` (adjusted): sum of w^(t-i) close_i over sum of w^(t-i), w = 1 - 2/(n+1).
- ``macd_line``: ema_12 - ema_26 of the adjusted means.
- ``momentum``: d, 0 on the first row.
- ``rsi_mean_14``: 100 U / (U + D) over the last 14 values of d, with U the mean
  of the strictly positive ones and D the mean size of the strictly negative
  ones; 0 before row 14 or when either side is empty.
- ``rsi_14`` (Wilder): 100 G / A with G and A the w = 13/14 decayed sums of
  max(d, 0) and |d|; from row 15; NULL where A = 0.
- ``ema_10`` (seeded): NULL before row n, the plain mean at row n, then
  a x + (1 - a) e_prev with a = 2/(n+1).
- ``macd``/``macd_signal``/``macd_hist``: seeded EMA 12 minus seeded EMA 26,
  its seeded EMA 9, and their difference.
- ``stoch_k``/``stoch_d``: 3-row means of 100 (close - LL) / (HH - LL) over
  14-row lows and highs (0 on a flat range), and of %K again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.decay import with_decayed_sums
from tickforge.operators.series import frame, series_window
from tickforge.sources.schemas import BAR_COLUMNS, OSCILLATOR_INDICATORS, TREND_INDICATORS


def _rn() -> Column:
    return F.col("rn")


def add_sma(df: DataFrame, keys: list[str], spans=(10, 50, 100), col: str = "close", prefix: str = "sma_") -> DataFrame:
    """Simple moving means; NULL until the frame holds ``n`` non-NULL values."""
    exprs = []
    for n in spans:
        w = frame(keys, n)
        exprs.append(F.when(F.count(col).over(w) == n, F.avg(col).over(w)).alias(f"{prefix}{n}"))
    return df.select("*", *exprs)


def add_momentum(df: DataFrame, keys: list[str], col: str = "close", name: str = "momentum") -> DataFrame:
    """Change from the previous row; 0 on the first row."""
    d = F.col(col) - F.lag(col).over(series_window(keys))
    return df.withColumn(name, F.coalesce(d, F.lit(0.0)))


def add_rsi_mean(df: DataFrame, keys: list[str], period: int = 14, col: str = "close", name: str | None = None) -> DataFrame:
    """Mean-based relative strength (gains and losses averaged separately)."""
    name = name or f"rsi_mean_{period}"
    d = F.coalesce(F.col(col) - F.lag(col).over(series_window(keys)), F.lit(0.0))
    with_d = df.withColumn("_d", d)
    w = frame(keys, period)
    up = F.avg(F.when(F.col("_d") > 0, F.col("_d"))).over(w)
    down = F.avg(F.when(F.col("_d") < 0, -F.col("_d"))).over(w)
    rsi = F.when(_rn() >= period, F.lit(100.0) * up / (up + down))
    return with_d.withColumn(name, F.coalesce(rsi, F.lit(0.0))).drop("_d")


def ema_weight(span: int) -> float:
    """Decay factor 1 - 2/(span + 1) of a span-n exponential mean."""
    return 1.0 - 2.0 / (span + 1.0)


def add_ema_adjusted(df: DataFrame, keys: list[str], spans=(12, 26), col: str = "close") -> DataFrame:
    """Weight-normalised exponential means, defined from the first row."""
    x = F.col(col)
    one = F.when(x.isNotNull(), F.lit(1.0))
    specs = {}
    for n in spans:
        specs[f"_num_{n}"] = (x, ema_weight(n))
        specs[f"_den_{n}"] = (one, ema_weight(n))
    out = with_decayed_sums(df, keys, specs)
    for n in spans:
        out = out.withColumn(f"ema_{n}", F.col(f"_num_{n}") / F.col(f"_den_{n}"))
    return out.drop(*specs.keys())


def seeded_input(x: Column, span: int, first_rn: int = 1) -> Column:
    """Per-row input z of a seeded EMA written as one decayed sum.

    With seed row s = first_rn + span - 1, the rows first_rn..s enter as
    x_i w^(i - s) / span, so their decayed sum at s is their plain mean; later
    rows enter as a x_i. Needs no window of its own.
    """
    a = 2.0 / (span + 1.0)
    w = 1.0 - a
    s = first_rn + span - 1
    seed_part = x * F.pow(F.lit(w), _rn().cast("double") - F.lit(float(s))) / F.lit(float(span))
    return F.when((_rn() >= first_rn) & (_rn() <= s), seed_part).when(_rn() > s, F.lit(a) * x).otherwise(F.lit(0.0))


def seeded_ema_spec(name: str, x: Column, span: int, first_rn: int = 1) -> dict:
    return {name: (seeded_input(x, span, first_rn), ema_weight(span))}


def mask_seeded(df: DataFrame, name: str, span: int, first_rn: int = 1) -> DataFrame:
    """NULL before the seed row of a seeded EMA."""
    s = first_rn + span - 1
    return df.withColumn(name, F.when(_rn() >= s, F.col(name)))


def add_ema_seeded(df: DataFrame, keys: list[str], span: int = 10, col: str = "close", name: str | None = None) -> DataFrame:
    name = name or f"ema_{span}"
    out = with_decayed_sums(df, keys, seeded_ema_spec(name, F.col(col), span))
    return mask_seeded(out, name, span)


def wilder_specs(keys: list[str], period: int = 14, col: str = "close") -> tuple[Column, dict]:
    d = F.col(col) - F.lag(col).over(series_window(keys))
    w = (period - 1.0) / period
    return d, {"_gain": (F.greatest(F.col("_wd"), F.lit(0.0)), w), "_move": (F.abs(F.col("_wd")), w)}


def finish_wilder(df: DataFrame, keys: list[str], period: int = 14, name: str | None = None) -> DataFrame:
    """Gains as a share of moves. Without a move both decay alike, so the share of the last move stays."""
    name = name or f"rsi_{period}"
    moved = F.when((F.col("_wd") != 0) & (F.col("_move") != 0), F.lit(100.0) * F.col("_gain") / F.col("_move"))
    so_far = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.when(_rn() >= period + 1, F.last(moved, ignorenulls=True).over(so_far))).drop("_gain", "_move", "_wd")


def add_rsi_wilder(df: DataFrame, keys: list[str], period: int = 14, col: str = "close", name: str | None = None) -> DataFrame:
    """Relative strength index with Wilder's decay (period - 1) / period."""
    d, specs = wilder_specs(keys, period, col)
    out = with_decayed_sums(df.withColumn("_wd", d), keys, specs)
    return finish_wilder(out, keys, period, name)


def add_macd_full(
    df: DataFrame, keys: list[str], fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close", extra_specs: dict | None = None
) -> DataFrame:
    """MACD line, signal and histogram from seeded EMAs.

    ``extra_specs`` lets other decayed sums share the first chunked pass.
    """
    x = F.col(col)
    specs = {}
    specs.update(seeded_ema_spec("_fast", x, fast))
    specs.update(seeded_ema_spec("_slow", x, slow))
    specs.update(extra_specs or {})
    out = with_decayed_sums(df, keys, specs)
    line_from = max(fast, slow)
    out = out.withColumn("macd", F.when(_rn() >= line_from, F.col("_fast") - F.col("_slow"))).drop("_fast", "_slow")
    out = with_decayed_sums(out, keys, seeded_ema_spec("macd_signal", F.col("macd"), signal, first_rn=line_from))
    out = mask_seeded(out, "macd_signal", signal, first_rn=line_from)
    return out.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))


def add_stochastic(df: DataFrame, keys: list[str], k: int = 14, smooth_k: int = 3, d: int = 3) -> DataFrame:
    """Stochastic oscillator %K and %D."""
    w = frame(keys, k)
    ll = F.min("low").over(w)
    hh = F.max("high").over(w)
    raw = F.when(_rn() >= k, F.when(hh == ll, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("close") - ll) / (hh - ll)))
    out = df.withColumn("_raw", raw)
    out = out.withColumn("stoch_k", F.when(_rn() >= k + smooth_k - 1, F.avg("_raw").over(frame(keys, smooth_k))))
    out = out.withColumn("stoch_d", F.when(_rn() >= k + smooth_k + d - 2, F.avg("stoch_k").over(frame(keys, d))))
    return out.drop("_raw")


def add_macd_line(df: DataFrame, keys: list[str]) -> DataFrame:
    out = add_ema_adjusted(df, keys, (12, 26))
    return out.withColumn("macd_line", F.col("ema_12") - F.col("ema_26"))


def trend_features(series: DataFrame, keys: list[str]) -> DataFrame:
    """The trend set: SMA 10/50/100, adjusted EMA 26/12, MACD line, mean RSI 14, then NULL to 0.

    Row-frame windows run first on one sort; the exponential means run last in
    one chunked pass.
    """
    out = add_sma(series, keys, (10, 50, 100))
    out = add_rsi_mean(out, keys, 14)
    out = add_ema_adjusted(out, keys, (26, 12))
    out = out.withColumn("macd_line", F.col("ema_12") - F.col("ema_26"))
    return out.na.fill(0.0, subset=BAR_COLUMNS + TREND_INDICATORS)


def oscillator_features(series: DataFrame, keys: list[str]) -> DataFrame:
    """The oscillator set: Wilder RSI 14, MACD 12/26/9, stochastic 14/3/3, SMA 10, seeded EMA 10, then NULL to 0."""
    out = add_sma(series, keys, (10,))
    out = add_stochastic(out, keys)
    d, wilder = wilder_specs(keys)
    out = out.withColumn("_wd", d)
    extra = dict(wilder)
    extra.update(seeded_ema_spec("ema_10", F.col("close"), 10))
    out = add_macd_full(out, keys, extra_specs=extra)
    out = mask_seeded(out, "ema_10", 10)
    out = finish_wilder(out, keys)
    return out.na.fill(0.0, subset=BAR_COLUMNS + OSCILLATOR_INDICATORS)


def add_crossovers(df: DataFrame, keys: list[str], fast: str, slow: str, scale: Column, fades: bool = False) -> DataFrame:
    """Keep rows where fast - slow changes sign against the previous row, with a direction.

    A difference below 1e-12 of ``scale`` is the noise of summation. It counts as
    0, or, for means that only fade towards each other (``fades``) and so never
    quite meet, as having the last clear sign.
    """
    s = F.col(fast) - F.col(slow)
    clear = F.when(F.abs(s) > scale * 1e-12, s)
    order = series_window(keys)
    before = F.last(clear, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)) if fades else F.lag(clear).over(order)
    prev = F.when(F.lag(s).over(order).isNotNull(), F.coalesce(before, F.lit(0.0)))
    direction = F.when((prev <= 0) & (clear > 0), F.lit("up")).when((prev >= 0) & (clear < 0), F.lit("down"))
    return df.withColumn("direction", direction).filter(F.col("direction").isNotNull())
