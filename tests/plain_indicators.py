"""The indicators as plain recurrences over one series, to check the window-function versions against."""

from __future__ import annotations

import numpy as np


def _sma(x: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        c = np.concatenate([[0.0], np.cumsum(x)])
        out[n - 1 :] = (c[n:] - c[:-n]) / n
    return out


def _ema_adjusted(x: np.ndarray, span: int) -> np.ndarray:
    w = 1.0 - 2.0 / (span + 1.0)
    out = np.empty(len(x))
    num = den = 0.0
    for i, v in enumerate(x):
        num = num * w + v
        den = den * w + 1.0
        out[i] = num / den
    return out


def _ema_seeded(x: np.ndarray, span: int) -> np.ndarray:
    """NaN until ``span`` values exist (NaN prefix skipped), seeded with their mean."""
    out = np.full(len(x), np.nan)
    valid = np.flatnonzero(~np.isnan(x))
    if len(valid) < span:
        return out
    first = valid[0]
    seed = first + span - 1
    a = 2.0 / (span + 1.0)
    e = float(np.mean(x[first : seed + 1]))
    out[seed] = e
    for i in range(seed + 1, len(x)):
        e = a * x[i] + (1.0 - a) * e
        out[i] = e
    return out


def _rsi_mean(close: np.ndarray, period: int = 14) -> np.ndarray:
    d = np.concatenate([[0.0], np.diff(close)])
    out = np.zeros(len(close))
    for t in range(period - 1, len(close)):
        w = d[t - period + 1 : t + 1]
        up, down = w[w > 0], -w[w < 0]
        if len(up) and len(down):
            u, dn = up.mean(), down.mean()
            out[t] = 100.0 * u / (u + dn)
    return out


def _rsi_wilder(close: np.ndarray, period: int = 14) -> np.ndarray:
    w = (period - 1.0) / period
    out = np.full(len(close), np.nan)
    gain = move = 0.0
    for t in range(1, len(close)):
        d = close[t] - close[t - 1]
        gain = gain * w + max(d, 0.0)
        move = move * w + abs(d)
        if t >= period and move != 0:
            out[t] = 100.0 * gain / move
    return out


def _stochastic(high, low, close, k=14, smooth_k=3, d=3):
    n = len(close)
    raw = np.full(n, np.nan)
    for t in range(k - 1, n):
        hh, ll = high[t - k + 1 : t + 1].max(), low[t - k + 1 : t + 1].min()
        raw[t] = 0.0 if hh == ll else 100.0 * (close[t] - ll) / (hh - ll)
    sk = np.full(n, np.nan)
    for t in range(k + smooth_k - 2, n):
        sk[t] = raw[t - smooth_k + 1 : t + 1].mean()
    sd = np.full(n, np.nan)
    for t in range(k + smooth_k + d - 3, n):
        sd[t] = sk[t - d + 1 : t + 1].mean()
    return sk, sd


def trend_matrix(open_, high, low, close) -> np.ndarray:
    """Columns open, high, low, close, sma_10, sma_50, sma_100, ema_26, ema_12, macd_line, rsi_mean_14; NaN as 0."""
    e26, e12 = _ema_adjusted(close, 26), _ema_adjusted(close, 12)
    cols = [open_, high, low, close, _sma(close, 10), _sma(close, 50), _sma(close, 100), e26, e12, e12 - e26, _rsi_mean(close)]
    return np.nan_to_num(np.column_stack(cols), nan=0.0)


def oscillator_matrix(open_, high, low, close) -> np.ndarray:
    """Columns open, high, low, close, rsi_14, macd, macd_hist, macd_signal, stoch_k, stoch_d, sma_10, ema_10; NaN as 0."""
    macd = _ema_seeded(close, 12) - _ema_seeded(close, 26)
    signal = _ema_seeded(macd, 9)
    sk, sd = _stochastic(high, low, close)
    cols = [open_, high, low, close, _rsi_wilder(close), macd, macd - signal, signal, sk, sd, _sma(close, 10), _ema_seeded(close, 10)]
    return np.nan_to_num(np.column_stack(cols), nan=0.0)


FEATURE_MATRIX = {"lstm": trend_matrix, "gru": oscillator_matrix}
