"""Feature jobs: indicator tables, their stores, snapshots and single-indicator reports.

The stored feature tables are partitioned by symbol and written with dynamic
partition overwrite, so a refresh replaces exactly the symbols it computed.
Trend and oscillator stores live under separate roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import indicators as ind
from tickforge.operators.series import number_series
from tickforge.operators.standin import long_bars, wide_bars
from tickforge.plans.common import capped_series, clean_bar_table, listed_symbols
from tickforge.session import store_root
from tickforge.sources.schemas import (
    OSCILLATOR_INDICATORS,
    OSCILLATOR_TABLE_SCHEMA,
    TREND_INDICATORS,
    TREND_TABLE_SCHEMA,
)
from tickforge.sources.stores import read_csv, read_store, rows_of, write_csv, write_partitioned
from tickforge.sources.tables import read_lineitem

TREND_OUT = ["symbol", "bar_date", "open", "high", "low", "close", "volume", *TREND_INDICATORS]
OSCILLATOR_OUT = ["symbol", "bar_date", "open", "high", "low", "close", "volume", *OSCILLATOR_INDICATORS]
SERIES_KEYS = ["exchange", "symbol"]


# ---- feature tables over the capped MYX series ---------------------------------------


def trend_feature_rows(clean: DataFrame) -> DataFrame:
    """Trend features of each MYX symbol's latest 2,000 clean bars (keeps rn, n)."""
    return ind.trend_features(capped_series(clean), ["symbol"])


def oscillator_feature_rows(clean: DataFrame) -> DataFrame:
    """Oscillator features of each MYX symbol's latest 2,000 clean bars (keeps rn, n)."""
    return ind.oscillator_features(capped_series(clean), ["symbol"])


def trend_store_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store_root(spark, data_dir)}/features/trend"


def oscillator_store_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store_root(spark, data_dir)}/features/oscillator"


def store_features(features: DataFrame, path: str, columns: list[str]) -> None:
    """Write one partition per symbol, replacing only the symbols in ``features``."""
    write_partitioned(features.select(*columns), path, ["symbol"])


def trend_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the trend feature table for every MYX symbol; return the stored rows."""
    path = trend_store_path(spark, data_dir)
    store_features(trend_feature_rows(clean_bar_table(spark, data_dir)), path, TREND_OUT)
    return rows_of(read_store(spark, path, TREND_TABLE_SCHEMA), listed_symbols(spark, data_dir), ["symbol"])


def oscillator_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the oscillator feature table for every MYX symbol; return the stored rows."""
    path = oscillator_store_path(spark, data_dir)
    store_features(oscillator_feature_rows(clean_bar_table(spark, data_dir)), path, OSCILLATOR_OUT)
    return rows_of(read_store(spark, path, OSCILLATOR_TABLE_SCHEMA), listed_symbols(spark, data_dir), ["symbol"])


def trend_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trend and the oscillator features of every MYX symbol as CSV files; return the trend rows read back."""
    root = f"{store_root(spark, data_dir)}/features"
    clean = clean_bar_table(spark, data_dir)
    write_csv(trend_feature_rows(clean).select(*TREND_OUT), f"{root}/trend_csv", "symbol")
    write_csv(oscillator_feature_rows(clean).select(*OSCILLATOR_OUT), f"{root}/oscillator_csv", "symbol")
    return read_csv(spark, f"{root}/trend_csv", TREND_TABLE_SCHEMA)


def latest_trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each MYX symbol's most recent trend feature row."""
    rows = trend_feature_rows(clean_bar_table(spark, data_dir))
    return rows.filter(F.col("rn") == F.col("n")).select(*TREND_OUT)


def latest_oscillator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each MYX symbol's most recent oscillator feature row."""
    rows = oscillator_feature_rows(clean_bar_table(spark, data_dir))
    return rows.filter(F.col("rn") == F.col("n")).select(*OSCILLATOR_OUT)


# ---- stand-in bars from order lines ------------------------------------------------------


def lineitem_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with one stand-in symbol per supplier, weekdays only."""
    return wide_bars(read_lineitem(spark, data_dir))


def lineitem_long_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with one stand-in symbol per return flag, every day."""
    return long_bars(read_lineitem(spark, data_dir))


def lineitem_trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest trend indicators of each stand-in supplier symbol (whole series, no cap)."""
    series = number_series(wide_bars(read_lineitem(spark, data_dir)), ["symbol"])
    rows = ind.trend_features(series, ["symbol"])
    return rows.filter(F.col("rn") == F.col("n")).select(*TREND_OUT)


# ---- single indicators over every clean series (both exchanges, no cap) -----------------


def full_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (exchange, symbol) series of clean bars, numbered, uncapped."""
    clean = clean_bar_table(spark, data_dir)
    return number_series(clean.select(*SERIES_KEYS, "bar_date", "open", "high", "low", "close"), SERIES_KEYS)


def _indicator_report(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*SERIES_KEYS, "bar_date", "close", *columns)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-, 50- and 100-bar simple moving averages of close."""
    return _indicator_report(ind.add_sma(full_series(spark, data_dir), SERIES_KEYS, (10, 50, 100)), ["sma_10", "sma_50", "sma_100"])


def ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-normalised exponential means of close, spans 12 and 26."""
    return _indicator_report(ind.add_ema_adjusted(full_series(spark, data_dir), SERIES_KEYS, (12, 26)), ["ema_12", "ema_26"])


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line from the adjusted exponential means (no signal line)."""
    return _indicator_report(ind.add_macd_line(full_series(spark, data_dir), SERIES_KEYS), ["ema_12", "ema_26", "macd_line"])


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar change in close."""
    return _indicator_report(ind.add_momentum(full_series(spark, data_dir), SERIES_KEYS), ["momentum"])


def rsi_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-based 14-bar relative strength."""
    return _indicator_report(ind.add_rsi_mean(full_series(spark, data_dir), SERIES_KEYS, 14), ["rsi_mean_14"])


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI with Wilder smoothing."""
    return _indicator_report(ind.add_rsi_wilder(full_series(spark, data_dir), SERIES_KEYS, 14), ["rsi_14"])


def ema_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span-10 exponential mean seeded with the mean of the first ten bars."""
    return _indicator_report(ind.add_ema_seeded(full_series(spark, data_dir), SERIES_KEYS, 10), ["ema_10"])


def macd_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD 12/26/9: line, signal and histogram from seeded exponential means."""
    return _indicator_report(ind.add_macd_full(full_series(spark, data_dir), SERIES_KEYS), ["macd", "macd_signal", "macd_hist"])


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic oscillator 14/3/3."""
    return _indicator_report(ind.add_stochastic(full_series(spark, data_dir), SERIES_KEYS), ["stoch_k", "stoch_d"])


def _crossover_report(df: DataFrame, fast: str, slow: str, scale: Column, fades: bool = False) -> DataFrame:
    out = ind.add_crossovers(df, SERIES_KEYS, fast, slow, scale, fades)
    return out.select(*SERIES_KEYS, "bar_date", "direction", fast, slow)


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the MACD line crosses its signal line."""
    return _crossover_report(ind.add_macd_full(full_series(spark, data_dir), SERIES_KEYS), "macd", "macd_signal", F.col("close"), fades=True)


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the 50-bar mean crosses the 100-bar mean."""
    return _crossover_report(ind.add_sma(full_series(spark, data_dir), SERIES_KEYS, (50, 100)), "sma_50", "sma_100", F.col("close"))


def stochastic_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where stochastic %K crosses %D."""
    return _crossover_report(ind.add_stochastic(full_series(spark, data_dir), SERIES_KEYS), "stoch_k", "stoch_d", F.lit(100.0))
