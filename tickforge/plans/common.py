"""Shared steps of the named jobs: clean inputs, the capped MYX series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import classify_bars, clean_bars
from tickforge.operators.series import latest_series
from tickforge.sources.tables import read_bars

SERIES_EXCHANGE = "MYX"
SERIES_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume"]


def clean_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean vendor bars of ``data_dir``."""
    return clean_bars(read_bars(spark, data_dir))


def listed_symbols(spark: SparkSession, data_dir: str, exchange: str = SERIES_EXCHANGE) -> DataFrame:
    """Symbols with a clean bar on one exchange, from a filter over the raw rows."""
    valid = classify_bars(read_bars(spark, data_dir)).filter(F.col("reason").isNull() & (F.col("exchange") == exchange))
    return valid.select("symbol").distinct()


def capped_series(clean: DataFrame, exchange: str = SERIES_EXCHANGE, cap: int = 2000) -> DataFrame:
    """Each symbol's latest ``cap`` clean bars on one exchange, numbered (rn, n)."""
    bars = clean.filter(F.col("exchange") == exchange).select(*SERIES_COLUMNS)
    return latest_series(bars, ["symbol"], cap)
