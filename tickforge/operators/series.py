"""Series layout: position numbering, the latest-bars cap, splits and tails.

A series is the rows of one key (a symbol, or an exchange and symbol) in
``bar_date`` order. Every window below is partitioned by the key, so a series
is one window partition; a daily series holds at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_CAP = 2000
TRAIN_FRACTION = 0.8


def series_window(keys: list[str], order: str = "bar_date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def frame(keys: list[str], rows: int, order: str = "bar_date") -> Window:
    """The current row and the ``rows - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(-(rows - 1), Window.currentRow)


def number_series(df: DataFrame, keys: list[str], order: str = "bar_date") -> DataFrame:
    """Add ``rn`` (1-based position) and ``n`` (rows in the series)."""
    return df.withColumn("rn", F.row_number().over(series_window(keys, order))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")
    )


def latest_series(df: DataFrame, keys: list[str], cap: int = SERIES_CAP, order: str = "bar_date") -> DataFrame:
    """Keep each series' latest ``cap`` rows, renumbered from 1, with ``n`` their count.

    Numbering ascending and cutting by the count keeps one sort for this step
    and the windows that follow on the same key and order.
    """
    numbered = number_series(df, keys, order)
    drop = F.greatest(F.col("n") - F.lit(cap), F.lit(0))
    return (
        numbered.filter(F.col("rn") > drop)
        .withColumn("rn", (F.col("rn") - drop).cast("int"))
        .withColumn("n", F.least(F.col("n"), F.lit(cap)).cast("int"))
    )


def train_rows(n_col: str = "n", fraction: float = TRAIN_FRACTION):
    """T = floor(fraction * n): the training rows of a series of n rows."""
    return F.floor(F.col(n_col) * F.lit(fraction)).cast("int")


def with_split(df: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Label the first T = floor(0.8 n) rows 'train' and the rest 'test' (needs rn, n)."""
    t = train_rows("n", fraction)
    return df.withColumn("t", t).withColumn(
        "split", F.when(F.col("rn") <= F.col("t"), F.lit("train")).otherwise(F.lit("test"))
    )


def series_tail(df: DataFrame, k) -> DataFrame:
    """The last ``k`` rows of each series (needs rn, n); ``k`` may be a column."""
    k_col = k if not isinstance(k, int) else F.lit(k)
    return df.filter(F.col("rn") > F.col("n") - k_col)
