"""Per-symbol min-max scaling: state, forward and inverse.

Scaling statistics are window aggregates over each series' partition when the
scaled rows are needed (no join, and the data is already partitioned by the
key), and a grouped aggregate when only the state is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.sources.schemas import PRICE_COLUMNS


def scale_value(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), or 0 on a flat column."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def unscale_value(y: Column, lo: Column, hi: Column) -> Column:
    """y * (hi - lo) + lo, unclipped; a flat column unscales to its value."""
    return y * (hi - lo) + lo


def with_minmax(df: DataFrame, keys: list[str], columns: list[str], prefix_min: str = "_min_", prefix_max: str = "_max_") -> DataFrame:
    """Add each column's minimum and maximum over its whole series."""
    w = Window.partitionBy(*keys)
    exprs = []
    for c in columns:
        exprs += [F.min(c).over(w).alias(prefix_min + c), F.max(c).over(w).alias(prefix_max + c)]
    return df.select("*", *exprs)


def minmax_scale(df: DataFrame, keys: list[str], columns: list[str], keep_state: bool = False) -> DataFrame:
    """Replace each column by its per-series min-max scaled value in [0, 1]."""
    out = with_minmax(df, keys, columns)
    out = out.select(
        *[c for c in df.columns if c not in columns],
        *[scale_value(F.col(c), F.col("_min_" + c), F.col("_max_" + c)).alias(c) for c in columns],
        *([F.col("_min_" + c) for c in columns] + [F.col("_max_" + c) for c in columns] if keep_state else []),
    )
    return out


def scaler_state(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per series: feature names, their mins and maxs, and the pooled price range."""
    agg = df.groupBy(*keys).agg(
        *[F.min(c).alias("_min_" + c) for c in columns],
        *[F.max(c).alias("_max_" + c) for c in columns],
        F.min(F.least(*PRICE_COLUMNS)).alias("price_min"),
        F.max(F.greatest(*PRICE_COLUMNS)).alias("price_max"),
    )
    return agg.select(
        *keys,
        F.array(*[F.lit(c) for c in columns]).alias("features"),
        F.array(*[F.col("_min_" + c) for c in columns]).alias("mins"),
        F.array(*[F.col("_max_" + c) for c in columns]).alias("maxs"),
        "price_min",
        "price_max",
    )
