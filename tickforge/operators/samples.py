"""Look-back windows of scaled features, as rows of nested arrays.

A window is collected over a bounded row frame of its own series (and split),
so it is built inside the partition that already holds the series: no shuffle,
and memory per row is ``L`` feature vectors. Materialised windows are ``L``
times the input, so model jobs read flat rows and cut windows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.sources.schemas import PRICE_COLUMNS


def _previous_rows(keys: list[str], lookback: int) -> Window:
    return Window.partitionBy(*keys).orderBy("bar_date").rowsBetween(-lookback, -1)


def supervised_windows(scaled: DataFrame, keys: list[str], features: list[str], lookback: int) -> DataFrame:
    """Per split: x = the previous ``lookback`` feature rows of the same split, y = this row's prices.

    A row with fewer than ``lookback`` earlier rows in its split gives no sample.
    """
    w = _previous_rows([*keys, "split"], lookback)
    x = F.collect_list(F.array(*[F.col(c) for c in features])).over(w)
    return (
        scaled.withColumn("x", x)
        .filter(F.size("x") == lookback)
        .withColumn("y", F.array(*[F.col(c) for c in PRICE_COLUMNS]))
    )


def inference_windows(scaled: DataFrame, keys: list[str], features: list[str], lookback: int) -> DataFrame:
    """x = the ``lookback`` feature rows before each row of the whole series (no split)."""
    w = _previous_rows(keys, lookback)
    x = F.collect_list(F.array(*[F.col(c) for c in features])).over(w)
    return scaled.withColumn("x", x).filter(F.size("x") == lookback)
