"""Linear price models: direct forecasts of the next few bars from a look-back window.

One linear function per step ahead and price, shared by all series. A fit needs
only sums of products over all samples. Every task adds up those of its own
samples in one matrix per step, Spark adds these up, and the small system of
equations is solved once, so its cost doesn't depend on the number of series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.series import series_window
from tickforge.session import ship_package
from tickforge.sources.schemas import PRICE_COLUMNS, TREND_MODEL_SCHEMA

PENALTY = 1e-5
PRICES = len(PRICE_COLUMNS)


def direct_samples(scaled: DataFrame, keys: list[str], features: list[str], lookback: int, steps: int) -> DataFrame:
    """Add ``x``, the features of the ``lookback`` rows up to this one, and ``y``, the prices of up to ``steps`` rows after it.

    Both are flat arrays in date order. Rows with fewer rows before them are left
    out. ``keys`` includes the split where samples must not cross it.
    """
    rows = lambda columns, first, last: F.flatten(F.collect_list(F.array(*columns)).over(series_window(keys).rowsBetween(first, last)))
    samples = scaled.withColumn("x", rows(features, 1 - lookback, Window.currentRow)).withColumn("y", rows(PRICE_COLUMNS, 1, steps))
    return samples.where(F.size("x") == lookback * len(features))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def targets(column: pa.ListArray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Which samples have a row ``step`` rows ahead, and its prices."""
    ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    has = np.diff(ends) >= PRICES * step
    places = ends[:-1][has, None] + np.arange(PRICES * (step - 1), PRICES * step)
    return has, column.flatten().to_numpy(zero_copy_only=False)[places]


def sums_of_products(samples: DataFrame, width: int, steps: int) -> dict[int, np.ndarray]:
    """For each step with samples, the sums of all products of two entries of (1, x, prices) over its samples."""
    size = 1 + width + PRICES
    ship_package(samples.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((steps, size, size))
        for batch in batches:
            x = matrix(batch.column("x"), width)
            for step in range(1, steps + 1):
                has, y = targets(batch.column("y"), step)
                rows = np.hstack([np.ones((len(y), 1)), x[has], y])
                sums[step - 1] += rows.T @ rows
        seen = [step for step in range(1, steps + 1) if sums[step - 1, 0, 0]]
        yield pa.RecordBatch.from_pydict({"step": pa.array(seen, pa.int32()), "sums": pa.array([sums[s - 1].ravel() for s in seen], pa.list_(pa.float64()))})

    parts = samples.select("x", "y").mapInArrow(add_up, "step int, sums array<double>")
    total = parts.select("step", F.posexplode("sums").alias("place", "value")).groupBy("step", "place").agg(F.sum("value").alias("value")).toPandas()
    return {int(step): part.sort_values("place")["value"].to_numpy().reshape(size, size) for step, part in total.groupby("step")}


def solve(sums: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intercepts, coefficients and mean squared errors of the functions that minimise error plus penalty."""
    n = sums[0, 0]
    means = sums[0, 1:] / n
    spread = sums[1:, 1:] / n - np.outer(means, means)
    xx, xy, yy = spread[:-PRICES, :-PRICES], spread[:-PRICES, -PRICES:], np.diag(spread)[-PRICES:]
    coefficients = np.linalg.solve(xx + penalty * np.eye(len(xx)), xy)
    errors = yy - 2 * (coefficients * xy).sum(axis=0) + (coefficients * (xx @ coefficients)).sum(axis=0)
    return means[-PRICES:] - means[:-PRICES] @ coefficients, coefficients, np.maximum(errors, 0.0)


def fit(samples: DataFrame, features: list[str], lookback: int, steps: int, penalty: float = PENALTY) -> DataFrame:
    """One function per step and price over all samples, each weighing the same; no rows for steps without samples.

    The mean squared error plus ``penalty`` times the sum of squared coefficients
    is least; the intercept is free.
    """
    rows = []
    for step, sums in sorted(sums_of_products(samples, lookback * len(features), steps).items()):
        for target, intercept, coefficients, error in zip(PRICE_COLUMNS, *(a.T.tolist() for a in solve(sums, penalty))):
            rows.append((step, target, round(sums[0, 0]), intercept, coefficients, error, lookback, features))
    return samples.sparkSession.createDataFrame(rows, TREND_MODEL_SCHEMA)


def functions_of(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients of a model table, columns in the order of steps and prices. Their number is fixed, whatever the data."""
    rows = {(r["step"], r["target"]): r for r in model.collect()}
    steps = max((step for step, _ in rows), default=0)
    ordered = [rows[step, target] for step in range(1, steps + 1) for target in PRICE_COLUMNS]
    return np.array([r["intercept"] for r in ordered]), np.array([r["coefficients"] for r in ordered]).T


def sample_errors(samples: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Samples and squared error per series, split and step, as the mean over the prices."""
    intercepts, coefficients = functions_of(model)
    ship_package(samples.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted = matrix(batch.column("x"), len(coefficients)) @ coefficients + intercepts
            for step in range(1, len(intercepts) // PRICES + 1):
                has, y = targets(batch.column("y"), step)
                error = ((predicted[has, PRICES * (step - 1) : PRICES * step] - y) ** 2).mean(axis=1)
                of = batch.select(keys).filter(pa.array(has))
                yield pa.RecordBatch.from_arrays([*of.columns, pa.array(np.full(len(y), step, np.int32)), pa.array(error)], [*keys, "step", "error"])

    fields = [samples.schema[k] for k in keys] + [T.StructField("step", T.IntegerType()), T.StructField("error", T.DoubleType())]
    scored = samples.select(*keys, "x", "y").mapInArrow(score, T.StructType(fields))
    return scored.groupBy(*keys, "step").agg(F.count("*").alias("samples"), F.avg("error").alias("mse_scaled")).withColumn("rmse_scaled", F.sqrt("mse_scaled"))


def direct_forecasts(samples: DataFrame, model: DataFrame) -> DataFrame:
    """One row per sample and step: ``step`` and the forecast prices as ``scaled_<price>``, all from the same ``x``."""
    intercepts, coefficients = functions_of(model)
    ship_package(samples.sparkSession)

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted = matrix(batch.column("x"), len(coefficients)) @ coefficients + intercepts
            lists = pa.FixedSizeListArray.from_arrays(pa.array(predicted.ravel()), len(intercepts)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "forecast"])

    kept = samples.drop("y")
    if not len(intercepts):
        return kept.drop("x").where(F.lit(False)).select("*", F.lit(0).alias("step"), *[F.lit(0.0).alias(f"scaled_{c}") for c in PRICE_COLUMNS])
    found = kept.mapInArrow(forecast, T.StructType([*kept.schema.fields, T.StructField("forecast", T.ArrayType(T.DoubleType()))]))
    stepped = found.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(intercepts) // PRICES))))
    prices = [F.col("forecast")[(F.col("step") - 1) * PRICES + i].alias(f"scaled_{c}") for i, c in enumerate(PRICE_COLUMNS)]
    return stepped.select("*", *prices).drop("x", "forecast")


def next_row_score(model: DataFrame, target: str, keys: list[str]) -> Column:
    """The one-step function of ``target`` applied to the rows before each row; NULL where there are too few.

    Each row adds its features, weighted for its place in the window, so windows
    are never written out.
    """
    found = model.where((F.col("step") == 1) & (F.col("target") == target)).first()
    if found is None:
        return F.lit(None).cast("double")
    score, width = F.lit(found["intercept"]), len(found["features"])
    for place in range(found["lookback"]):
        weights = found["coefficients"][place * width : (place + 1) * width]
        part = F.expr(" + ".join(f"{w!r}D * `{f}`" for w, f in zip(weights, found["features"])))
        score = score + F.lag(part, found["lookback"] - place).over(series_window(keys))
    return score
