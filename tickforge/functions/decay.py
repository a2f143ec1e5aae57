"""Exponentially decayed running sums with built-in window functions.

``DS(x, w)`` at row ``t`` of a series is ``sum over i <= t of w^(t-i) * x_i``.
Exponential means, Wilder smoothing and seeded EMAs are all ratios or masks of
such sums. Spark has no recursive window function, but the sum factors into a
running sum that is linear in time::

    DS(x, w)_t = w^t * SUM(x_i * w^(-i)) OVER (rows unbounded preceding .. current row)

``w^(-i)`` overflows a double on long series, so each series is cut into
chunks measured in rows. A chunk also holds enough earlier rows (the overlap)
that the weight of anything older is below ``e^-40``, far under double
precision, and positions restart at the chunk start. Rows in the overlap are
copied into the next chunk, used as history there, and dropped afterwards.
For the usual spans a chunk holds several thousand rows, so a daily series of
a decade stays in one chunk and is computed exactly. Every chunk is a window
partition of bounded size, whatever the series length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights below e^-TAIL are dropped; e^-40 is about 4e-18.
TAIL = 40.0
# Largest exponent kept inside a chunk; e^600 leaves 1e40 of headroom under the
# double limit for the summed values.
RANGE = 600.0


def chunk_geometry(decays: list[float]) -> tuple[int, int]:
    """Rows per chunk and rows of overlap for a set of decay factors in (0, 1)."""
    lams = [-math.log(w) for w in decays]
    overlap = math.ceil(TAIL / min(lams))
    rows = math.floor(RANGE / max(lams))
    chunk = rows - overlap
    if chunk <= overlap:
        raise ValueError(f"decays {decays} are too far apart for one chunked pass")
    return chunk, overlap


def _passes(specs: dict[str, tuple[Column, float]]) -> list[dict[str, tuple[Column, float]]]:
    """Group specs so each group has a valid chunk geometry."""
    try:
        chunk_geometry([w for _, w in specs.values()])
        return [specs]
    except ValueError:
        return [{name: spec} for name, spec in specs.items()]


def with_decayed_sums(
    df: DataFrame,
    keys: list[str],
    specs: dict[str, tuple[Column, float]],
    rn: str = "rn",
    order: str = "bar_date",
) -> DataFrame:
    """Add one column ``DS(x, w)`` per ``name -> (x, w)`` in ``specs``.

    ``rn`` is the 1-based contiguous position of each row within ``keys``, in
    the order of ``order``. NULL values of ``x`` add nothing but still age the
    older ones. ``w`` must lie in [0, 1); ``w = 0`` gives ``x`` itself.
    """
    direct = {name: spec for name, spec in specs.items() if spec[1] <= 0.0}
    chunked = {name: spec for name, spec in specs.items() if spec[1] > 0.0}
    if direct:
        df = df.select("*", *[x.alias(name) for name, (x, _) in direct.items()])
    for group in _passes(chunked) if chunked else []:
        df = _decayed_pass(df, keys, group, rn, order)
    return df


def _decayed_pass(
    df: DataFrame, keys: list[str], specs: dict[str, tuple[Column, float]], rn: str, order: str
) -> DataFrame:
    chunk, overlap = chunk_geometry([w for _, w in specs.values()])
    pos = F.col(rn).cast("long")
    own = F.floor((pos - 1) / chunk)
    # Rows in the last `overlap` rows of a chunk also serve as history of the next.
    in_overlap = (pos - 1 - own * chunk) >= (chunk - overlap)
    ids = F.when(in_overlap, F.array(own, own + 1)).otherwise(F.array(own))
    work = df.withColumn("_own_chunk", own).withColumn("_chunk", F.explode(ids))
    start = F.when(F.col("_chunk") == 0, F.lit(1)).otherwise(F.col("_chunk") * chunk - overlap + 1)
    local = (pos - start).cast("double")
    frame = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = [
        (F.pow(F.lit(w), local) * F.sum(x * F.pow(F.lit(w), -local)).over(frame)).alias(name)
        for name, (x, w) in specs.items()
    ]
    return (
        work.select("*", *sums)
        .filter(F.col("_chunk") == F.col("_own_chunk"))
        .drop("_chunk", "_own_chunk")
    )
