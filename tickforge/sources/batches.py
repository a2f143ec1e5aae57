"""Tables written one micro-batch at a time.

Each batch has a folder of its own, which a repeated try of the batch replaces.
Whenever ``GROUP`` batches are complete, the last of them also writes the
group's rows into one folder, from which later reads take them. A long stream
is therefore read from few files, and every row is rewritten once.

Readers filter on the partition columns by literal values, so that folders
outside a batch's range are never opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP = 32
PLACE = [T.StructField("width", T.IntegerType()), T.StructField("batch", T.LongType())]


def month_of(day: Column) -> Column:
    """First day of the month, for use as a partition column; 1970-01-01 where the day is missing."""
    return F.coalesce(F.trunc(day, "MM"), F.lit("1970-01-01").cast("date"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Store the rows of one batch in place of those of an earlier try."""

    def save(rows: DataFrame, width: int, first: int) -> None:
        rows.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            *partition_cols
        ).parquet(f"{root}/width={width}/batch={first}")

    save(df, 1, batch_id)
    if (batch_id + 1) % GROUP == 0:
        first = batch_id + 1 - GROUP
        stored = df.sparkSession.read.schema(T.StructType([*df.schema.fields, *PLACE])).parquet(root)
        save(stored.filter((F.col("width") == 1) & F.col("batch").between(first, batch_id)).select(df.columns), GROUP, first)


def next_batch(spark: SparkSession, root: str) -> int:
    """The number after that of the last stored batch; 0 without any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/width=1/batch=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return 1 + max((int(f.getPath().getName().split("=")[1]) for f in found or []), default=-1)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, end: int | None = None) -> DataFrame:
    """Rows of all batches before number ``end``, or of all; empty without any."""
    stored = next_batch(spark, root)
    if not stored:
        return spark.createDataFrame([], schema)
    end = stored if end is None else end
    merged = end // GROUP * GROUP
    wanted = ((F.col("width") == GROUP) & (F.col("batch") < merged)) | ((F.col("width") == 1) & F.col("batch").between(merged, end - 1))
    return spark.read.schema(T.StructType([*schema.fields, *PLACE])).parquet(root).filter(wanted).select(schema.fieldNames())
