"""Partitioned Parquet stores with per-partition replacement.

``write_partitioned`` uses dynamic partition overwrite: only the partitions
present in the written DataFrame are replaced, so rewriting one symbol leaves
every other symbol's files untouched, and a rerun of the same job replaces its
own output instead of adding to it. Each partition is written by whole-file
replacement, so a restart after a failed write leaves one copy per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for the empty text in folder names, where it would be read back as NULL.
EMPTY_TEXT = "__EMPTY_TEXT__"
# Stands for NULL in CSV files, where it would be read back as the empty text.
NULL_TEXT = "__NULL__"


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], keep_others: bool = True) -> None:
    """Replace the partitions of ``path`` that ``df`` holds; keep all others, or none of them.

    Rows are rebalanced on the partition columns first: adaptive execution
    then packs small partitions into few files and splits a very large one
    (a busy day, a long series) over several tasks, so file sizes follow the
    data instead of the task count.
    """
    for name in [c for c in partition_cols if isinstance(df.schema[c].dataType, T.StringType)]:
        df = df.withColumn(name, F.when(F.col(name) == "", EMPTY_TEXT).otherwise(F.col(name)))
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned store back with its fixed schema, columns in schema order.

    Partition values are typed from the schema, so a code like ``0012`` keeps
    its leading zeros.
    """
    reader = spark.read.schema(schema).option("basePath", path)
    texts = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    restored = [F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in schema.fieldNames()]
    return reader.parquet(path).select(*restored)


def rows_of(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose keys occur in ``wanted``; NULL is a key like any other."""
    wanted = wanted.select(*[F.col(k).alias(f"wanted_{k}") for k in keys]).distinct()
    return df.join(wanted, [df[k].eqNullSafe(wanted[f"wanted_{k}"]) for k in keys], "left_semi")


def changed_keys(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys of ``fresh`` whose rows differ in ``columns`` from those stored at ``path``, or that are not stored.

    Each side is reduced to one row count and one sum of row hashes per key
    before they meet. The result is checkpointed, so the store may be written
    while it is used.
    """

    def digest(df: DataFrame, prefix: str) -> DataFrame:
        rows = df.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("digest"))
        return rows.select(*[F.col(c).alias(prefix + c) for c in rows.columns])

    new = digest(fresh, "")
    if path_exists(spark, path):
        old = digest(read_store(spark, path, schema), "old_")
        new = new.join(old, [new[c].eqNullSafe(old[f"old_{c}"]) for c in [*keys, "rows", "digest"]], "left_anti")
    return new.select(*keys).checkpoint()


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


# Every text is quoted, quotes are doubled, and nothing is trimmed, so any text comes back as it was.
CSV_FORM = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, key: str) -> None:
    """Replace a table of CSV files with a header; rows of one ``key`` lie together.

    Files are rebalanced on the key, as each is later read by one task.
    """
    df.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_FORM).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files of :func:`write_csv` back with their fixed schema; a row that doesn't fit it is an error."""
    return spark.read.schema(schema).options(**CSV_FORM).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
