"""Structured Streaming versions of the ingest and serving jobs.

Every stream reads its table with a fixed schema and processes micro-batches
with ``foreachBatch``. State that must outlive a batch (trades already seen,
bar versions, answered requests) lives in tables of batches
(``tickforge.sources.batches``), not in the streaming state store, so it is as
large as the data allows and survives any executor or driver loss:

- A batch replayed after a failure replaces its own partial output, and a
  restart from the checkpoint never duplicates rows.
- Earlier batches are read only in the months or symbol buckets that the new
  batch touches, named as literals in the filter.
- A batch takes all files that have arrived, up to ``BATCH_BYTES``. As each one
  looks up earlier rows, a backlog of many small files costs no more than the
  same rows in one file.

The job functions start the stream with an ``availableNow`` trigger, wait for
it to drain what has arrived, and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators import bars as B
from tickforge.operators import requests as RQ
from tickforge.operators import trades as TR
from tickforge.operators.indicators import trend_features
from tickforge.plans.common import SERIES_EXCHANGE, capped_series, clean_bar_table
from tickforge.plans.features import TREND_OUT
from tickforge.plans.forecasting import answer_requests_window_mean
from tickforge.session import store_root
from tickforge.sources.batches import month_of, read_batches, write_batch
from tickforge.sources.schemas import ANSWERS_SCHEMA, BARS_SCHEMA, INPUT_SCHEMAS, TRADES_SCHEMA, TREND_TABLE_SCHEMA
from tickforge.sources.stores import path_exists, read_store, write_partitioned
from tickforge.sources.tables import read_holidays, table_path

STORED_TRADES = T.StructType([*TRADES_SCHEMA.fields, T.StructField("trade_month", T.DateType())])
QUARANTINED_TRADES = T.StructType(
    [
        *[TRADES_SCHEMA[c] for c in ["trade_id", "exchange", "symbol", "ts", "price", "quantity"]],
        T.StructField("reason", T.StringType()),
        T.StructField("copies", T.LongType()),
    ]
)
CLOCK = T.StructType([T.StructField("received_at", T.TimestampNTZType())])
BEFORE_ALL = dt.date(1000, 1, 1)
BATCH_BYTES = 8 << 30
SYMBOL_BUCKETS = 64
BAR_VERSIONS = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]],
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
STREAM_BARS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]],
        T.StructField("trades", T.LongType()),
        T.StructField("dropped", T.LongType()),
    ]
)
ANSWERED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("month", T.DateType())])


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table as a file stream with its fixed schema; a batch takes whole files of up to ``batch_bytes``, at least one.

    A single-file table is watched through a one-file glob, since a file
    source watches folders.
    """
    path = table_path(data_dir, name)
    if not is_directory(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; resumes from ``checkpoint`` on the next run."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---- trades ----------------------------------------------------------------------------


def ingest_trade_batch(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store the batch's new valid trades and quarantine its invalid ones; return the new trades.

    Copies of a trade share its time, so only the months of the batch are
    searched for trades that have been stored before.
    """
    spark = batch.sparkSession
    write_batch(TR.trades_quarantine(batch), f"{root}/quarantine", batch_id)
    valid = TR.valid_trades(batch).withColumn("trade_month", month_of(F.to_date("ts")))
    month = month_of(F.to_date("ts"))
    first, last = batch.filter(TR.trade_reason().isNull()).agg(F.min(month), F.max(month)).first()
    seen = read_batches(spark, f"{root}/valid", STORED_TRADES, batch_id).filter(F.col("trade_month").between(F.lit(first), F.lit(last)))
    new = valid.join(seen.select("trade_id"), "trade_id", "left_anti").checkpoint()
    write_batch(new.select(STORED_TRADES.fieldNames()), f"{root}/valid", batch_id, ["trade_month"])
    return new


def quarantined_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per invalid trade that a stream has met, with its copies over all batches."""
    rest = [c for c in QUARANTINED_TRADES.fieldNames() if c not in ("trade_id", "copies")]
    found = read_batches(spark, f"{root}/quarantine", QUARANTINED_TRADES)
    merged = found.groupBy("trade_id").agg(F.max(F.struct(*rest)).alias("t"), F.sum("copies").alias("copies"))
    return merged.select("trade_id", "t.*", "copies")


def stream_trade_bars(trades: DataFrame) -> DataFrame:
    """Daily bars over trades that arrived before the end of the next day, with the late ones counted."""
    cutoff = TR.late_cutoff("bar_date")
    dated = trades.withColumn("bar_date", F.to_date("ts"))
    counted = TR.daily_bars(dated.filter(F.col("received_at") < cutoff), F.col("bar_date"))
    dropped = (
        dated.filter(F.col("received_at") >= cutoff)
        .groupBy("exchange", "symbol", "bar_date")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return counted.join(dropped, ["exchange", "symbol", "bar_date"], "left").withColumn(
        "dropped", F.coalesce(F.col("dropped"), F.lit(0)).cast("long")
    )


def trades_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid trade once as the feed arrives; replays and late copies add nothing."""
    root = f"{store_root(spark, data_dir)}/stream/trades"
    run_available(read_stream(spark, data_dir, "trades"), lambda df, bid: ingest_trade_batch(df, bid, root), f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/valid", STORED_TRADES).select(*TRADES_SCHEMA.fieldNames())


def last_closed_day(spark: SparkSession, root: str, end: int | None = None) -> dt.date:
    """The latest day whose lateness limit had passed when the batches before ``end`` had arrived."""
    clock = read_batches(spark, f"{root}/clock", CLOCK, end).agg(F.max("received_at").alias("now"))
    return clock.select(F.date_sub(F.to_date("now"), 2)).first()[0] or BEFORE_ALL


def trades_stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from the trade stream, counting trades that arrive by the end of the next day.

    The latest arrival time seen is the stream's clock. A batch writes the bars
    of the days whose lateness limit passes with it, and writes those of earlier
    days again if it brings trades of them, which only raise ``dropped``. Days
    still open when the input ends are written then.
    """
    root = f"{store_root(spark, data_dir)}/stream/trade_bars"
    day = F.to_date("ts")

    def write_bars(trades: DataFrame) -> None:
        write_partitioned(stream_trade_bars(trades), f"{root}/bars", ["bar_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ingest_trade_batch(batch, batch_id, root)
        write_batch(new.agg(F.max("received_at").alias("received_at")), f"{root}/clock", batch_id)
        before, now = last_closed_day(spark, root, batch_id), last_closed_day(spark, root, batch_id + 1)
        touched = new.select(day.alias("touched")).distinct()
        first = min(new.agg(F.min(day)).first()[0] or now, before)
        stored = read_batches(spark, f"{root}/valid", STORED_TRADES, batch_id + 1)
        closed = stored.filter(F.col("trade_month").between(month_of(F.lit(first)), F.lit(now)) & (day <= F.lit(now)))
        write_bars(closed.join(touched, day == F.col("touched"), "left").filter((day > F.lit(before)) | F.col("touched").isNotNull()))

    run_available(read_stream(spark, data_dir, "trades"), handle, f"{root}/_checkpoint")
    now = last_closed_day(spark, root)
    stored = read_batches(spark, f"{root}/valid", STORED_TRADES)
    write_bars(stored.filter((F.col("trade_month") >= month_of(F.lit(now))) & (day > F.lit(now))))
    return read_store(spark, f"{root}/bars", STREAM_BARS_SCHEMA)


# ---- vendor bars -----------------------------------------------------------------------


def bars_stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend features kept current while vendor bars stream in, restatements and late bars included.

    Each batch's valid rows are stored as bar versions; for every symbol the
    batch touches, the latest version per day is re-derived from all stored
    versions and the symbol's trend features (latest 2,000 bars) are rebuilt
    and its partition replaced.
    """
    root = f"{store_root(spark, data_dir)}/stream/bar_features"
    features_path = f"{root}/trend"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = B.classify_bars(batch).withColumn("bucket", F.pmod(F.hash("symbol"), F.lit(SYMBOL_BUCKETS)))
        write_batch(classified.filter(F.col("reason").isNotNull()).select(*BARS_SCHEMA.fieldNames(), "reason"), f"{root}/quarantine", batch_id)
        valid = classified.filter(F.col("reason").isNull()).select(*BAR_VERSIONS.fieldNames())
        write_batch(valid, f"{root}/versions", batch_id, ["bucket"])
        touched = valid.filter(F.col("exchange") == SERIES_EXCHANGE).select("symbol", "bucket").distinct().checkpoint()
        # At most SYMBOL_BUCKETS numbers reach the driver.
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        versions = read_batches(spark, f"{root}/versions", BAR_VERSIONS, batch_id + 1).filter(F.col("bucket").isin(buckets))
        latest = B.latest_versions(versions.drop("bucket").join(touched.select("symbol"), "symbol", "left_semi"))
        fresh = trend_features(capped_series(latest), ["symbol"])
        write_partitioned(fresh.select(*TREND_OUT), features_path, ["symbol"])

    run_available(read_stream(spark, data_dir, "bars"), handle, f"{root}/_checkpoint")
    if not path_exists(spark, features_path):
        return spark.createDataFrame([], TREND_TABLE_SCHEMA)
    return read_store(spark, features_path, TREND_TABLE_SCHEMA)


# ---- requests --------------------------------------------------------------------------


def requests_stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests as they arrive and answer each accepted one once with the window-mean forecast.

    Bars and holidays are static: the latest 2,000 clean bars of each symbol are
    numbered once per run and reused by every batch.
    """
    root = f"{store_root(spark, data_dir)}/stream/requests"
    clean = clean_bar_table(spark, data_dir)
    sizes = RQ.series_sizes(clean).checkpoint()
    rows = capped_series(clean).checkpoint()
    holidays = read_holidays(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        intake = RQ.request_intake_sized(batch, sizes).withColumn("month", month_of(F.to_date("submitted_at"))).checkpoint()
        write_batch(intake.filter(F.col("status") == "rejected").drop("month"), f"{root}/rejected", batch_id)
        first, last = intake.agg(F.min("month"), F.max("month")).first()
        answered = read_batches(spark, f"{root}/answered", ANSWERED, batch_id).filter(F.col("month").between(F.lit(first), F.lit(last)))
        accepted = RQ.accepted(intake).join(answered.select("request_id"), "request_id", "left_anti")
        write_batch(answer_requests_window_mean(accepted, rows, holidays), f"{root}/answers", batch_id)
        write_batch(accepted.select("request_id", "month"), f"{root}/answered", batch_id, ["month"])

    run_available(read_stream(spark, data_dir, "requests"), handle, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/answers", ANSWERS_SCHEMA)
