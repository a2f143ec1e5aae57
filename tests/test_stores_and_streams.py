"""Stores replace instead of appending; streams resume from their checkpoint without duplicates."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tickforge.plans import features, forecasting, ingest
from tickforge.session import store_root
from tickforge.sources import batches
from tickforge.sources.batches import month_of
from tickforge.sources.schemas import TREND_TABLE_SCHEMA
from tickforge.sources.stores import read_store, write_partitioned
from tickforge.streaming import jobs as streaming


def test_rewriting_one_symbol_keeps_the_others(spark):
    path = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    rows = [("A", f"2024-01-0{d}", 1.0 * d) for d in range(1, 4)] + [("B", f"2024-01-0{d}", 2.0 * d) for d in range(1, 4)]
    df = spark.createDataFrame(rows, "symbol string, day string, v double")
    write_partitioned(df, path, ["symbol"])
    b_files = sorted(os.listdir(os.path.join(path, "symbol=B")))
    write_partitioned(df.filter("symbol = 'A'").withColumn("v", F.col("v") * 10), path, ["symbol"])
    back = spark.read.parquet(path)
    assert back.count() == 6
    assert sorted(r["v"] for r in back.filter("symbol = 'A'").collect()) == [10.0, 20.0, 30.0]
    assert sorted(r["v"] for r in back.filter("symbol = 'B'").collect()) == [2.0, 4.0, 6.0]
    assert sorted(os.listdir(os.path.join(path, "symbol=B"))) == b_files


def test_reruns_give_the_same_rows(spark, small_dir):
    first = features.trend_features_refresh(spark, small_dir).toPandas()
    second = features.trend_features_refresh(spark, small_dir).toPandas()
    assert len(first) == len(second)
    key = ["symbol", "bar_date"]
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True), second.sort_values(key).reset_index(drop=True))
    merged_once = ingest.bars_upsert_from_trades(spark, small_dir).count()
    assert ingest.bars_upsert_from_trades(spark, small_dir).count() == merged_once
    incremental = ingest.trend_features_incremental(spark, small_dir).count()
    assert ingest.trend_features_incremental(spark, small_dir).count() == incremental


def test_symbol_codes_keep_leading_zeros(spark):
    path = tempfile.mkdtemp(prefix="zeros-", dir=spark.conf.get("spark.checkpoint.dir"))
    row = ("0012", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, *([0.0] * 7))
    df = spark.createDataFrame([row], "symbol string, bar_date string, open double, high double, low double, close double, volume double, "
                               "sma_10 double, sma_50 double, sma_100 double, ema_26 double, ema_12 double, macd_line double, rsi_mean_14 double")
    write_partitioned(df.withColumn("bar_date", F.to_date("bar_date")), path, ["symbol"])
    assert read_store(spark, path, TREND_TABLE_SCHEMA).first()["symbol"] == "0012"


def same_rows(found, expected) -> bool:
    return found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def arriving(small_dir: str, name: str, pieces: int = 3):
    """A new data folder whose table ``name`` is a folder that receives one more file at each step."""
    root = tempfile.mkdtemp(prefix="feed-")
    for other in {"trades", "bars", "requests", "holidays"} - {name}:
        os.symlink(os.path.join(small_dir, f"{other}.parquet"), os.path.join(root, f"{other}.parquet"))
    feed = os.path.join(root, f"{name}.parquet")
    os.makedirs(feed)
    table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
    size = -(-table.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(table.slice(i * size, size), os.path.join(feed, f"part-{i}.parquet"))
        yield root


def test_trade_stream_resumes_without_duplicates(spark, small_dir):
    # The replayed copies at the end of the feed arrive in a later file than their originals.
    for root in arriving(small_dir, "trades"):
        final = streaming.trades_stream_ingest(spark, root)
    assert same_rows(final, ingest.trades_ingest(spark, small_dir))
    assert same_rows(streaming.trades_stream_ingest(spark, root), final)
    quarantine = streaming.quarantined_trades(spark, f"{store_root(spark, root)}/stream/trades")
    assert same_rows(quarantine, ingest.trades_quarantine(spark, small_dir).select(quarantine.columns))


def test_feature_stream_resumes(spark, small_dir):
    for root in arriving(small_dir, "bars"):
        final = streaming.bars_stream_trend_features(spark, root)
    assert same_rows(final, features.trend_features_refresh(spark, small_dir).select(final.columns))


def test_request_stream_resumes_and_answers_once(spark, small_dir):
    for root in arriving(small_dir, "requests"):
        final = streaming.requests_stream_forecasts(spark, root)
    assert same_rows(final, forecasting.forecast_requests_window_mean(spark, small_dir))


def test_waiting_bar_files_make_one_batch_of_features(spark, small_dir):
    *_, root = arriving(small_dir, "bars")
    final = streaming.bars_stream_trend_features(spark, root)
    assert same_rows(final, features.trend_features_refresh(spark, small_dir).select(final.columns))
    assert batches.next_batch(spark, f"{store_root(spark, root)}/stream/bar_features/versions") == 1


def test_waiting_trade_files_make_one_batch(spark, small_dir):
    *_, root = arriving(small_dir, "trades")
    assert same_rows(streaming.trades_stream_ingest(spark, root), ingest.trades_ingest(spark, small_dir))
    assert batches.next_batch(spark, f"{store_root(spark, root)}/stream/trades/valid") == 1


def test_waiting_request_files_make_one_batch_of_answers(spark, small_dir):
    *_, root = arriving(small_dir, "requests")
    assert same_rows(streaming.requests_stream_forecasts(spark, root), forecasting.forecast_requests_window_mean(spark, small_dir))
    assert batches.next_batch(spark, f"{store_root(spark, root)}/stream/requests/answers") == 1


def test_batches_merge_and_old_months_are_not_read(spark):
    root = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))
    days = spark.range(1).select("id", F.lit("2024-01-05").cast("date").alias("month"))
    for batch in range(batches.GROUP + 1):
        month = month_of(F.add_months("month", batch))
        batches.write_batch(days.select(F.lit(batch).cast("long").alias("id"), month.alias("month")), root, batch, ["month"])
    stored = batches.read_batches(spark, root, days.schema)
    assert sorted(r["id"] for r in stored.collect()) == list(range(batches.GROUP + 1))
    assert stored.filter(F.input_file_name().contains("/width=1/")).count() == 1
    assert batches.read_batches(spark, root, days.schema, 5).count() == 5
    recent = stored.filter(F.col("month") >= F.lit("2026-08-01").cast("date"))
    assert len(recent.collect()) == 2
    scan = recent._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2


def test_rerun_answers_only_changed_or_missing_parts(spark, small_dir):
    for root in arriving(small_dir, "requests", 1):
        first = forecasting.forecast_requests_window_mean(spark, root)
    rows, files = first.toPandas(), first.inputFiles()
    assert forecasting.forecast_requests_window_mean(spark, root).inputFiles() == files
    # As after a stop: one part lacks its mark of completeness.
    part = os.path.dirname(files[0].removeprefix("file://"))
    os.remove(os.path.join(part, "_SUCCESS"))
    again = forecasting.forecast_requests_window_mean(spark, root)
    kept = {f for f in files if os.path.dirname(f) != os.path.dirname(files[0])}
    assert kept == set(again.inputFiles()) & set(files)
    assert len(again.toPandas()) == len(rows) == len(rows.drop_duplicates(["request_id", "step"]))


def test_stores_follow_changed_vendor_bars(spark, small_dir):
    """After bars are added, restated and withdrawn, every store equals one built from nothing."""
    trades = pq.read_table(os.path.join(small_dir, "trades.parquet"))
    bars = pq.read_table(os.path.join(small_dir, "bars.parquet"))
    frame = bars.to_pandas()
    series = frame[(frame["exchange"] == "MYX") & frame["symbol"].notna()]
    withdrawn, restated, kept = "W1", "R1", "K1"
    # Made-up symbols with the bars of the given ones.
    frame = pd.concat([frame, *[series.assign(symbol=s) for s in (withdrawn, restated, kept)]])
    valid = frame[(frame["close"] > 0) & frame["datetime"].str.match(r"\d{4}-\d+-\d+", na=False)]
    changed = frame[frame["symbol"] != withdrawn].copy()
    row = valid[valid["symbol"] == restated].iloc[[5]]
    later = frame["fetched_at"].max() + pd.Timedelta(days=1)
    price = {c: 77.0 for c in ["open", "high", "low", "close"]}
    # Made-up bars: a restatement, a new day, and a series whose symbol is empty.
    new = [row.assign(fetched_at=later, **price), row.assign(datetime="2026-12-30", **price), row.assign(symbol="", **price)]
    changed = pd.concat([changed, *new])

    def write(folder: str, rows: pd.DataFrame) -> str:
        pq.write_table(trades, os.path.join(folder, "trades.parquet"))
        pq.write_table(pa.Table.from_pandas(rows, schema=bars.schema, preserve_index=False), os.path.join(folder, "bars.parquet"))
        return folder

    used = write(tempfile.mkdtemp(prefix="bars-"), frame)
    fresh = write(tempfile.mkdtemp(prefix="bars-"), changed)
    jobs = [ingest.bars_ingest, ingest.bars_upsert_from_trades, ingest.trend_features_incremental, features.trend_features_refresh]
    for job in jobs:
        job(spark, used)
    store = os.path.join(ingest.merged_bars_path(spark, used), "exchange=MYX", f"symbol={kept}")
    files = sorted(os.listdir(store.removeprefix("file:")))
    write(used, changed)
    for job in jobs:
        found, expected = job(spark, used), job(spark, fresh)
        assert found.exceptAll(expected).count() == 0
        assert expected.exceptAll(found).count() == 0
        assert found.where(F.col("symbol") == "").count() == 1
    assert sorted(os.listdir(store.removeprefix("file:"))) == files
