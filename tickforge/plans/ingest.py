"""Ingest jobs: clean bars and trades, quarantines, daily roll-ups, merges and data-quality reports.

Stored outputs live under the session's work folder (see
:func:`tickforge.session.store_root`). Every store is written by partition
replacement or whole-table replacement, so a rerun or a restart after a
failure replaces earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.dates import reformat_date_text
from tickforge.operators import bars as B
from tickforge.operators import trades as TR
from tickforge.operators.indicators import trend_features
from tickforge.operators.series import latest_series
from tickforge.plans.common import SERIES_COLUMNS, capped_series, clean_bar_table
from tickforge.plans.features import TREND_OUT
from tickforge.session import store_root
from tickforge.sources.schemas import TRADES_SCHEMA, TREND_TABLE_SCHEMA
from tickforge.sources.stores import changed_keys, read_store, rows_of, write_partitioned, write_table
from tickforge.sources.tables import read_bars, read_holidays, read_requests, read_trades

CLEAN_BARS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]],
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

MERGED_BARS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]],
        T.StructField("source", T.StringType()),
    ]
)

STORED_TRADES_SCHEMA = T.StructType(TRADES_SCHEMA.fields + [T.StructField("trade_date", T.DateType())])


def valid_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.valid_trades(read_trades(spark, data_dir))


def trade_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.daily_bars(valid_trade_table(spark, data_dir))


# ---- vendor bars ----------------------------------------------------------------------


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw vendor bars, quarantine invalid rows, store one latest bar per key."""
    root = store_root(spark, data_dir)
    raw = read_bars(spark, data_dir)
    write_table(B.bars_quarantine(raw), f"{root}/bars/quarantine")
    write_partitioned(B.clean_bars(raw), f"{root}/bars/clean", ["exchange", "symbol"], keep_others=False)
    return read_store(spark, f"{root}/bars/clean", CLEAN_BARS_SCHEMA)


def bars_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars delivered in versions with different values."""
    return B.bar_restatements(read_bars(spark, data_dir))


def bars_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol data-quality counts of the raw vendor bars."""
    return B.bar_quality_summary(read_bars(spark, data_dir))


def bars_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing trading days inside each series, and bars on closed days."""
    clean = clean_bar_table(spark, data_dir)
    return B.bar_gaps(clean, B.distinct_holidays(read_holidays(spark, data_dir)))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and count of clean bars per symbol, and the largest usable look-back."""
    return B.symbol_coverage(clean_bar_table(spark, data_dir))


def date_text_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct vendor date text with its reformatted timestamp text (or NULL)."""
    texts = read_bars(spark, data_dir).select(F.col("datetime").alias("date_text")).filter(F.col("date_text").isNotNull())
    return texts.distinct().withColumn("reformatted", reformat_date_text(F.col("date_text")))


def bars_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 2,000 MYX bars of every symbol named in the requests (typed text upper-cased)."""
    wanted = read_requests(spark, data_dir).select(F.upper("symbol").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    myx = clean_bar_table(spark, data_dir).filter(F.col("exchange") == "MYX").join(wanted, "symbol", "left_semi")
    return latest_series(myx.select(*SERIES_COLUMNS), ["symbol"]).select(*SERIES_COLUMNS)


# ---- trades ---------------------------------------------------------------------------


def trades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every valid trade once, partitioned by exchange and trade date; quarantine the rest."""
    root = store_root(spark, data_dir)
    raw = read_trades(spark, data_dir)
    write_table(TR.trades_quarantine(raw), f"{root}/trades/quarantine")
    valid = TR.valid_trades(raw).withColumn("trade_date", F.to_date("ts"))
    write_partitioned(valid, f"{root}/trades/valid", ["exchange", "trade_date"], keep_others=False)
    stored = read_store(spark, f"{root}/trades/valid", STORED_TRADES_SCHEMA)
    return stored.select(*TRADES_SCHEMA.fieldNames())


def trades_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invalid trade_id with its reason and number of copies."""
    return TR.trades_quarantine(read_trades(spark, data_dir))


def trades_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and trade date: rows, trades, copies, late trades and the largest delay."""
    return TR.trades_late_report(read_trades(spark, data_dir))


def bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up from valid distinct trades."""
    return trade_bar_table(spark, data_dir)


def bars_vendor_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars against trade bars on the days both cover."""
    return TR.reconcile_bars(clean_bar_table(spark, data_dir), trade_bar_table(spark, data_dir))


def trade_quantity_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per symbol.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    symbol with a large share of trades is summarised within each task and the
    summaries are merged; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    out = (
        valid_trade_table(spark, data_dir)
        .groupBy("exchange", "symbol")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    )
    return out.select("exchange", "symbol", "trades", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def active_symbols_per_day_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols traded per exchange and day (HyperLogLog++, 1% standard error)."""
    out = (
        valid_trade_table(spark, data_dir)
        .withColumn("trade_date", F.to_date("ts"))
        .groupBy("exchange", "trade_date")
        .agg(F.count(F.lit(1)).alias("trades"), F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est"))
    )
    return out


# ---- merging trade bars into vendor bars ----------------------------------------------


def merged_bars_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store_root(spark, data_dir)}/bars/merged"


def merged_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean vendor bars with trade bars laid over them."""
    return TR.merge_bars(clean_bar_table(spark, data_dir), trade_bar_table(spark, data_dir))


def bars_upsert_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars with trade bars laid over them, stored and updated in place.

    New, restated and withdrawn bars of either input all count: the partitions
    of symbols whose merged bars differ from the stored ones are replaced, the
    files of all others stay as they are. A rerun with the same inputs writes
    nothing.
    """
    path = merged_bars_path(spark, data_dir)
    keys = ["exchange", "symbol"]
    merged = merged_bar_table(spark, data_dir)
    changed = changed_keys(spark, merged, path, MERGED_BARS_SCHEMA, keys, MERGED_BARS_SCHEMA.fieldNames())
    write_partitioned(rows_of(merged, changed, keys), path, keys)
    return rows_of(read_store(spark, path, MERGED_BARS_SCHEMA), merged, keys)


def trend_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored trend features only for MYX symbols whose merged bars changed.

    The stored rows hold the bars that they were computed from. Where those
    differ from the latest 2,000 merged bars, the symbol's features are computed
    anew and its partition replaced; all other symbols keep their stored rows.
    """
    path = f"{store_root(spark, data_dir)}/features/trend_merged"
    series = capped_series(merged_bar_table(spark, data_dir))
    bars = series.select(*SERIES_COLUMNS).fillna(0.0)
    changed = changed_keys(spark, bars, path, TREND_TABLE_SCHEMA, ["symbol"], SERIES_COLUMNS)
    fresh = trend_features(rows_of(series, changed, ["symbol"]), ["symbol"])
    write_partitioned(fresh.select(*TREND_OUT), path, ["symbol"])
    return rows_of(read_store(spark, path, TREND_TABLE_SCHEMA), bars, ["symbol"])


__all__ = [
    "active_symbols_per_day_approx",
    "bars_daily",
    "bars_gap_report",
    "bars_history",
    "bars_ingest",
    "bars_quality_summary",
    "bars_restatements",
    "bars_upsert_from_trades",
    "bars_vendor_reconcile",
    "date_text_reformat",
    "symbol_coverage",
    "trade_quantity_quantiles_approx",
    "trades_ingest",
    "trades_late_report",
    "trades_quarantine",
    "trend_features_incremental",
]
