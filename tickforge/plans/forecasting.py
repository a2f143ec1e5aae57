"""Sample preparation, requests, calendars and the window-mean forecasting jobs.

All jobs here start from the trend feature rows of each MYX symbol's latest
2,000 clean bars. The window-mean predictor stands in for a fitted network so
the scoring, backtest, error and forecast tables can be checked exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators import calendar as CAL
from tickforge.operators import requests as RQ
from tickforge.operators import window_mean as WM
from tickforge.operators.samples import inference_windows as cut_inference_windows
from tickforge.operators.samples import supervised_windows as cut_supervised_windows
from tickforge.operators.scaling import minmax_scale as scale_columns
from tickforge.operators.scaling import scaler_state as state_of
from tickforge.operators.series import series_tail, with_split
from tickforge.plans.common import SERIES_EXCHANGE, capped_series, clean_bar_table
from tickforge.plans.features import TREND_OUT, store_features, trend_feature_rows, trend_store_path
from tickforge.session import store_root
from tickforge.sources.schemas import ANSWERS_SCHEMA, HOLIDAYS_SCHEMA, PRICE_COLUMNS, TREND_FEATURES
from tickforge.sources.stores import path_exists, write_table
from tickforge.sources.tables import read_holidays, read_requests

KEY = ["symbol"]
LOOKBACK = 10
HORIZON = 5
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_feature_rows(clean_bar_table(spark, data_dir))


def scaled_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows labelled train/test and scaled per symbol, keeping the close range."""
    rows = with_split(trend_rows(spark, data_dir)).withColumn("raw_close", F.col("close"))
    return scale_columns(rows, KEY, TREND_FEATURES, keep_state=True)


# ---- splits, scaling and windows --------------------------------------------------------


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80 percent of each series in time order 'train', the rest 'test'."""
    return with_split(trend_rows(spark, data_dir)).select("symbol", "bar_date", "rn", "split")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trend feature scaled to [0, 1] with its symbol's own range; volume dropped."""
    return scale_columns(trend_rows(spark, data_dir), KEY, TREND_FEATURES).select("symbol", "bar_date", *TREND_FEATURES)


def scaler_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol feature ranges and the pooled price range."""
    return state_of(trend_rows(spark, data_dir), KEY, TREND_FEATURES)


def supervised_windows(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    """Look-back windows with next-bar price targets, cut within each split."""
    out = cut_supervised_windows(scaled_split_rows(spark, data_dir), KEY, TREND_FEATURES, lookback)
    return out.select("symbol", "bar_date", "split", "x", "y")


def inference_windows(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    """Unlabelled look-back windows over each whole series."""
    scaled = scale_columns(trend_rows(spark, data_dir), KEY, TREND_FEATURES)
    return cut_inference_windows(scaled, KEY, TREND_FEATURES, lookback).select("symbol", "bar_date", "x")


# ---- window-mean scoring ----------------------------------------------------------------


def scored_rows(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    return WM.window_mean_scores(scaled_split_rows(spark, data_dir), KEY, lookback)


def window_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and test window scored with its mean scaled prices."""
    scored = scored_rows(spark, data_dir).filter(F.col("pred_close").isNotNull())
    pred = F.array(*[F.col(f"pred_{c}") for c in PRICE_COLUMNS]).alias("pred")
    return scored.select("symbol", "bar_date", "split", "y", pred)


def prediction_error_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the window-mean predictions per symbol and split, in scaled units."""
    return WM.prediction_errors(scored_rows(spark, data_dir), KEY)


def backtest_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual close against train and test predictions on every series date."""
    out = WM.backtest_columns(scored_rows(spark, data_dir), WM.unscaled_close())
    return out.select("symbol", "bar_date", "original_close", "train_predicted_close", "test_predicted_close")


def backtest_window_mean_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility backtest: the 'predicted close' is the predicted open unscaled with the pooled price range."""
    scored = scored_rows(spark, data_dir)
    pooled = scored.withColumn("_lo", F.least(*[F.col(f"_min_{c}") for c in PRICE_COLUMNS])).withColumn(
        "_hi", F.greatest(*[F.col(f"_max_{c}") for c in PRICE_COLUMNS])
    )
    out = WM.backtest_columns(pooled, WM.pooled_open("_lo", "_hi"))
    return out.select("symbol", "bar_date", "original_close", "train_predicted_close", "test_predicted_close")


# ---- window-mean forecasts --------------------------------------------------------------


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each MYX symbol's latest 2,000 clean bars, numbered."""
    return capped_series(clean_bar_table(spark, data_dir))


def forecast_rows(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Recursive window-mean forecasts of every MYX symbol with at least ``lookback`` bars, dated."""
    tails = WM.last_rows(price_series(spark, data_dir), KEY, lookback)
    steps = WM.forecast_steps(tails, KEY, F.lit(horizon))
    dates = CAL.next_trading_days(
        tails.select("symbol", F.lit(SERIES_EXCHANGE).alias("exchange"), "last_date"), read_holidays(spark, data_dir), horizon
    )
    return steps.join(dates.select("symbol", "step", "bar_date"), ["symbol", "step"], "inner")


def forecast_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next five MYX trading days of each symbol, forecast recursively with the window mean."""
    return forecast_rows(spark, data_dir).select("symbol", "step", "bar_date", *PRICE_COLUMNS)


def forecast_splice_window_mean(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    """Last L + 2 actual closes joined with the forecast closes, as one chart table."""
    forecasts = forecast_rows(spark, data_dir, lookback)
    rows = price_series(spark, data_dir).filter(F.col("n") >= lookback)
    actual = series_tail(rows, lookback + 2).select(
        "symbol",
        "bar_date",
        F.col("close").alias("original_close"),
        F.when(F.col("rn") == F.col("n"), F.col("close")).alias("predicted_close"),
    )
    predicted = forecasts.select("symbol", "bar_date", F.lit(None).cast("double").alias("original_close"), F.col("close").alias("predicted_close"))
    return actual.unionByName(predicted)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series bar, then its forecast bars flagged, matched by column name."""
    history = price_series(spark, data_dir).select("symbol", "bar_date", *PRICE_COLUMNS, F.lit(False).alias("is_forecast"))
    forecasts = forecast_rows(spark, data_dir).select("symbol", "bar_date", *PRICE_COLUMNS, F.lit(True).alias("is_forecast"))
    return history.unionByName(forecasts, allowMissingColumns=True)


def forecast_window_mean_compat(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Compatibility forecast: stale window, swapped outputs, pooled unscaling and weekday-only dates.

    Only the price columns enter the window-mean prediction, so rebuilding the
    indicators at each step does not change it; the per-step rescaling does.
    """
    rows = trend_rows(spark, data_dir)
    steps = WM.compat_window_mean_forecast(rows, lookback, horizon)
    last = rows.groupBy("symbol").agg(F.max("bar_date").alias("last_date")).select("symbol", F.lit("MYX").alias("exchange"), "last_date")
    no_holidays = spark.createDataFrame([], HOLIDAYS_SCHEMA)
    dates = CAL.next_trading_days(last, no_holidays, horizon)
    out = steps.join(dates.select("symbol", "step", "bar_date"), ["symbol", "step"], "inner")
    return out.select("symbol", "step", "bar_date", *PRICE_COLUMNS)


# ---- requests ---------------------------------------------------------------------------


def intake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.request_intake(read_requests(spark, data_dir), clean_bar_table(spark, data_dir))


def write_intake(spark: SparkSession, data_dir: str, intake: DataFrame) -> None:
    """Accepted requests and rejected ones with reasons, as two tables."""
    root = store_root(spark, data_dir)
    write_table(intake.filter(F.col("status") == "accepted"), f"{root}/requests/accepted")
    write_table(intake.filter(F.col("status") == "rejected"), f"{root}/requests/rejected")


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed request normalised, parsed and accepted or rejected with a reason."""
    intake = intake_table(spark, data_dir)
    write_intake(spark, data_dir, intake)
    return intake


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols with no MYX bars, with how often they were asked for."""
    return RQ.unknown_symbols(read_requests(spark, data_dir), clean_bar_table(spark, data_dir))


def requests_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted request per symbol and kind, with the pair's accepted count."""
    return RQ.latest_requests(intake_table(spark, data_dir))


def answer_requests_window_mean(accepted: DataFrame, rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Window-mean forecasts for accepted requests at their own look-back and horizon.

    Work is done once per distinct (symbol, look-back) at the largest horizon
    asked for; requests then pick their steps. A symbol asked for by many
    requests therefore costs one forecast per look-back, and adaptive skew-join
    handling splits a symbol's many requests over tasks in the final join.
    """
    pairs = accepted.groupBy("symbol", "lookback").agg(F.max("horizon").alias("horizon"))
    tails = WM.series_tails(rows, pairs, KEY).join(pairs, ["symbol", "lookback"])
    steps = WM.forecast_steps(tails, ["symbol", "lookback"], F.col("horizon"))
    last = tails.groupBy("symbol").agg(F.max("last_date").alias("last_date"), F.max("horizon").alias("horizon"))
    dates = CAL.next_trading_days(last.select("symbol", F.lit("MYX").alias("exchange"), "last_date", "horizon"), holidays, F.col("horizon"))
    dated = steps.join(dates.select("symbol", "step", "bar_date"), ["symbol", "step"], "inner")
    req = accepted.select("request_id", "symbol", "kind", "lookback", "horizon")
    return req.join(dated, ["symbol", "lookback"], "inner").filter(F.col("step") <= F.col("horizon")).select(
        "request_id", "symbol", "kind", "step", "bar_date", *PRICE_COLUMNS
    )


def answer_parts(accepted: DataFrame, series: DataFrame, holidays: DataFrame, parts: int) -> dict[int, str]:
    """For each part of the symbols that has requests, a digest of all that its answers depend on."""
    part = F.pmod(F.hash("symbol"), F.lit(parts)).alias("part")

    def digest(df: DataFrame, *keys) -> DataFrame:
        rows = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        return df.groupBy(*keys).agg(F.concat_ws("/", F.count(F.lit(1)), rows).alias("digest"))

    closed = digest(holidays.select("exchange", "holiday").distinct()).first()["digest"]
    asked = digest(accepted.select("request_id", "symbol", "kind", "lookback", "horizon"), part)
    known = digest(series.select("symbol", "bar_date", *PRICE_COLUMNS), part).withColumnRenamed("digest", "bars")
    return {r["part"]: f"{r['digest']} {r['bars']} {closed}" for r in asked.join(known, "part").collect()}


def forecast_requests_window_mean(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Answer every accepted request with the window-mean forecast at its own look-back and horizon.

    Answers are stored in ``parts`` parts by symbol, one after the other. A rerun
    keeps the parts that are complete and whose requests, bars and holidays have
    not changed, so after a stop it answers only what is left.
    """
    root = store_root(spark, data_dir)
    intake = intake_table(spark, data_dir).checkpoint()
    write_intake(spark, data_dir, intake)
    rows = trend_rows(spark, data_dir).checkpoint()
    store_features(rows, trend_store_path(spark, data_dir), TREND_OUT)
    accepted, holidays = RQ.accepted(intake), read_holidays(spark, data_dir)
    schema = T.StructType([*ANSWERS_SCHEMA.fields, T.StructField("basis", T.StringType())])
    paths = []
    for part, basis in sorted(answer_parts(accepted, rows, holidays, parts).items()):
        path = f"{root}/answers/window_mean_{parts}/part={part}"
        stored = spark.read.schema(schema).parquet(path).first() if path_exists(spark, f"{path}/_SUCCESS") else None
        if stored is None or stored["basis"] != basis:
            mine = accepted.filter(F.pmod(F.hash("symbol"), F.lit(parts)) == part)
            write_table(answer_requests_window_mean(mine, rows, holidays).withColumn("basis", F.lit(basis)), path)
        paths.append(path)
    if not paths:
        return spark.createDataFrame([], ANSWERS_SCHEMA)
    return spark.read.schema(schema).parquet(*paths).select(ANSWERS_SCHEMA.fieldNames())


# ---- calendars --------------------------------------------------------------------------


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date of 2016 to 2027 per exchange: open or not, and the running count of open days."""
    holidays = read_holidays(spark, data_dir)
    return CAL.trading_calendar(CAL.fixed_range(holidays, CALENDAR_START, CALENDAR_END), holidays)


def next_trading_days(spark: SparkSession, data_dir: str, steps: int = HORIZON) -> DataFrame:
    """The next five trading days after each symbol's last clean bar, on its exchange's calendar."""
    last = clean_bar_table(spark, data_dir).groupBy("exchange", "symbol").agg(F.max("bar_date").alias("last_date"))
    return CAL.next_trading_days(last, read_holidays(spark, data_dir), steps).select("exchange", "symbol", "last_date", "step", "bar_date")
