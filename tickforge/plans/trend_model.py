"""The trained price model: fit, store, backtest, errors and forecasts.

The model is linear in the scaled trend features of the last ten bars and shared
by all MYX symbols. It forecasts each of the next five days directly, never from
an earlier forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import calendar as CAL
from tickforge.operators import linear_model as LM
from tickforge.operators.scaling import unscale_value
from tickforge.operators.series import series_tail
from tickforge.operators.window_mean import backtest_columns
from tickforge.plans.common import SERIES_EXCHANGE
from tickforge.plans.forecasting import HORIZON, KEY, LOOKBACK, scaled_split_rows
from tickforge.session import store_root
from tickforge.sources.schemas import PRICE_COLUMNS, TREND_FEATURES, TREND_MODEL_SCHEMA
from tickforge.sources.stores import write_table
from tickforge.sources.tables import read_holidays

SPLIT_KEY = [*KEY, "split"]


def model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store_root(spark, data_dir)}/models/trend_linear"


def stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model of the last fit."""
    return spark.read.schema(TREND_MODEL_SCHEMA).parquet(model_path(spark, data_dir))


def split_samples(scaled: DataFrame) -> DataFrame:
    """Look-back windows with the prices that follow them, cut within each split."""
    return LM.direct_samples(scaled, SPLIT_KEY, TREND_FEATURES, LOOKBACK, HORIZON)


def fit_and_store(spark: SparkSession, data_dir: str, scaled: DataFrame) -> DataFrame:
    """Fit on the train rows of ``scaled``, put the model in place of the stored one, and read it back."""
    samples = split_samples(scaled.where(F.col("split") == "train"))
    write_table(LM.fit(samples, TREND_FEATURES, LOOKBACK, HORIZON), model_path(spark, data_dir))
    return stored_model(spark, data_dir)


def scaled_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled rows, written once for fitting and scoring."""
    store_root(spark, data_dir)  # also names the checkpoint folder
    return scaled_split_rows(spark, data_dir).checkpoint()


def trend_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the price model; one row per step ahead and price."""
    model = fit_and_store(spark, data_dir, scaled_split_rows(spark, data_dir))
    return model.select("step", "target", "samples", "intercept", "coefficients", "mse_scaled")


def trend_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of the price model per symbol and step ahead, in scaled units."""
    scaled = scaled_once(spark, data_dir)
    errors = LM.sample_errors(split_samples(scaled), fit_and_store(spark, data_dir, scaled), SPLIT_KEY)
    return errors.select("symbol", "step", "split", "samples", "mse_scaled", "rmse_scaled")


def trend_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual close against the price model's train and test predictions, on every series date."""
    scaled = scaled_once(spark, data_dir)
    scored = scaled.withColumn("pred_close", LM.next_row_score(fit_and_store(spark, data_dir, scaled), "close", SPLIT_KEY))
    out = backtest_columns(scored, unscale_value(F.col("pred_close"), F.col("_min_close"), F.col("_max_close")))
    return out.select("symbol", "bar_date", "original_close", "train_predicted_close", "test_predicted_close")


def trend_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next five trading days of every MYX symbol with ten bars or more, from the stored price model."""
    scaled = scaled_once(spark, data_dir)
    model = fit_and_store(spark, data_dir, scaled)
    last = series_tail(LM.direct_samples(series_tail(scaled, LOOKBACK), KEY, TREND_FEATURES, LOOKBACK, HORIZON), 1)
    ranges = [f"_{side}_{c}" for c in PRICE_COLUMNS for side in ("min", "max")]
    forecasts = LM.direct_forecasts(last.select("symbol", F.col("bar_date").alias("last_date"), *ranges, "x", "y"), model)
    ends = series_tail(scaled, 1).select("symbol", F.lit(SERIES_EXCHANGE).alias("exchange"), F.col("bar_date").alias("last_date"))
    dates = CAL.next_trading_days(ends, read_holidays(spark, data_dir), HORIZON).select("symbol", "step", "bar_date")
    prices = [unscale_value(F.col(f"scaled_{c}"), F.col(f"_min_{c}"), F.col(f"_max_{c}")).alias(c) for c in PRICE_COLUMNS]
    return forecasts.join(dates, ["symbol", "step"]).select("symbol", "step", "bar_date", *prices)
