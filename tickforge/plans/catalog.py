"""The named jobs of the library, with their result keys and reference SQL where one exists.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. The
reference SQL (DuckDB dialect, over views named as the input tables) states
the same result independently and is used by the test suite.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from tickforge.plans import bars_sql as BQ
from tickforge.plans import features as FE
from tickforge.plans import features_sql as FQ
from tickforge.plans import forecasting as FC
from tickforge.plans import forecasting_sql as CQ
from tickforge.plans import ingest as IN
from tickforge.plans import ingest_sql as IQ
from tickforge.streaming import jobs as ST


@dataclass(frozen=True)
class Job:
    name: str
    run: Callable
    key: tuple[str, ...]
    sql: str | None = None


E = ("exchange", "symbol", "bar_date")
S = ("symbol", "bar_date")

JOBS: list[Job] = [
    # features
    Job("trend_features_refresh", FE.trend_features_refresh, S, FQ.TREND_FEATURES_SQL),
    Job("oscillator_features_refresh", FE.oscillator_features_refresh, S, FQ.OSCILLATOR_FEATURES_SQL),
    Job("trend_features_csv", FE.trend_features_csv, S, FQ.TREND_FEATURES_SQL),
    Job("latest_trend_snapshot", FE.latest_trend_snapshot, ("symbol",), FQ.LATEST_TREND_SNAPSHOT_SQL),
    Job("latest_oscillator_snapshot", FE.latest_oscillator_snapshot, ("symbol",), FQ.LATEST_OSCILLATOR_SNAPSHOT_SQL),
    Job("lineitem_wide_bars", FE.lineitem_wide_bars, S, FQ.LINEITEM_WIDE_BARS_SQL),
    Job("lineitem_long_bars", FE.lineitem_long_bars, S, FQ.LINEITEM_LONG_BARS_SQL),
    Job("lineitem_trend_snapshot", FE.lineitem_trend_snapshot, ("symbol",), FQ.LINEITEM_TREND_SNAPSHOT_SQL),
    Job("sma", FE.sma, E, FQ.SMA_SQL),
    Job("ema_adjusted", FE.ema_adjusted, E, FQ.EMA_ADJUSTED_SQL),
    Job("macd_line", FE.macd_line, E, FQ.MACD_LINE_SQL),
    Job("momentum", FE.momentum, E, FQ.MOMENTUM_SQL),
    Job("rsi_mean", FE.rsi_mean, E, FQ.RSI_MEAN_SQL),
    Job("rsi_wilder", FE.rsi_wilder, E, FQ.RSI_WILDER_SQL),
    Job("ema_seeded", FE.ema_seeded, E, FQ.EMA_SEEDED_SQL),
    Job("macd_full", FE.macd_full, E, FQ.MACD_FULL_SQL),
    Job("stochastic", FE.stochastic, E, FQ.STOCHASTIC_SQL),
    Job("macd_crossovers", FE.macd_crossovers, E, FQ.MACD_CROSSOVERS_SQL),
    Job("sma_crossovers", FE.sma_crossovers, E, FQ.SMA_CROSSOVERS_SQL),
    Job("stochastic_crossovers", FE.stochastic_crossovers, E, FQ.STOCHASTIC_CROSSOVERS_SQL),
    # ingest and quality
    Job("bars_ingest", IN.bars_ingest, E, BQ.BARS_INGEST_SQL),
    Job("bars_restatements", IN.bars_restatements, E, BQ.BARS_RESTATEMENTS_SQL),
    Job("bars_quality_summary", IN.bars_quality_summary, ("exchange", "symbol"), BQ.BARS_QUALITY_SUMMARY_SQL),
    Job("bars_gap_report", IN.bars_gap_report, E, BQ.BARS_GAP_REPORT_SQL),
    Job("symbol_coverage", IN.symbol_coverage, ("exchange", "symbol"), BQ.SYMBOL_COVERAGE_SQL),
    Job("date_text_reformat", IN.date_text_reformat, ("date_text",), BQ.DATE_TEXT_REFORMAT_SQL),
    Job("bars_history", IN.bars_history, S, IQ.BARS_HISTORY_SQL),
    Job("trades_ingest", IN.trades_ingest, ("trade_id",), IQ.TRADES_INGEST_SQL),
    Job("trades_quarantine", IN.trades_quarantine, ("trade_id",), IQ.TRADES_QUARANTINE_SQL),
    Job("trades_late_report", IN.trades_late_report, ("exchange", "trade_date"), IQ.TRADES_LATE_REPORT_SQL),
    Job("bars_daily", IN.bars_daily, E, IQ.BARS_DAILY_SQL),
    Job("bars_vendor_reconcile", IN.bars_vendor_reconcile, E, IQ.BARS_VENDOR_RECONCILE_SQL),
    Job("bars_upsert_from_trades", IN.bars_upsert_from_trades, E, IQ.BARS_UPSERT_FROM_TRADES_SQL),
    Job("trend_features_incremental", IN.trend_features_incremental, S, IQ.TREND_FEATURES_INCREMENTAL_SQL),
    Job("trade_quantity_quantiles_approx", IN.trade_quantity_quantiles_approx, ("exchange", "symbol")),
    Job("active_symbols_per_day_approx", IN.active_symbols_per_day_approx, ("exchange", "trade_date")),
    # samples, requests, calendars and window-mean forecasts
    Job("chrono_split", FC.chrono_split, S, CQ.CHRONO_SPLIT_SQL),
    Job("minmax_scale", FC.minmax_scale, S, CQ.MINMAX_SCALE_SQL),
    Job("scaler_state", FC.scaler_state, ("symbol",), CQ.SCALER_STATE_SQL),
    Job("supervised_windows", FC.supervised_windows, S, CQ.SUPERVISED_WINDOWS_SQL),
    Job("inference_windows", FC.inference_windows, S, CQ.INFERENCE_WINDOWS_SQL),
    Job("window_mean_predictions", FC.window_mean_predictions, S, CQ.WINDOW_MEAN_PREDICTIONS_SQL),
    Job("prediction_error_window_mean", FC.prediction_error_window_mean, ("symbol", "split"), CQ.PREDICTION_ERROR_WINDOW_MEAN_SQL),
    Job("backtest_window_mean", FC.backtest_window_mean, S, CQ.BACKTEST_WINDOW_MEAN_SQL),
    Job("backtest_window_mean_compat", FC.backtest_window_mean_compat, S, CQ.BACKTEST_WINDOW_MEAN_COMPAT_SQL),
    Job("forecast_window_mean", FC.forecast_window_mean, ("symbol", "step"), CQ.FORECAST_WINDOW_MEAN_SQL),
    Job("forecast_splice_window_mean", FC.forecast_splice_window_mean, S, CQ.FORECAST_SPLICE_WINDOW_MEAN_SQL),
    Job("history_with_forecast", FC.history_with_forecast, S, CQ.HISTORY_WITH_FORECAST_SQL),
    Job("request_intake", FC.request_intake, ("request_id",), CQ.REQUEST_INTAKE_SQL),
    Job("unknown_symbols", FC.unknown_symbols, ("symbol",), CQ.UNKNOWN_SYMBOLS_SQL),
    Job("requests_latest", FC.requests_latest, ("symbol", "kind"), CQ.REQUESTS_LATEST_SQL),
    Job("forecast_requests_window_mean", FC.forecast_requests_window_mean, ("request_id", "step"), CQ.FORECAST_REQUESTS_WINDOW_MEAN_SQL),
    Job("trading_calendar", FC.trading_calendar, ("exchange", "cal_date"), CQ.TRADING_CALENDAR_SQL),
    Job("next_trading_days", FC.next_trading_days, ("exchange", "symbol", "step"), CQ.NEXT_TRADING_DAYS_SQL),
    Job("forecast_window_mean_compat", FC.forecast_window_mean_compat, ("symbol", "step")),
    # streams: once everything has arrived they equal the batch results
    Job("trades_stream_ingest", ST.trades_stream_ingest, ("trade_id",), IQ.TRADES_INGEST_SQL),
    Job("trades_stream_daily_bars", ST.trades_stream_daily_bars, E, IQ.TRADES_STREAM_DAILY_BARS_SQL),
    Job("bars_stream_trend_features", ST.bars_stream_trend_features, S, FQ.TREND_FEATURES_SQL),
    Job("requests_stream_forecasts", ST.requests_stream_forecasts, ("request_id", "step"), CQ.FORECAST_REQUESTS_WINDOW_MEAN_SQL),
]

BY_NAME = {job.name: job for job in JOBS}
