"""Fixed schemas of the input tables and of the stored result tables.

Inputs are always read with these schemas, never inferred, so a changed or
malformed file fails at the scan instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
NTZ = T.TimestampNTZType()

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("exchange", S),
        T.StructField("symbol", S),
        T.StructField("ts", NTZ),
        T.StructField("seq", T.LongType()),
        T.StructField("price", D),
        T.StructField("quantity", D),
        T.StructField("received_at", NTZ),
    ]
)

BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", S),
        T.StructField("exchange", S),
        T.StructField("datetime", S),
        T.StructField("open", D),
        T.StructField("high", D),
        T.StructField("low", D),
        T.StructField("close", D),
        T.StructField("volume", D),
        T.StructField("fetched_at", NTZ),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", NTZ),
        T.StructField("symbol", S),
        T.StructField("kind", S),
        T.StructField("lookback", S),
        T.StructField("horizon", S),
    ]
)

REQUEST_EXCHANGES_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("exchange", S)])

HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", S),
        T.StructField("holiday", T.DateType()),
        T.StructField("name", S),
    ]
)

# Only the lineitem columns the stand-in trade feed uses.
LINEITEM_SCHEMA = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", D),
        T.StructField("l_extendedprice", D),
        T.StructField("l_returnflag", S),
        T.StructField("l_shipdate", NTZ),
    ]
)

INPUT_SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "bars": BARS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "request_exchanges": REQUEST_EXCHANGES_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
}

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

# Indicator columns of the two feature sets, in stored order.
TREND_INDICATORS = ["sma_10", "sma_50", "sma_100", "ema_26", "ema_12", "macd_line", "rsi_mean_14"]
OSCILLATOR_INDICATORS = [
    "rsi_14",
    "macd",
    "macd_hist",
    "macd_signal",
    "stoch_k",
    "stoch_d",
    "sma_10",
    "ema_10",
]

# Model inputs: the four prices then the indicators (volume is stored, never a feature).
TREND_FEATURES = PRICE_COLUMNS + TREND_INDICATORS
OSCILLATOR_FEATURES = PRICE_COLUMNS + OSCILLATOR_INDICATORS


def feature_table_schema(indicators: list[str]) -> T.StructType:
    """Schema of a stored feature table: key, bar columns, then indicators."""
    fields = [T.StructField("symbol", S), T.StructField("bar_date", T.DateType())]
    fields += [T.StructField(c, D) for c in BAR_COLUMNS + indicators]
    return T.StructType(fields)


TREND_TABLE_SCHEMA = feature_table_schema(TREND_INDICATORS)
OSCILLATOR_TABLE_SCHEMA = feature_table_schema(OSCILLATOR_INDICATORS)

# One forecast step of an answered request.
ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", S),
        T.StructField("kind", S),
        T.StructField("step", T.IntegerType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, D) for c in PRICE_COLUMNS],
    ]
)

# A linear price model: one function per step ahead and price, with the order of its inputs.
TREND_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("target", S),
        T.StructField("samples", T.LongType()),
        T.StructField("intercept", D),
        T.StructField("coefficients", T.ArrayType(D)),
        T.StructField("mse_scaled", D),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("features", T.ArrayType(S)),
    ]
)

# A vendor bar's values with the span of time in which they were current.
BAR_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", S),
        T.StructField("symbol", S),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, D) for c in BAR_COLUMNS],
        T.StructField("valid_from", NTZ),
        T.StructField("valid_to", NTZ),
    ]
)
