"""Declared schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "trade_count", "vwap"]
PRICE_COLUMNS = ["open", "high", "low", "close", "vwap"]
QUANTITY_COLUMNS = ["volume", "trade_count"]

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_count", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("price", T.DoubleType(), False),
        T.StructField("size", T.DoubleType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("tape", T.StringType()),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("polled_at", T.TimestampType(), False),
        *BARS.fields,
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PARAM_SETS = T.StructType(
    [
        T.StructField("param_id", T.LongType(), False),
        T.StructField("k_base", T.DoubleType(), False),
        T.StructField("lam", T.DoubleType(), False),
        T.StructField("rv_window", T.IntegerType(), False),
        T.StructField("noise_window", T.IntegerType(), False),
        T.StructField("train_ratio", T.DoubleType(), False),
        T.StructField("max_size", T.DoubleType(), False),
        T.StructField("cost_bps", T.DoubleType(), False),
        T.StructField("label", T.StringType()),
    ]
)

BACKTEST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("start_date", T.DateType(), False),
        T.StructField("end_date", T.DateType(), False),
        T.StructField("param_id", T.LongType(), False),
    ]
)
