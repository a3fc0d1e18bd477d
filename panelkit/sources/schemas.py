"""Explicit schemas of the landed tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INDEX_PRICES = StructType([
    StructField("price_date", StringType()),
    StructField("price", StringType()),
    StructField("series", StringType()),
])

QUOTES = StructType([
    StructField("symbol", StringType()),
    StructField("bar_date", DateType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()),
    StructField("volume", LongType()),
    StructField("as_of", TimestampNTZType()),
])

FUND_FLOWS = StructType([
    StructField("flow_id", LongType()),
    StructField("flow_date", DateType()),
    StructField("category", StringType()),
    StructField("flow", DoubleType()),
    StructField("published_at", TimestampNTZType()),
    StructField("remarks", StringType()),
])

SOURCE_PREFERENCES = StructType([
    StructField("series", StringType()),
    StructField("symbol", StringType()),
    StructField("priority", IntegerType()),
])

FORECASTS = StructType([
    StructField("forecast_id", LongType()),
    StructField("series", StringType()),
    StructField("forecast_date", DateType()),
    StructField("model", StringType()),
    StructField("predicted_return", DoubleType()),
    StructField("made_at", TimestampNTZType()),
])

TICKS = StructType([
    StructField("tick_id", LongType()),
    StructField("symbol", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("price", DoubleType()),
    StructField("size", LongType()),
    StructField("received_at", TimestampNTZType()),
])

BY_NAME = {
    "index_prices": INDEX_PRICES,
    "quotes": QUOTES,
    "fund_flows": FUND_FLOWS,
    "source_preferences": SOURCE_PREFERENCES,
    "forecasts": FORECASTS,
    "ticks": TICKS,
}
