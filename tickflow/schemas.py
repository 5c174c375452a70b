"""Column layouts of the stored tables and the landed-response table.

Types follow the tick store rules: prices are decimal(18,8), times are
instants (TimestampType), text limits are checked by ``operators.conform``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 8)
PRICE_SQL = "decimal(18,8)"
THRESHOLD = DecimalType(5, 4)

# Fallback allowed move for a pair with no threshold of its own.
DEFAULT_THRESHOLD = "0.15"

# Names the two quote services carry in the `source` column.
PRIMARY_SOURCE = "binance"
SECONDARY_SOURCE = "coingecko"

TICKS = StructType([
    StructField("id", LongType()),
    StructField("symbol", StringType()),
    StructField("price", PRICE),
    StructField("timestamp", TimestampType()),
    StructField("created_at", TimestampType()),
    StructField("source", StringType()),
])

SYMBOL_DIM = StructType([
    StructField("symbol", StringType()),
    StructField("base_asset", StringType()),
    StructField("quote_asset", StringType()),
    StructField("provider_id", StringType()),
    StructField("threshold", THRESHOLD),
    StructField("tracked", BooleanType()),
])

LANDED_POLLS = StructType([
    StructField("poll_id", LongType()),
    StructField("source", StringType()),
    StructField("endpoint", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("timed_out", BooleanType()),
    StructField("error", StringType()),
    StructField("body", StringType()),
])

QUALITY_REJECTS = StructType([
    StructField("id", LongType()),
    StructField("symbol", StringType()),
    StructField("price", PRICE),
    StructField("timestamp", TimestampType()),
    StructField("reject_reason", StringType()),
    StructField("expected_range_min", PRICE),
    StructField("expected_range_max", PRICE),
    StructField("created_at", TimestampType()),
])

RUN_LOG = StructType([
    StructField("id", LongType()),
    StructField("run_start", TimestampType()),
    StructField("run_end", TimestampType()),
    StructField("records_processed", IntegerType()),
    StructField("records_inserted", IntegerType()),
    StructField("status", StringType()),
    StructField("error_message", StringType()),
    StructField("api_latency_ms", IntegerType()),
])

DAILY_BARS = StructType([
    StructField("id", LongType()),
    StructField("symbol", StringType()),
    StructField("date", DateType()),
    StructField("open_price", PRICE),
    StructField("high_price", PRICE),
    StructField("low_price", PRICE),
    StructField("close_price", PRICE),
    StructField("avg_price", PRICE),
    StructField("record_count", IntegerType()),
    StructField("sources", ArrayType(StringType())),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
])

TABLES = {
    "price_ticks": TICKS,
    "secondary_ticks": TICKS,
    "symbol_dim": SYMBOL_DIM,
    "landed_polls": LANDED_POLLS,
    "quality_rejects": QUALITY_REJECTS,
    "run_log": RUN_LOG,
    "daily_bars": DAILY_BARS,
}

BAR_MEASURES = [
    "open_price", "high_price", "low_price", "close_price", "avg_price", "record_count", "sources",
]
