"""Explicit schemas for the exchange and serving tables, and their reader.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from candela.session import configure


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "instruments": _schema(
        ("symbol", StringType()),
        ("base_asset", StringType()),
        ("quote_asset", StringType()),
        ("venue", StringType()),
        ("tick_size", DoubleType()),
        ("lot_size", DoubleType()),
        ("status", StringType()),
        ("listed_at", TimestampType()),
        ("delisted_at", TimestampType()),
    ),
    "trades": _schema(
        ("trade_id", LongType()),
        ("symbol", StringType()),
        ("venue", StringType()),
        ("ts", TimestampType()),
        ("price", DoubleType()),
        ("qty", DoubleType()),
        ("side", StringType()),
        ("ingested_at", TimestampType()),
    ),
    "candle_pages": _schema(
        ("row_id", LongType()),
        ("fetch_id", LongType()),
        ("symbol", StringType()),
        ("timeframe", StringType()),
        ("page_no", IntegerType()),
        ("fetched_at", TimestampType()),
        ("raw", ArrayType(DoubleType())),
    ),
    "models": _schema(
        ("model_id", LongType()),
        ("name", StringType()),
        ("profile", StringType()),
        ("model_type", StringType()),
        ("version", StringType()),
        ("feature_names", ArrayType(StringType())),
        ("class_labels", ArrayType(IntegerType())),
        ("params", StringType()),
        ("n_train_rows", LongType()),
        ("trained_at", TimestampType()),
    ),
    "scoring_requests": _schema(
        ("request_id", LongType()),
        ("model_id", LongType()),
        ("received_at", TimestampType()),
        ("logged_at", TimestampType()),
        ("content_type", StringType()),
        ("body", StringType()),
    ),
    "endpoint_events": _schema(
        ("event_id", LongType()),
        ("ts", TimestampType()),
        ("arrived_at", TimestampType()),
        ("event_type", StringType()),
        ("status", StringType()),
        ("request_id", LongType()),
        ("latency_ms", DoubleType()),
        ("job_name", StringType()),
    ),
    "prediction_feedback": _schema(
        ("feedback_id", LongType()),
        ("request_id", LongType()),
        ("instance", IntegerType()),
        ("model_id", LongType()),
        ("predicted", IntegerType()),
        ("probabilities", ArrayType(DoubleType())),
        ("actual", IntegerType()),
        ("observed_at", TimestampType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` under its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
