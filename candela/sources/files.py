"""Candle files and job outputs: CSV and Parquet round trips, reports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

CANDLE_FILE_SCHEMA = StructType(
    [
        StructField("ts", TimestampType(), True),
        StructField("open", DoubleType(), True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("close", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("symbol", StringType(), True),
        StructField("timeframe", StringType(), True),
    ]
)

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, refusing to replace one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, False).close()


def write_candle_csv(candles: DataFrame, folder: str, files: int = 4) -> None:
    """Candles as CSV with a header, time first, spread over ``files`` files."""
    out = candles.select([f.name for f in CANDLE_FILE_SCHEMA.fields])
    out.repartition(files).write.option("header", True).option("timestampFormat", TS_FORMAT).csv(folder)


def read_candle_files(spark: SparkSession, folder: str, schema: StructType = CANDLE_FILE_SCHEMA) -> DataFrame:
    """Every candle file of ``folder`` (header row, time first) under an explicit schema.

    A missing folder is an error; rows that do not fit the schema fail the read.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no candle files at {folder}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TS_FORMAT)
        .csv(folder)
        .select("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume")
    )


def write_report(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """A small report table as one JSON file."""
    rows.coalesce(1).write.json(path)


def write_json_doc(spark: SparkSession, doc: dict, path: str) -> None:
    """A driver-side document (settings, names, metadata) as one JSON file."""
    spark.createDataFrame([(json.dumps(doc, sort_keys=True, default=str),)], "value string").coalesce(1).write.text(path)


def read_json_doc(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def enriched_name(symbol_col, horizon: int, first, last):
    """Dataset name: symbol with '/' as '_', the horizon and the first and last dates."""
    return F.concat_ws(
        "_",
        F.regexp_replace(symbol_col, "/", "_"),
        F.lit(f"h{horizon}"),
        F.date_format(first, "yyyyMMdd"),
        F.date_format(last, "yyyyMMdd"),
    )


def write_enriched(table: DataFrame, folder: str, horizon: int, keys=("symbol", "timeframe")) -> None:
    """Write a labelled table as Parquet partitioned by its dataset name and symbol."""
    spans = table.groupBy(*keys).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    named = table.join(spans, list(keys)).withColumn(
        "dataset", enriched_name(F.col("symbol"), horizon, F.col("_first"), F.col("_last"))
    )
    named.drop("_first", "_last").write.partitionBy("dataset", "symbol").parquet(folder)


def read_enriched(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back a table written by :func:`write_enriched`, in its original column order."""
    full = StructType(list(schema.fields) + [StructField("dataset", StringType(), True)])
    df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    return df.select(*schema.fieldNames())


def published_table(spark: SparkSession, root: str, build) -> DataFrame:
    """A table written once under ``root`` and read back on every later call.

    ``build`` returns the DataFrame to write.  Each build writes its own
    attempt folder and then a ``published`` mark; only marked attempts are
    read, so a build that stopped half way is ignored.  Reading the written
    copy also cuts the lineage of long preparation plans.
    """
    import uuid

    marks = list_files(spark, f"{root}/published")
    if not marks:
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        build().write.parquet(f"{root}/{attempt}")
        touch(spark, f"{root}/published/{attempt}")
        marks = [attempt]
    return spark.read.parquet(f"{root}/{marks[0]}")


def csv_round_trip(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as CSV with a header and read them back under the same schema."""
    rows.write.option("header", True).option("timestampFormat", TS_FORMAT).csv(folder)
    return (
        spark.read.schema(rows.schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TS_FORMAT)
        .csv(folder)
    )
