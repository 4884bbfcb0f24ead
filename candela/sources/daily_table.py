"""A table of daily results in which a new run replaces the days that it covers.

Every run adds its rows in a folder of its own, then the list of its days.  Readers take each day
from the last run that lists it, so a run that stopped half way is never seen and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_days(rows: DataFrame, root: str, days: Sequence[dt.date] | None = None) -> None:
    """Replace ``days`` (None: the whole table) by ``rows``, which hold a date column ``day``."""
    spark, run = rows.sparkSession, time.time_ns()
    rows.write.parquet(f"{root}/rows/run={run}")
    if days is None:
        listed = spark.read.parquet(f"{root}/rows/run={run}").select("day").distinct().union(spark.sql("SELECT CAST(NULL AS DATE)"))
    else:
        listed = spark.createDataFrame([(d,) for d in days], "day date")
    listed.coalesce(1).write.parquet(f"{root}/days/run={run}")


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of all days."""
    days = spark.read.schema("day date, run long").parquet(f"{root}/days")
    whole = days.where("day is null").agg(F.coalesce(F.max("run"), F.lit(0)).alias("since"))
    current = days.where("day is not null").groupBy("day").agg(F.max("run").alias("run"))
    current = current.join(whole, F.col("run") >= F.col("since")).select("day", "run")
    return spark.read.parquet(f"{root}/rows").join(current, ["day", "run"], "left_semi").drop("run")
