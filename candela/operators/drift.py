"""How far the distribution of each model input has moved from the model's first week.

The measure is the largest distance between the two weeks' shares of values up to x, over all x (the
Kolmogorov-Smirnov distance), from exact counts.  Counts run up along the ordered values of an input.
One input may hold as many values as there are scored instances, so its values are dealt to many
tasks by range, each counts its own, and the totals of the ranges below are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import requests as R


def running_sums(rows: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str], folder: str) -> DataFrame:
    """Replace each column of ``sums`` by its sum over the key's rows up to this one in ``order``.

    ``order`` has to be unique within a key.  The ordered rows are stored in ``folder``, a new one.
    """
    dealt = rows.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id())
    dealt.write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    below = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(*keys, "_part").agg(*(F.sum(c).alias(c) for c in sums))
    totals = totals.select(*keys, "_part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"_below_{c}") for c in sums))
    upto = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = stored.join(totals, [*keys, "_part"])
    return joined.withColumns({c: F.sum(c).over(upto) + F.col(f"_below_{c}") for c in sums}).select(*rows.columns)


def scored_values(requests: DataFrame, models: DataFrame) -> DataFrame:
    """``model_id, week_start, feature, value`` of every instance in requests that pass validation."""
    passing = R.strict_outcome(requests, models).where(F.col("outcome") == "valid")
    week = F.to_date(F.date_trunc("week", "received_at")).alias("week_start")
    named = passing.select("model_id", week, "feature_names", F.explode(R.INSTANCES).alias("fields"))
    pairs = F.transform("feature_names", lambda f: F.struct(f.alias("feature"), R.number(F.col("fields")[f]).alias("value")))
    return named.select("model_id", "week_start", F.inline(pairs))


def feature_drift(values: DataFrame, folder: str) -> DataFrame:
    """Per model, feature and week: number of values, and their distance from the model's first week."""
    keys = ["model_id", "feature", "week_start"]
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts = values.sparkSession.read.parquet(f"{folder}/counts")
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("instances"))
    first = F.min_by(F.struct("week_start", "instances"), "week_start").over(Window.partitionBy("model_id", "feature"))
    sizes = sizes.withColumn("first", first)

    # each week's values beside those of the first week
    base = counts.select("model_id", "feature", F.col("week_start").alias("began"), "value", "n")
    weeks = sizes.select(*keys, F.col("first.week_start").alias("began"))
    beside = base.join(weeks, ["model_id", "feature", "began"]).select(*keys, "value", F.lit(0).cast("long").alias("here"), F.col("n").alias("then"))
    both = counts.select(*keys, "value", F.col("n").alias("here"), F.lit(0).cast("long").alias("then")).unionByName(beside)
    both = both.groupBy(*keys, "value").agg(F.sum("here").alias("here"), F.sum("then").alias("then"))
    shares = running_sums(both, keys, "value", ["here", "then"], f"{folder}/ordered").join(sizes, keys)
    distance = F.abs(F.col("here") / F.col("instances") - F.col("then") / F.col("first.instances"))
    return shares.groupBy(*keys).agg(F.first("instances").alias("instances"), F.max(distance).alias("drift"))
