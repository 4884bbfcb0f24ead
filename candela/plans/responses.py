"""Response formatting: per-instance predictions into JSON and CSV responses.

Input rows are scored instances ``request_id, instance, model_id,
prediction, probabilities``; the model table supplies class labels and
metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.sources.files import csv_round_trip

CSV_COLUMNS = [
    "request_id",
    "instance",
    "prediction",
    "probability_class_0",
    "probability_class_1",
    "probability_class_2",
]


def json_response_rows(scores: DataFrame, models: DataFrame) -> DataFrame:
    """One response per request, instances in order, with the model's labels and metadata.

    Grouping is by request id only; the six-row model table joins the grouped
    rows, so the instance rows are shuffled once.
    """
    grouped = scores.groupBy("request_id").agg(
        F.first("model_id").alias("model_id"),
        F.sort_array(F.collect_list(F.struct("instance", "prediction", "probabilities"))).alias("r"),
    )
    meta = models.select(
        "model_id",
        "class_labels",
        F.coalesce("model_type", F.lit("Unknown")).alias("model_type"),
        F.coalesce("version", F.lit("1.0")).alias("version"),
        F.size("feature_names").cast("int").alias("n_features"),
    )
    rows = grouped.join(broadcast_if_small(meta), "model_id", "left").select(
        "request_id",
        F.transform("r", lambda x: x["prediction"]).cast("array<int>").alias("predictions"),
        F.transform("r", lambda x: x["probabilities"]).alias("probabilities"),
        F.col("class_labels").cast("array<int>").alias("class_labels"),
        "model_type",
        "version",
        "n_features",
    )
    body = F.to_json(
        F.struct(
            F.col("predictions").alias("predictions"),
            F.col("probabilities").alias("probabilities"),
            F.struct("model_type", "version", "n_features").alias("model_metadata"),
            F.col("class_labels").alias("class_labels"),
        )
    )
    return rows.withColumn("body", body)


def csv_response_rows(scores: DataFrame, classes: int = 3) -> DataFrame:
    """Prediction and per-class probabilities by position, a missing class padded with 0.0."""
    probs = [
        F.coalesce(F.get("probabilities", k), F.lit(0.0)).alias(f"probability_class_{k}") for k in range(classes)
    ]
    return scores.select("request_id", F.col("instance").cast("int"), F.col("prediction").cast("int"), *probs)


def write_csv_responses(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """CSV response rows written with a header and read back under their schema."""
    return csv_round_trip(spark, rows.select(*CSV_COLUMNS), folder)
