"""Connected components of a graph given as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def merge_components(labels: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``id, comp`` after joining what ``edges`` (``a, b``) link; ``comp`` is the least member.

    Each pass takes the least label among neighbours and then that label's own label, so the number
    of passes grows with the logarithm of the longest chain. Every pass is written under ``work_dir``.
    """
    spark = labels.sparkSession
    # links between components are enough, and there are fewer of them
    of = lambda c: labels.select(F.col("id").alias(c), F.col("comp").alias(f"{c}_comp"))
    links = edges.select("a", "b").join(of("a"), "a").join(of("b"), "b").where("a_comp != b_comp")
    both = F.explode(F.array(F.struct(F.col("a_comp").alias("x"), F.col("b_comp").alias("y")), F.struct(F.col("b_comp").alias("x"), F.col("a_comp").alias("y"))))
    links.select(both.alias("e")).select("e.x", "e.y").distinct().write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    links.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("top")).write.parquet(f"{work_dir}/0")
    tops, step, moved = spark.read.parquet(f"{work_dir}/0"), 0, True
    while moved:
        step += 1
        near = links.join(tops.select(F.col("x").alias("y"), F.col("top").alias("other")), "y").groupBy("x").agg(F.min("other").alias("other"))
        lower = tops.join(near, "x").select("x", F.col("top").alias("old"), F.least("top", "other").alias("via"))
        beyond = tops.select(F.col("x").alias("via"), F.col("top").alias("beyond"))
        lower.join(beyond, "via", "left").select("x", "old", F.least("via", "beyond").alias("top")).write.parquet(f"{work_dir}/{step}")
        tops = spark.read.parquet(f"{work_dir}/{step}")
        moved = not tops.where("old != top").isEmpty()
        tops = tops.select("x", "top")
    return labels.join(tops.withColumnRenamed("x", "comp"), "comp", "left").select("id", F.coalesce("top", "comp").alias("comp"))
