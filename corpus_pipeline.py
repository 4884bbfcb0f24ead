"""From raw documents to padded training batches, in five stages.

Each stage takes the documents that the one before kept. Between stages the documents are written
as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm import language, near_duplicates, packing, passages, quality
from candela.session import job_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus names."""
    return language.keep_identified(docs, language.fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    Of rows that share an id the one with the smallest text stays. Rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs, job_dir(spark, "near-duplicates", tables_dir))
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    rows = first.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return rows.select("row.*").unionByName(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that another one already has."""
    return passages.remove_repeats(docs, job_dir(spark, "passages", tables_dir)).withColumn("n_chars", F.length("text").cast("long"))


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The bucket, batch and slot of every piece of every document."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = job_dir(spark, "pipeline", tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
