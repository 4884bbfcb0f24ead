"""The operators with production settings over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm import alignment, common_lines, fingerprints, language, manifest, near_duplicates, nearest, packing, passages, pieces, quality, repeats, token_counts
from candela.llm.sampling import fold
from candela.session import job_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the trees learn from four of five folds, the fifth is held out."""
    docs = _table(spark, tables_dir, "documents")
    trees = language.fit_languages(docs.where(fold("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels come from two of three folds, the third is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    seen = fold("doc_id", 3) != 1
    model = quality.fit_quality(docs.where(seen), labels.where(seen))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in the 50k byte-level vocabulary, with those over 1,024 marked.

    The count cache belongs to the tables' folder, so a second run over it encodes new texts only.
    """
    counted = token_counts.count_tokens(
        _table(spark, tables_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        job_dir(spark, "token-counts", tables_dir, fresh=False, follow_changes=False),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bucket, batch and slot for every piece of every document, in byte tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that remains once each repeated passage is kept only once."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = passages.remove_repeats(docs, job_dir(spark, "passages", tables_dir), into="kept")
    size = lambda c: F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    return kept.select("doc_id", F.col("kept").alias("text"), size("text").alias("n_bytes"), (size("text") - size("kept")).alias("n_removed"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced copy, and how alike they are."""
    return fingerprints.fingerprint(_table(spark, tables_dir, "documents"), job_dir(spark, "fingerprints", tables_dir))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of 75 % common five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), job_dir(spark, "near-duplicates", tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as ids of the 32k piece vocabulary, and whether they decode to the same text."""
    return pieces.encode_pieces(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the bytes of strings of 200 bytes that stand elsewhere."""
    cut = repeats.remove_repeated_strings(_table(spark, tables_dir, "documents"), job_dir(spark, "repeats", tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary fit together in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    stored = job_dir(spark, "alignment", tables_dir)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    alignment.align(_table(spark, tables_dir, "documents"), *files).withColumn("groups", digest).write.parquet(stored)
    weighed = alignment.weigh_links(spark.read.parquet(stored), *files)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def remove_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the lines that ten documents share."""
    kept = common_lines.remove_common_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), job_dir(spark, "lines", tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset's digest and a proof of every document, tried on a copy with some texts altered.

    In the copy, the texts of about a third of the documents are in lower case. Their proofs have to
    fail, unless a text had no capital letter to lose.
    """
    docs = _table(spark, tables_dir, "documents")
    text, size = F.col("text"), F.octet_length("text")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.when(size == F.length("text"), F.lower("text")).otherwise(F.translate("text", capitals, capitals.lower()))
    columns = ["doc_id", "source", "lang", "n_chars"]
    digest = lambda body: manifest.leaf_digest([*map(F.col, columns), body])
    leaves = docs.select("doc_id", "lang", digest(text).alias("leaf"), F.when(fold("doc_id", 3) == 0, digest(lower)).alias("altered"))
    proven = manifest.prove(leaves, job_dir(spark, "manifest", tables_dir), "lang", "doc_id")
    root = manifest.fold(F.coalesce("altered", "leaf"), F.col("path"))
    found = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
