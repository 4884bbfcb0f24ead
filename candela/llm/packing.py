"""Batches of similar lengths with the least padding.

A global histogram of sequence lengths goes to the driver (one row per length, at most ``longest``
rows). Dynamic programming over it chooses the bucket boundaries that waste the fewest padding
tokens. Inside a bucket every sequence is padded to the boundary, and as many form a batch as the
token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

_SHARD_ROWS = 50_000


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Boundaries of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending; the last boundary is the longest length.
    """
    m = len(lengths)
    if m <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths.astype(float))])
    best = np.full(m + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(buckets):
        new, back = np.full(m + 1, np.inf), np.zeros(m + 1, np.int64)
        new[0] = 0
        for j in range(1, m + 1):
            waste = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            back[j] = waste.argmin()
            new[j] = waste[back[j]]
        best = new
        choices.append(back)
    found, j = [], m
    for back in reversed(choices):
        if j == 0:
            break
        found.append(int(lengths[j - 1]))
        j = int(back[j])
    return found[::-1]


def pack(docs: DataFrame, tokens=None, key: str = "doc_id", text: str = "text", longest: int = 4096, buckets: int = 12, budget: int = 65_536) -> DataFrame:
    """``key, piece, start, n_tokens, bucket, batch, slot``: where each sequence goes.

    ``tokens`` is a Column with a document's number of tokens; by default its UTF-8 bytes, as
    byte-level models read it. A document longer than ``longest`` becomes several pieces that
    together cover it: ``piece`` counts from 0 and ``start`` is its first token. ``bucket`` is the
    padded length, ``batch`` the number of the batch in its bucket and ``slot`` the place in it.
    A document without tokens (null or empty text) keeps a row with 0 tokens and no bucket. Other
    columns are ignored; a repeated row is packed again.
    """
    n = F.coalesce((F.octet_length(text) if tokens is None else tokens).cast("long"), F.lit(0))
    sized = docs.select(F.col(key).alias("id"), n.alias("n"))
    last = F.greatest(F.ceil(F.col("n") / longest) - 1, F.lit(0))
    pieces = sized.select("id", "n", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("piece"))
    start = F.col("piece").cast("long") * longest
    pieces = pieces.select("id", "piece", start.alias("start"), F.least(F.col("n") - start, F.lit(longest)).cast("int").alias("n_tokens"))

    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    lengths, counts = (np.array([r[i] for r in histogram], np.int64) for i in range(2))
    boundaries = optimal_boundaries(lengths, counts, buckets)
    bucket = F.lit(None).cast("int")
    for b in reversed(boundaries):
        bucket = F.when(F.col("n_tokens") <= b, F.lit(b)).otherwise(bucket)
    shards = int(counts.sum()) // _SHARD_ROWS + 1
    placed = pieces.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket)).withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))

    # a sequence's number in its bucket: its number in one shard, after all rows of earlier shards
    per_shard = placed.groupBy("bucket", "shard").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = per_shard.select(F.col("bucket").alias("b"), F.col("shard").alias("s"), before.alias("before"))
    within = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("n_tokens", "id", "piece")) - 1
    numbered = placed.withColumn("within", within).join(offsets, F.col("bucket").eqNullSafe(F.col("b")) & (F.col("shard") == F.col("s")))
    index, room = F.col("within") + F.col("before"), F.greatest(F.floor(F.lit(budget) / F.col("bucket")), F.lit(1))
    return numbered.select(
        F.col("id").alias(key), "piece", "start", "n_tokens", "bucket",
        F.when(F.col("bucket").isNotNull(), F.floor(index / room)).alias("batch"), F.when(F.col("bucket").isNotNull(), index % room).cast("int").alias("slot"),
    )
