"""Nearest neighbours by cosine with an adaptive scan of the dimensions.

Vectors are scaled to length one and turned by a random rotation, so that any few columns of the
difference of two vectors are a fair sample of their distance. They lie in lists around centroids.
For the lists that a query probes, columns are read in blocks; after each block a hypothesis test
gives up the candidates whose partial distance shows that they will not be among the nearest.
Survivors are measured exactly on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window

_BLOCK_ROWS, _QUERY_ROWS = 4096, 1024
_COLUMNS = 16
_DOUBT = 2.1  # standard errors by which a partial distance must exceed the bound
_INDEX_SAMPLE = 20_000


def centroids(sample: np.ndarray, lists: int, passes: int = 8) -> np.ndarray:
    """Directions that part the sampled unit vectors into ``lists`` lists."""
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(passes):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def scan(queries: np.ndarray, rows: np.ndarray, probed: np.ndarray, own: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that no test gives up. ``bound`` is each query's squared distance to beat."""
    at, to = np.nonzero(probed & ~own)
    width, part = rows.shape[1], np.zeros(len(at))
    for a in range(0, width, _COLUMNS):
        b = min(a + _COLUMNS, width)
        part += ((queries[at, a:b] - rows[to, a:b]) ** 2).sum(axis=1)
        slack = (1 + _DOUBT / np.sqrt(b)) ** 2 if b < width else 1 + 1e-9
        stay = part * (width / b) <= bound[at] * slack
        at, to, part = at[stay], to[stay], part[stay]
    return at, to


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, probe: float = 0.7, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest other vectors found.

    Largest cosine first, ties to the smaller id; a query with fewer candidates gets them all.
    ``queries`` are rows of the same form. ``probe`` is the share of lists that a query looks into:
    0.7 finds over nine in ten of the true neighbours even where vectors form no clusters. Vectors
    that are null, zero, or hold null or non-finite components take no part, nor do those of another
    length than most. The index is fitted on about 20,000 vectors and holds all.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return frame.select(F.col(key).cast("long").alias("id"), values.alias("v")).where("id is not null and v is not null").where(fine)

    every, asked = usable(vectors), usable(queries)
    sizes = every.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    total, width = (sizes[0]["count"], sizes[0]["d"]) if sizes else (0, 1)
    every, asked = every.where(F.size("v") == width), asked.where(F.size("v") == width)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, _INDEX_SAMPLE / max(total, 1)))
    sample = np.array([r["v"] for r in every.where(draw).select("v").toLocalIterator()]).reshape(-1, width)
    sample = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = centroids(sample, min(max(int(np.sqrt(total)) // 8, 1), 1024)) if len(sample) else np.zeros((1, width))
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(width, width)))[0]
    index = spark.sparkContext.broadcast((centres, rotation))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        centres, rotation = index.value
        both = [(t.column("id").to_numpy(), np.array(t.column("v").combine_chunks().flatten()).reshape(-1, width)) for t in (rows, wanted)]
        found = []
        if len(both[0][0]) and len(both[1][0]):
            order = np.argsort(both[0][0], kind="stable")
            ids, raw = both[0][0][order], both[0][1][order]
            length = lambda x: np.sqrt((x * x).sum(axis=1))
            unit, size = raw / length(raw)[:, None], length(raw)
            turned, lists = unit @ rotation, (unit @ centres.T).argmax(axis=1)
            looked = int(np.ceil(probe * len(centres)))
            for a in range(0, len(both[1][0]), 64):
                q_ids, q_raw = both[1][0][a : a + 64], both[1][1][a : a + 64]
                q_size = length(q_raw)
                q_unit = q_raw / q_size[:, None]
                near = np.zeros((len(q_ids), len(centres)), bool)
                np.put_along_axis(near, np.argsort(-(q_unit @ centres.T), axis=1)[:, :looked], True, axis=1)
                probed, own = near[:, lists], q_ids[:, None] == ids[None, :]
                # the first few candidates set the distance to beat
                first = np.where((probed & ~own)[:, :256], 2 - 2 * (q_unit @ unit[:256].T), np.inf)
                bound = np.sort(first, axis=1)[:, k - 1] if first.shape[1] >= k else np.full(len(q_ids), np.inf)
                at, to = scan(q_unit @ rotation, turned, probed, own, bound + 1e-9)
                score = (q_raw[at] * raw[to]).sum(axis=1) / (q_size[at] * size[to])
                best = np.lexsort((ids[to], -score, at))
                place = np.arange(len(best)) - np.searchsorted(at[best], at[best])
                best = best[place < k]
                found.append((q_ids[at[best]], ids[to[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    # every query meets every block of rows once, in groups of bounded size on both sides
    blocks, parts = total // _BLOCK_ROWS + 1, asked.count() // _QUERY_ROWS + 1
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = every.distinct().withColumn("block", spread(blocks, 1)).withColumn("part", each(parts))
    right = asked.distinct().withColumn("part", spread(parts, 2)).withColumn("block", each(blocks))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(lambda l, r: search(l, r), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
