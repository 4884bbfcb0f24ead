"""Text quality by positive-unlabelled learning.

Good texts are known only by example; the web at large is unlabelled and holds both kinds. With the
share of good texts (the class prior) estimated, the risk of a classifier can be written with
positives and unlabelled rows alone; its negative part is kept from falling below zero, which would
mean that the model had begun to memorise the positives. A linear model over measurements of the
text (byte frequencies, repetition, length, letter case) is fitted by minimising that risk.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices
from candela.llm.sampling import per_class_sample

_CODEC = "lz4_raw"
_KINDS = np.full(256, 5)  # letter case, digit, space, ASCII mark, other byte
_KINDS[ord("a") : ord("z") + 1] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4


def measure(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of measurements per text, from all its bytes."""
    n = len(at) - 1
    size = np.diff(at)
    counts = np.zeros((n, 256))
    for i in range(n):
        counts[i] = np.bincount(data[at[i] : at[i + 1]], minlength=256)
    total = np.maximum(size, 1)[:, None]
    kinds = np.stack([counts[:, _KINDS == k].sum(axis=1) for k in range(6)], axis=1) / total
    codec = pa.Codec(_CODEC)
    packed = np.array([len(codec.compress(data[at[i] : at[i + 1]].tobytes(), asbytes=True)) if size[i] else 0 for i in range(n)])
    words = np.maximum(counts[:, 32] + counts[:, 10] + 1, 1)
    shape = np.stack([np.log1p(size), packed / total[:, 0], np.log1p(packed), size / words, counts[:, 10] / words, (size == 0) * 1.0], axis=1)
    return np.concatenate([np.sqrt(counts / total), kinds, shape], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """``sigmoid(measurements @ weights + bias)``; ``prior`` is the share of good texts it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -40, 40)))


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise ``prior * E_p[l(f)] + max(0, E_u[l(-f)] - prior * E_p[l(-f)])`` with the logistic loss."""
    width = positive.shape[1] if len(positive) else unlabelled.shape[1]
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), 0.0, prior)
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0)
    spread = np.where(spread > 1e-4, spread, np.inf)  # a measurement that never varies gets no weight
    one = lambda x: np.hstack([np.clip((x - mean) / spread, -8, 8), np.ones((len(x), 1))])
    p, u = one(positive), one(unlabelled)
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for t in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        g_negative = u.T @ sigmoid(fu) / len(u) - prior * (p.T @ sigmoid(fp)) / len(p)
        # below zero the negative risk is pushed back up before anything else is learned
        g = -g_negative if negative < 0 else g_negative - prior * (p.T @ sigmoid(-fp)) / len(p)
        g = g + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    scaled = w[:-1] / spread
    return QualityModel(scaled, float(w[-1] - mean @ scaled), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 6_000) -> QualityModel:
    """Fit on about ``sample`` trusted positives and about as many unlabelled documents.

    ``labels`` holds ``key`` and a 0/1 label; null labels are left out. Label 1 names the positives,
    and the share of 1 among the labelled rows estimates the class prior. ``sample`` bounds what is
    measured for fitting and sent to the driver.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("good")).where("good in (0, 1)")
    prior = known.agg(F.avg("good")).first()[0]
    positives = per_class_sample(known.where("good = 1"), "id", "good", sample).select("id", F.lit(True).alias("positive")).distinct()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.lit(0).alias("web"))
    web = per_class_sample(rows, "id", "web", sample).select("text", F.lit(False).alias("positive"))
    # about `sample` ids, so their broadcast does not grow with the tables
    trusted = rows.join(F.broadcast(positives), "id").select("text", "positive")

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                rows = measure(data, at).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["positive", "row"])

    found: dict[bool, list[bytes]] = {True: [], False: []}
    for r in trusted.unionByName(web).mapInArrow(measured, "positive boolean, row binary").toLocalIterator():
        found[r["positive"]].append(bytes(r["row"]))
    width = measure(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    matrix = {k: np.frombuffer(b"".join(sorted(v)), np.float32).reshape(-1, width).astype(float) for k, v in found.items()}
    return fit_risk(matrix[True], matrix[False], 0.5 if prior is None else float(prior))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, predicted`` for every row, from its whole text.

    ``score`` rises with the likelihood of a good text; ``predicted`` is 1 from 0.5 on. A null text
    counts as empty and is scored like any other. Without training rows every score is 0.5. Other
    columns are ignored, repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                s = shared.value.score(measure(data, at))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(s), pa.array((s >= 0.5).astype(np.int32))], names=["id", "score", "predicted"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", key)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows, unchanged, whose text scores at least 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, text):
                yield part.filter(pa.array(shared.value.score(measure(data, at)) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
