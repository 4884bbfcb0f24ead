"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: for every context of up to ``order`` bytes, how often
each byte followed it in that language's sample texts. A byte costs ``-log2`` of its probability in
the longest known context; a byte never seen there pays the escape probability and is priced by the
next shorter context, leaving out the bytes already ruled out. The trees are frozen after fitting,
so each (context, byte) has one fixed price and a text's code length is a plain sum. The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices
from candela.llm.sampling import per_class_sample

UNDETERMINED = "und"
_START = 10  # a text is read as if a new line stood before it
_CHUNK = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics: ``child[node, byte]`` extends a context by one earlier byte (0: unknown),
    ``bits[node * 256 + byte, language]`` is the price of a byte after that context."""

    languages: list[str]
    order: int
    child: np.ndarray
    bits: np.ndarray


def _gram_counts(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings of ``order`` context bytes and one next byte, as integers, with their counts."""
    pad = bytes([_START]) * order
    flat = np.frombuffer(b"".join(pad + t for t in texts), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) + order for t in texts])
    inside = np.ones(len(flat), bool)
    for k in range(order):
        inside[ends - [len(t) for t in texts] - order + k] = False
    grams = np.zeros(len(flat), np.int64)
    for k in range(order + 1):
        grams[order:] += flat[order - k : len(flat) - k] << (8 * k)
    return np.unique(grams[inside], return_counts=True)


def _prices(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of every byte after each context, from its counts there and its price one byte shorter."""
    seen, total = counts > 0, counts.sum(axis=1, keepdims=True)
    distinct = seen.sum(axis=1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    escape = distinct / np.maximum(total + distinct, 1)
    price = np.where(seen, counts / np.maximum(total + distinct, 1), escape * rest / np.maximum(rest.sum(axis=1, keepdims=True), 1e-30))
    return np.where(total > 0, price, shorter)


def fit_trees(samples: dict[str, list[bytes]], order: int = 4, max_contexts: int = 8_000) -> ContextTrees:
    """Count contexts per language and price every (context, byte) once.

    ``max_contexts`` bounds the tree: rarer contexts fall back to their shorter suffix.
    """
    languages = sorted(k for k, texts in samples.items() if any(texts))
    if not languages:
        return ContextTrees([], order, np.zeros((2, 256), np.int32), np.zeros((512, 0), np.float16))
    counted = [_gram_counts([t for t in samples[k] if t], order) for k in languages]
    bits = [np.full((1, 256, len(languages)), 8, np.float16)]  # node 0: no statistics, every byte alike
    child = np.zeros((max_contexts * 2 + 2, 256), np.int32)
    price = np.full((1, 256, len(languages)), 1 / 256)
    known, first = np.zeros(1, np.int64), 1
    for depth in range(order + 1):
        width = 8 * (depth + 1)
        merged = []
        for grams, n in counted:
            keys, at = np.unique(grams & ((1 << width) - 1), return_inverse=True)
            merged.append((keys, np.bincount(at, n, len(keys))))
        if depth:
            every = np.concatenate([k >> 8 for k, _ in merged]) if merged else np.zeros(0, np.int64)
            weight = np.concatenate([n for _, n in merged]) if merged else np.zeros(0)
            contexts, at = np.unique(every, return_inverse=True)
            total = np.bincount(at, weight, len(contexts))
            suffix = contexts & ((1 << (8 * (depth - 1))) - 1)
            row = np.searchsorted(known, suffix)
            fits = (total > 1) & (known[np.minimum(row, len(known) - 1)] == suffix)
            rank = np.argsort(np.where(fits, -total, 1), kind="stable")[: max_contexts * depth // order]
            rank = np.sort(rank[fits[rank]])
            contexts, row = contexts[rank], row[rank]
            child[first - len(known) + row, contexts >> (8 * (depth - 1))] = first + np.arange(len(contexts))
        else:
            contexts, row = np.zeros(1, np.int64), np.zeros(1, np.int64)
        shorter, price = price, np.empty((len(contexts), 256, len(languages)), np.float32)
        for k, (keys, n) in enumerate(merged):  # one language at a time, to hold little at once
            node = np.minimum(np.searchsorted(contexts, keys >> 8), max(len(contexts) - 1, 0))
            hit = contexts[node] == keys >> 8 if len(contexts) else np.zeros(len(keys), bool)
            counts = np.zeros((len(contexts), 256), np.float32)
            counts[node[hit], keys[hit] & 255] = n[hit]
            price[:, :, k] = _prices(counts, shorter[row, :, k])
        bits.append((-np.log2(np.maximum(price, np.float32(2.0**-40)))).astype(np.float16))
        known, first = contexts, first + len(contexts)
    table = np.concatenate(bits)
    return ContextTrees(languages, order, child[:first].copy(), np.ascontiguousarray(table.reshape(-1, len(languages))))


def code_lengths(trees: ContextTrees, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits that each language's tree needs for each text, as ``[text, language]``."""
    out = np.zeros((len(at) - 1, len(trees.languages)))
    child = trees.child.reshape(-1)
    for a in range(0, len(data), _CHUNK):
        b = min(a + _CHUNK, len(data))
        text = np.searchsorted(at, a, "right") - 1
        last = np.searchsorted(at, b, "left")
        starts = at[text:last]
        node = np.ones(b - a, np.int32)
        best = node
        for k in range(1, trees.order + 1):
            before = np.full(b - a, _START, np.int32)
            before[max(0, k - a) :] = data[max(0, a - k) : b - k] if b > k else _START
            for j in range(k):
                edge = starts + j
                before[edge[(edge >= a) & (edge < b)] - a] = _START
            node = child[(node << 8) + before]
            best = np.maximum(best, node)
        bits = trees.bits[(best << 8) + data[a:b]]
        cuts = np.maximum(starts, a) - a
        filled = np.flatnonzero(np.diff(np.append(cuts, b - a)) > 0)
        out[text + filled] += np.add.reduceat(bits, cuts[filled], axis=0, dtype=np.float64)
    return out


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 300, longest: int = 20_000, order: int = 4) -> ContextTrees:
    """Fit the trees on about ``sample`` texts per language, of each its first ``longest`` bytes.

    Every language is learned, also one that occurs in long texts only. Rows without text or language are left out. The sample is bounded by these parameters, so the
    driver never holds more than that many texts.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    chosen = per_class_sample(rows, "id", "lang", sample)
    samples: dict[str, list[bytes]] = {}
    for r in chosen.select("lang", F.substring(F.col("text").cast("binary"), 1, longest).alias("raw")).toLocalIterator():
        samples.setdefault(r["lang"], []).append(bytes(r["raw"]))
    return fit_trees({k: sorted(v) for k, v in samples.items()}, order)


def _judge(trees: ContextTrees, texts: pa.Array, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and bits per byte (NaN where undetermined) of each text."""
    if not trees.languages or pa.types.is_null(texts.type):
        n = len(texts)
        return np.full(n, UNDETERMINED, object), np.zeros(n), np.full(n, np.nan)
    lengths = code_lengths(trees, data, at) / np.maximum(np.diff(at), 1)[:, None]
    best = lengths.argmin(axis=1)
    least = lengths[np.arange(len(best)), best]
    share = 1 / np.exp2(least[:, None] - lengths).sum(axis=1)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = np.array([*trees.languages, UNDETERMINED], object)[np.where(letters, best, -1)]
    return names, np.where(letters, share, 0.0), np.where(letters, least, np.nan)


def identify(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score, bits_per_byte`` for every row, from its whole text.

    ``score`` is the winner's share when every language gets ``2 ** -bits_per_byte``; it stays
    comparable between short and long texts. A null text or one without a letter is ``und`` with
    score 0; so is every text when no language was learned. Ties go to the first language in
    alphabetical order. Other columns are ignored, repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                names, share, bits = _judge(shared.value, part.column("text"), data, at)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(share), pa.array(bits, from_pandas=True)], names=["id", "lang_pred", "score", "bits_per_byte"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(score, f"id {kind}, lang_pred string, score double, bits_per_byte double")
    return found.withColumnRenamed("id", key)


def keep_identified(docs: DataFrame, trees: ContextTrees, most_bits: float = 7.0, text: str = "text") -> DataFrame:
    """The rows, unchanged, whose text is in a learned language.

    Rows without a letter go, and those that even the best tree needs over ``most_bits`` per byte
    for: eight bits would be no knowledge of the text at all. Where no language was learned, nothing
    can be told and every row stays.
    """
    if not trees.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, text):
                bits = _judge(shared.value, part.column(text), data, at)[2]
                yield part.filter(pa.array(bits <= most_bits))

    return docs.mapInArrow(keep, docs.schema)
