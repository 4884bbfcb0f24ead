"""Removal of passages that stand elsewhere, by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends where the hash of the last bytes has its
leading bits clear. Boundaries depend on nearby content only, so an insertion moves them with the
text and the chunks behind it stay the same. Where no boundary comes for long, as in a phrase that
is repeated over and over, the chunk ends where the hash is least; that is the same place in every
repetition, so the phrase falls into equal chunks. Each chunk is known by its digest. The document with
the smallest id keeps a chunk; elsewhere, runs of repeated chunks are cut out when they are long
enough to be a passage and not a turn of phrase.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices

_WINDOW = 16  # bytes that decide a boundary: the hash moves on by two bits for each
_CLEAR_BITS = 4
_LEAST, _MOST = 12, 64
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Starts of all chunks, ascending; every text with bytes starts one. No character is split."""
    texts = at[:-1][np.diff(at) > 0]
    if not len(texts):
        return texts
    rolling = _GEAR[data]
    for span in (1, 2, 4, 8):
        older = np.zeros_like(rolling)
        older[span:] = rolling[:-span] << np.uint32(2 * span)
        rolling = rolling + older
    # the hash before each byte, halved to leave a value for bytes that continue a character
    before = np.full(len(data), np.uint32(1 << 31))
    before[1:] = rolling[:-1] >> np.uint32(1)
    before[(data & 0xC0) == 0x80] = 1 << 31
    after = np.flatnonzero(before < np.uint32(1 << (31 - _CLEAR_BITS)))
    own = texts[np.searchsorted(texts, after, "right") - 1]
    after = after[after - own >= _WINDOW]
    # of boundaries close to each other the first stays; the start of a text always does
    stops = np.append(texts[1:], len(data))
    starts, last = [], int(texts[0])
    ends = np.concatenate([after, stops])
    order = np.argsort(ends, kind="stable")
    for at_byte, is_stop in zip(ends[order].tolist(), (order >= len(after)).tolist()):
        if at_byte - last < _LEAST and not is_stop:
            continue
        starts.append(last)
        while at_byte - last > _MOST:
            last += _WINDOW + int(before[last + _WINDOW : last + _MOST].argmin())
            starts.append(last)
        last = at_byte
    return np.array(starts)


def chunks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and digest of every chunk."""
    starts = chunk_starts(data, at)
    raw, ends = memoryview(np.ascontiguousarray(data)), np.append(starts[1:], len(data))
    digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    return np.searchsorted(at, starts, "right") - 1, starts, digests.view(np.int64)


def keep_first(text: str, elsewhere: np.ndarray, passage: int) -> str:
    """The text without its runs of at least ``passage`` bytes of repeated chunks.

    A chunk counts as repeated if its digest is in ``elsewhere`` or came earlier in this text.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    _, starts, digests = chunks(data, np.array([0, len(data)]))
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    again |= np.isin(digests, elsewhere)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], again.view(np.int8), [0]])))
    bounds = np.append(starts, len(data))
    kept, done = [], 0
    for a, b in zip(bounds[edges[::2]], bounds[edges[1::2]]):
        if b - a >= passage:
            kept.append(data[done:a].tobytes())
            done = b
    return b"".join([*kept, data[done:].tobytes()]).decode() if done else text


def remove_repeats(docs: DataFrame, work_dir: str, passage: int = 120, key: str = "doc_id", text: str = "text", into: str | None = None) -> DataFrame:
    """The documents with ``text`` (or the new column ``into``) holding the text without repeats.

    Every row and column stays. Of a passage in several documents the copy in the smallest id
    remains; copies inside one document count as well, the first remains. A text left with nothing
    is empty, a null text stays null, and rows that share an id count as one document. ``work_dir``
    is a folder of this run that all executors reach; the repeated digests are written there.
    """
    spark = docs.sparkSession

    def digest_rows(batches):
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                number, _, digests = chunks(data, at)
                order = np.lexsort((digests, number))  # a phrase repeated in a text counts once here
                number, digests = number[order], digests[order]
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(digests) != 0) | (np.diff(number) != 0)
                number, digests = number[new], digests[new]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(number)), pa.array(digests)], names=["id", "digest"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text != ''")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(digest_rows, f"id {kind}, digest long")
    shared = found.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    shared.select("digest", "first").write.parquet(f"{work_dir}/digests")
    shared = spark.read.parquet(f"{work_dir}/digests")
    marks = found.join(shared, "digest").where(F.col("id") != F.col("first")).groupBy(F.col("id").alias("marked")).agg(F.collect_set("digest").alias("elsewhere"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, elsewhere: pd.Series) -> pd.Series:
        none = np.zeros(0, np.int64)
        return pd.Series([t if not t else keep_first(t, none if e is None else np.asarray(e), passage) for t, e in zip(texts, elsewhere)], dtype=object)

    joined = docs.alias("d").join(marks.alias("m"), F.col(f"d.`{key}`") == F.col("m.marked"), "left")
    result = kept(F.col(f"d.`{text}`"), F.col("m.elsewhere"))
    columns = [result.alias(c) if c == text and into is None else F.col(f"d.`{c}`") for c in docs.columns]
    return joined.select(*columns, *([result.alias(into)] if into else []))
