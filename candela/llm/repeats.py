"""Removal of every byte that lies in a string repeated anywhere, exact to the byte.

A string of ``length`` bytes is known by the least hash among the shorter strings in it, its anchor.
Equal strings have equal anchors, so only those whose anchor occurs again can be repeated, and most
text is settled by counting anchors. Neighbouring strings with one anchor form a stretch; where a
whole stretch occurs again, all its strings do. Only stretches that share an anchor but differ have
their strings compared one by one, each distinct stretch once. They travel as text, a third of the
size of their strings' hashes, and meet by anchor; an anchor with very many different stretches has
its strings compared as rows instead, which spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

_ANCHOR = 32
_DRAWS = np.random.default_rng(11)
_GEAR = _DRAWS.integers(0, 1 << 32, 256, dtype=np.uint32)
_BYTE = _DRAWS.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BUCKET_BYTES = 4 << 20  # text of stretches that one task compares at a time
_SLICE_BYTES = 4 << 20


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last start, and anchor position of each run of strings with one anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    rolling = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
    least = (rolling[_ANCHOR - 1 :].astype(np.uint64) << np.uint64(32)) | np.arange(len(data) - _ANCHOR + 1, dtype=np.uint64)
    width, wanted = 1, length - _ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= at[text + 1])
    if not len(starts):
        return none, none, none, none
    new = np.flatnonzero(np.append(True, (anchor[starts[1:]] != anchor[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])))
    return text[starts[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[starts[new]]


def _named(data: np.ndarray, at: np.ndarray, length: int):
    text, first, last, anchor = stretches(data, at, length)
    raw = memoryview(np.ascontiguousarray(data))
    anchors = np.fromiter((xxhash.xxh3_64_intdigest(raw[a : a + _ANCHOR]) for a in anchor.tolist()), np.uint64, len(anchor)).view(np.int64)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a : b + length], c - a) for a, b, c in zip(first.tolist(), last.tolist(), anchor.tolist())), np.uint64, len(anchor)).view(np.int64)
    return text, first, last, anchors, digests


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each start on."""
    done, found, span, part = 0, None, 1, _BYTE[data]
    while True:
        if length & span:
            shift = np.uint64(pow(_BASE, span, 1 << 64))
            n = len(data) - done - span + 1
            found = part[:n].copy() if found is None else found[:n] * shift + part[done : done + n]
            done += span
        if span * 2 > length:
            break
        part = part[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + part[span:]
        span *= 2
    return found ^ (found >> np.uint64(29))


def _texts(batch: pa.RecordBatch):
    """Runs of whole rows of about ``_SLICE_BYTES`` of text: the rows' places, bytes and offsets."""
    unpack, places, parts, size = zstandard.ZstdDecompressor().decompress, [], [], 0
    for place, packed in enumerate(batch.column("packed")):
        places.append(place)
        parts.append(unpack(packed.as_py()))
        size += len(parts[-1])
        if size >= _SLICE_BYTES or place == batch.num_rows - 1:
            yield np.array(places), np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
            places, parts, size = [], [], 0


def _inner_strings(raws: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, stretch number and place in its stretch of every string that lies in one stretch."""
    sizes = np.array([len(r) for r in raws], np.int64)
    hashes = string_hashes(np.frombuffer(b"".join(raws), np.uint8), length)
    number = np.repeat(np.arange(len(raws)), sizes - length + 1)
    place = np.arange(len(number)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    return hashes[(np.cumsum(sizes) - sizes)[number] + place], number, place


def remove_repeated_strings(docs: DataFrame, work_dir: str, length: int = 200, key: str = "doc_id", text: str = "text", crowd: int = 10_000) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` for every row with an id.

    A byte goes if a string of ``length`` bytes around it also starts anywhere else, in the same
    text or another. ``kept`` holds the remaining bytes, which need not be whole characters;
    ``n_spans`` counts the gaps. A null text is empty. Rows that share an id are texts of their own;
    other columns are ignored. An anchor with over ``crowd`` different stretches has its strings
    compared as rows. ``work_dir`` is a folder of this run that all executors reach.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def save(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [squeeze((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(packed, pa.binary())], names=["row", "id", "packed"])

    # written once, so that row numbers hold and text travels small
    texts = save(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(pack, "row long, id long, packed binary"), "texts")

    def list_stretches(batches):
        for batch in batches:
            for places, data, at in _texts(batch):
                number, _, _, anchors, digests = _named(data, at, length)
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(places[number])), pa.array(anchors), pa.array(digests)], names=["row", "anchor", "stretch"])

    found = save(texts.select("row", "packed").mapInArrow(list_stretches, "row long, anchor long, stretch long"), "stretches")
    # stored before it is joined, so that Spark can split the join at a very common anchor
    again = save(found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed")).where("n > 1").select("anchor", "mixed"), "again")
    seen = save(found.join(again, "anchor"), "seen")
    known = save(seen.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min("row").alias("keeper"), F.max("mixed").alias("mixed")), "known")
    crowded = known.where("mixed").groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor", F.lit(True).alias("crowded"))
    whole = seen.join(known.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("row", F.col("stretch").alias("whole"))
    differing = known.where("mixed").select(F.col("keeper").alias("row"), F.col("stretch").alias("open"))
    marks = whole.withColumn("open", F.lit(None).cast("long")).unionByName(differing.withColumn("whole", F.lit(None).cast("long")))
    marks = save(marks.groupBy("row").agg(F.collect_list("whole").alias("whole"), F.collect_list("open").alias("open")), "marks")

    def open_stretches(batches):
        for batch in batches:
            wanted = batch.column("open")
            for places, data, at in _texts(batch):
                number, first, last, anchors, digests = _named(data, at, length)
                bounds = np.searchsorted(number, np.arange(len(places) + 1))
                chosen = [a + np.flatnonzero(np.isin(digests[a:b], wanted[int(p)].values.to_numpy())) for p, a, b in zip(places, bounds[:-1], bounds[1:])]
                # a stretch that its text holds several times travels once
                chosen = np.concatenate([c[np.unique(digests[c], return_index=True)[1]] for c in chosen])
                number, first, last = number[chosen], first[chosen], last[chosen]
                raws = [data[a : b + length].tobytes() for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(places[number])), pa.array(anchors[chosen]), pa.array((first - at[number]).astype(np.int64)), pa.array(raws, pa.binary())], names=["row", "anchor", "first", "raw"])

    unsettled = texts.select("row", "packed").join(marks.where(F.size("open") > 0).select("row", "open"), "row")
    unsettled = save(unsettled.mapInArrow(open_stretches, "row long, anchor long, first long, raw binary"), "open").join(crowded, "anchor", "left")
    buckets = int((spark.read.parquet(f"{work_dir}/open").agg(F.sum(F.octet_length("raw"))).first()[0] or 0) // _BUCKET_BYTES) + 1

    def compare(group: pa.Table) -> pa.Table:
        """Runs of starts whose strings occur again among the stretches of a bucket."""
        hashes, number, place = _inner_strings(group.column("raw").to_pylist(), length)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(hashes), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        hit = np.flatnonzero(again)
        new = np.append(True, (np.diff(hit) > 1) | (np.diff(number[hit]) > 0)) if len(hit) else np.zeros(0, bool)
        a, b = hit[new], hit[np.append(new[1:], True)] if len(hit) else hit
        row, first = group.column("row").to_numpy()[number[a]], group.column("first").to_numpy()[number[a]]
        return pa.table({"row": row, "a": first + place[a], "b": first + place[b]})

    def single_strings(batches):
        for batch in batches:
            if batch.num_rows:
                hashes, number, place = _inner_strings(batch.column("raw").to_pylist(), length)
                at = pa.array(number)
                yield pa.RecordBatch.from_arrays([batch.column("row").take(at), batch.column("anchor").take(at), pa.array(hashes.view(np.int64)), pa.array(batch.column("first").to_numpy()[number] + place)], names=["row", "anchor", "hash", "a"])

    met = unsettled.where("crowded is null").select("row", "first", "raw", F.pmod("anchor", F.lit(buckets)).alias("bucket"))
    runs = met.groupBy("bucket").applyInArrow(compare, "row long, a long, b long")
    strings = unsettled.where("crowded").select("row", "anchor", "first", "raw").mapInArrow(single_strings, "row long, anchor long, hash long, a long")
    twice = strings.groupBy("anchor", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    runs = runs.unionByName(strings.join(twice, ["anchor", "hash"]).select("row", "a", F.col("a").alias("b")))
    runs = runs.groupBy("row").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))

    def cut(batches):
        for batch in batches:
            unpack, out = zstandard.ZstdDecompressor().decompress, []
            for i, packed, whole, a, b in zip(*(batch.column(c) for c in ("id", "packed", "whole", "a", "b"))):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                if whole.is_valid and len(whole.values):
                    _, first, last, _, digests = _named(data, np.array([0, len(data)]), length)
                    hit = np.isin(digests, whole.values.to_numpy())
                    np.add.at(gone, first[hit], 1)
                    np.add.at(gone, last[hit] + length, -1)
                if a.is_valid:
                    np.add.at(gone, a.values.to_numpy(), 1)
                    np.add.at(gone, b.values.to_numpy() + length, -1)
                removed = np.cumsum(gone[:-1]) > 0
                out.append((i.as_py(), len(data), int(removed.sum()), int((removed & ~np.append(False, removed[:-1])).sum()) if len(data) else 0, data[~removed].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(marks.select("row", "whole"), "row", "left").join(runs, "row", "left")
    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
