"""Alignment of two tokenizers' tokens over the same bytes.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut a text at different places.
Where a token of each ends at the same byte, the texts before it can be exchanged token for token:
these common ends cut both lists into the smallest groups that cover the same bytes. They are found
by a galloping intersection, in which the shorter list of ends drives the search in the longer one.

The two tokens that meet at a common end are a link. How often a pair of ids is linked in the whole
corpus tells which token of A stands for a token of B.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices
from candela.llm.token_counts import _BLANK

# No text, or blanks at either end or next to a space: such a text is encoded whole.
_UNEVEN = f"^$|^{_BLANK}|{_BLANK}$|{_BLANK} | {_BLANK}"
_JOINED = 2000
_ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<int>"


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where the values that two ascending lists share stand in each of them.

    Each value of the shorter list is looked for from the place of the one before: in steps that
    double until they pass it, then by bisection within the last step.
    """
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    in_short, in_long, at, size = [], [], 0, len(long)
    for i, value in enumerate(short):
        low, step = at, 1
        while at < size and long[at] < value:
            low, at, step = at + 1, at + step, step * 2
        if low < at:
            at = bisect_left(long, value, low, min(at, size))
        if at == size:
            break
        if long[at] == value:
            in_short.append(i)
            in_long.append(at)
            at += 1
    return (in_short, in_long) if short is a else (in_long, in_short)


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE tokenizer in the JSON format of ``tokenizers``.

    Such vocabularies write a byte as the character of the same number if that is printable, and
    the other bytes, in order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    loaded = json.loads(definition)
    ids = loaded["model"]["vocab"] | {t["content"]: t["id"] for t in loaded["added_tokens"]}
    found = [b""] * (max(ids.values(), default=-1) + 1)
    for token, i in ids.items():
        found[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return found


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every id of a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    piece = library.id_to_piece
    return [bytes([int(piece(i)[1:-1], 16)]) if library.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())]


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids that can end at the same byte, each as ``id of A << 32 | id of B``, ascending.

    Of two tokens that end together one is the end of the other. So there are no more pairs than
    the two vocabularies have ends of tokens, however large the corpus.
    """

    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                found.setdefault(token, []).append(i)
        return found

    in_a, in_b = by_bytes(a), by_bytes(b)
    pairs = {i << 32 | j for token, ids in in_a.items() for n in range(len(token)) for j in in_b.get(token[n:], ()) for i in ids}
    pairs |= {i << 32 | j for token, ids in in_b.items() for n in range(len(token)) for i in in_a.get(token[n:], ()) for j in ids}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Aligns texts. No token goes on across a lone space, so each distinct word is aligned once."""

    def __init__(self, definition: str, model: bytes, pairs: np.ndarray):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer, self.library, self.pairs = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model), pairs
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        a, b = byte_level_tokens(definition), piece_tokens(model)
        self.bytes = tuple(np.array([*tokens, None], object)[:-1] for tokens in (a, b))
        self.sizes = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in (a, b))
        self.decimal = pa.array(map(str, range(max(len(a), len(b)))), pa.string())

    def encode(self, words: list[str], joined: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of A and B of all words, each after a space, and the bytes of each word with that space.

        ``joined`` words are encoded at a time. A word that a tokenizer does not give back has no
        ids and no bytes, and neither has an empty one.
        """
        parts = [words[i : i + joined] for i in range(0, len(words), joined)]
        texts = [" ".join(part) for part in parts]
        in_a = [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        in_b = [np.array(ids, np.int64) for ids in self.library.encode(texts, num_threads=1)]
        sizes = [np.array([len(w.encode()) + 1 for w in part]) for part in parts]
        for k, (part, text) in enumerate(zip(parts, texts)):
            raw, ends = f" {text}".encode(), np.cumsum(sizes[k])
            if text and all(
                b"".join(tokens[ids[k]]) == raw and np.isin(ends, np.cumsum(size[ids[k]])).all()
                for tokens, size, ids in zip(self.bytes, self.sizes, (in_a, in_b))
            ):
                continue
            if len(part) > 1:
                a, b, sizes[k] = self.encode(part, 1)
                in_a[k], in_b[k] = np.concatenate(a), np.concatenate(b)
            else:
                in_a[k] = in_b[k] = sizes[k][:0].astype(np.int64)
                sizes[k] = np.zeros(1, np.int64)
        return in_a, in_b, np.concatenate([*sizes, np.zeros(0, np.int64)])

    def align(self, words: pa.Array, joined: int) -> pa.RecordBatch:
        """The alignment of texts given as lists of words."""
        at = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        a, b, sizes = self.encode(coded.dictionary.to_pylist(), joined)
        a, b = np.concatenate(a), np.concatenate(b)
        ends, a_ends, b_ends = np.cumsum(sizes), np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        in_a, in_b = (np.array(x, np.int64) for x in common_ends(a_ends.tolist(), b_ends.tolist()))
        links = np.searchsorted(self.pairs, a[in_a] << 32 | b[in_b]).astype(np.int32)

        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], offsets]), pa.int32()), values)
        sides = [pc.binary_join(lists(last + 1, self.decimal.take(pa.array(ids))), ",") for last, ids in ((in_a, a), (in_b, b))]
        until = np.searchsorted(a_ends[in_a], ends, "right")  # groups up to the end of each word
        texts = pc.binary_join(lists(until, pc.binary_join_element_wise(*sides, "|")), ";").take(coded.indices)
        groups = pc.binary_join(lists(at[1:], texts), ";")

        def per_text(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values[codes])])
            return total[at[1:]] - total[at[:-1]]

        counts = [np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (a_ends, b_ends)] + [np.diff(until, prepend=0)]
        whole = per_text(sizes == 0) == 0
        per_word = np.where(np.repeat(whole, np.diff(at)), counts[2][codes], 0)
        taken = np.repeat((until - counts[2])[codes] - np.cumsum(per_word) + per_word, per_word) + np.arange(per_word.sum())
        per_row = np.where(whole, per_text(counts[2]), 0)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.where(whole, per_text(n), 0)) for n in counts), pc.if_else(pa.array(whole), groups, ""), lists(np.cumsum(per_row), pa.array(links[taken]))],
            names=["n_a", "n_b", "n_groups", "groups", "links"],
        )


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes, pairs: bytes) -> Aligner:
    """One aligner for all tasks of a worker process: it takes hundreds of MB and a second to build."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(definition, model, np.frombuffer(pairs, np.int64))


def _read(docs: DataFrame, tokenizer_file: str, model_file: str) -> tuple[str, bytes]:
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        return f.read(), g.read()


def align(docs: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_a, n_b, n_groups, groups, links`` for every row.

    A encodes a space and the text, B the text, to which it adds that space by itself. ``groups``
    lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds, for each group, the
    place of its last two tokens in :func:`possible_links`. Special tokens' strings in a text are
    plain text. A text that is null or empty, or that one of the tokenizers does not give back byte
    for byte, has no tokens: zeros and empty values. Repeated rows give repeated results, other
    columns are ignored. The files are read once on the driver.
    """
    definition, model = _read(docs, tokenizer_file, model_file)
    pairs = possible_links(byte_level_tokens(definition), piece_tokens(model))
    shared = docs.sparkSession.sparkContext.broadcast((definition, model, pairs.tobytes()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for part, _, _ in text_slices(batch, "text", 2 << 20):
                texts = part.column("text").cast(pa.large_string())
                uneven = pc.match_substring_regex(texts, _UNEVEN)
                for rows, apart in ((pc.invert(uneven), True), (uneven, False)):
                    chosen = texts.filter(rows)
                    if len(chosen):
                        at = pa.array(np.arange(len(chosen) + 1), pa.int64())
                        words = pc.split_pattern(chosen, " ") if apart else pa.LargeListArray.from_arrays(at, chosen)
                        found = aligner.align(words, _JOINED if apart else 1)
                        yield pa.RecordBatch.from_arrays([part.column("id").filter(rows), *found.columns], names=["id", *found.schema.names])

    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {_ALIGNED}").withColumnRenamed("id", key)


def weigh_links(aligned: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Add ``n_links, n_best, count_sum`` to aligned rows, and drop their ``links``.

    A pair's count is the number of links that hold it in all rows. ``count_sum`` adds up the counts
    of a row's links, ``n_best`` tells how many of them have the highest count of their B id (ties
    included). ``aligned`` is read twice, so it should come from a stored table. The counts are
    collected and sent to the tasks: there is at most one for each of :func:`possible_links`.
    """
    definition, model = _read(aligned, tokenizer_file, model_file)
    pairs = possible_links(byte_level_tokens(definition), piece_tokens(model))
    counts = np.zeros(len(pairs), np.int64)
    for row in aligned.select(F.explode("links").alias("link")).groupBy("link").count().toLocalIterator():
        counts[row["link"]] = row["count"]
    piece = pairs & 0xFFFFFFFF
    highest = np.zeros(int(piece.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, piece, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[piece]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            flat, at = links.flatten().to_numpy(), links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(values[flat], dtype=np.int64)]) for values in (best, counts)]
            added = [pa.array(np.diff(at).astype(np.int64)), *(pa.array(s[at[1:]] - s[at[:-1]]) for s in sums)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, "n_links", "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c != "links"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long")
