"""Encoding into the pieces of a SentencePiece vocabulary, and back.

What a score means depends on the kind of model. In a BPE vocabulary it is the rank of a merge: a
text starts as single characters, and of all neighbours that form a piece those with the best rank
are joined first. In a unigram vocabulary the best segmentation has the largest sum of scores. The
search for it runs along the text and looks back one longest piece at most. Where all paths that can
still win pass through the same boundary, everything before it is final, and the search looks for
such boundaries in long runs without spaces.

In both kinds no piece goes on across a space after another character. Between two such spaces a
segment's ids depend on the segment alone, so equal ones are solved once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices

SPACE = "▁"  # stands for a space in the vocabulary
_REMEMBERED = 400_000
_BPE = 2  # the model type in a trainer's settings; 1, also if none is given, is unigram


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a serialised protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


def model_type(model: bytes) -> int:
    """The type that a serialised SentencePiece model was trained as."""
    trainer = b"".join(value for number, value in _fields(model) if number == 2)
    return dict(_fields(trainer)).get(3, 1)


class PieceCodec:
    """Encoder and decoder for the vocabulary of a SentencePiece model (its serialised bytes)."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        plain = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.ids = {vocabulary.id_to_piece(i): (i, vocabulary.get_score(i)) for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in range(size) if vocabulary.is_byte(i)}
        self.least = min((s for _, s in self.ids.values() if s > -1e8), default=0.0) - 10  # a byte costs more than any piece
        self.raw = np.full(size, b"", object)
        for piece, (i, _) in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.merges = model_type(model) == _BPE
        self.known: dict[str, tuple[int, ...]] = {}
        # every beginning of a piece, so that a search can stop where no piece goes on
        self.begun: dict[str, tuple[int, float] | None] = {p[:n]: None for p in self.ids for n in range(1, len(p))} | self.ids

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text in which spaces are already replaced, given out as soon as they are final."""
        best: dict[int, float] = {0: 0.0}
        paths: dict[int, tuple | None] = {0: None}  # (end, ids, path before)
        done = 0
        for end in range(1, len(text) + 1):
            top, path = -np.inf, None
            for start in range(max(0, end - self.longest), end):
                hit = self.ids.get(text[start:end])
                if hit and best[start] + hit[1] > top:
                    top, path = best[start] + hit[1], (end, (hit[0],), paths[start])
            if path is None:
                raw = text[end - 1].encode()
                top, path = best[end - 1] + self.least * len(raw), (end, tuple(self.bytes[b] for b in raw), paths[end - 1])
            best[end], paths[end] = top, path
            best.pop(end - self.longest, None), paths.pop(end - self.longest, None)
            if end % (4 * self.longest) == 0 or end == len(text):
                live = [paths[end]] if end == len(text) else list(paths.values())
                routes = []
                for path in live:
                    route = {}
                    while path is not None and path[0] > done:
                        route[path[0]] = path
                        path = path[2]
                    routes.append(route)
                shared = max(set(routes[0]).intersection(*routes[1:]), default=done)
                if shared > done:
                    for at in sorted(x for x in routes[0] if x <= shared):
                        yield from routes[0][at][1]
                    done = shared  # what is final is forgotten
                    paths = {at: self._cut(path, done) for at, path in paths.items()}

    @staticmethod
    def _cut(path: tuple | None, done: int) -> tuple | None:
        steps = []
        while path is not None and path[0] > done:
            steps.append(path)
            path = path[2]
        kept = None
        for at, ids, _ in reversed(steps):
            kept = (at, ids, kept)
        return kept

    def _short(self, text: str) -> tuple[int, ...]:
        """As :meth:`stream`, for a segment that is no longer than the window itself."""
        size, begun = len(text), self.begun
        best, back = [0.0] + [-np.inf] * size, [(0, ())] * (size + 1)
        for start in range(size):
            here = best[start]
            for end in range(start + 1, size + 1):
                hit = begun.get(text[start:end], False)
                if hit is False:
                    break
                if hit is not None and here + hit[1] > best[end]:
                    best[end], back[end] = here + hit[1], (start, (hit[0],))
            if best[start + 1] == -np.inf:  # no piece ends after this character
                raw = text[start].encode()
                best[start + 1], back[start + 1] = here + self.least * len(raw), (start, tuple(self.bytes[b] for b in raw))
        found, end = (), size
        while end:
            end, ids = back[end]
            found = ids + found
        return found

    def _merged(self, text: str) -> tuple[int, ...]:
        """Ids of a segment by merges: best rank first, of equal ones the leftmost."""
        ids, size = self.ids, len(text)
        # a part is known by its start; ends[start] is where the next one starts, starts[end] the way back
        ends, starts = [*range(1, size + 1), -1], list(range(-1, size))
        queue = [(-hit[1], at, at + 2) for at in range(size - 1) if (hit := ids.get(text[at : at + 2]))]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if ends[middle] != end:  # one of the two was joined to another part
                continue
            ends[start], ends[middle], starts[end] = end, size, start
            if start and (hit := ids.get(text[starts[start] : end])):
                heappush(queue, (-hit[1], starts[start], end))
            if end < size and (hit := ids.get(text[start : ends[end]])):
                heappush(queue, (-hit[1], start, ends[end]))
        found, at = [], 0
        while at < size:
            hit = ids.get(text[at : ends[at]])
            found.extend((hit[0],) if hit else map(self.bytes.__getitem__, text[at].encode()))
            at = ends[at]
        return tuple(found)

    def _solve(self, text: str) -> tuple[int, ...]:
        if self.merges:
            return self._merged(text)
        return self._short(text) if len(text) <= 2 * self.longest else tuple(self.stream(text))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; like the library, a space is put before it. An empty text has none."""
        if not text:
            return []
        segments = text.split(" ")
        if "" in segments:  # spaces in a row belong to one segment
            segments, words, gap = [], segments, ""
            for word in words[:-1]:
                if word:
                    segments.append(gap + word)
                gap = "" if word else gap + SPACE
            segments.append(gap + words[-1])
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for segment in set(segments).difference(self.known):
            self.known[segment] = self._solve(SPACE + segment)
        return list(chain.from_iterable(map(self.known.__getitem__, segments)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that :meth:`encode` made the ids from."""
        return b"".join(self.raw[np.asarray(ids, np.int64)])[1:].decode() if len(ids) else ""


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, n_tokens, restored`` for every row; ``restored`` tells that decoding gives the text back.

    ``model_file`` is read once on the driver. A null text is empty. A text that holds the
    vocabulary's own space sign comes back with a space there. Other columns are ignored, repeated
    rows give repeated results.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in batches:
            for part, _, _ in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                ids = [np.array(codec.encode(t), np.int32) for t in texts]
                same = [codec.decode(i) == t for i, t in zip(ids, texts)]
                at = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(np.diff(at).astype(np.int64)), pa.array(same)], names=["id", "ids", "n_tokens", "restored"])

    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, n_tokens long, restored boolean").withColumnRenamed("id", key)
