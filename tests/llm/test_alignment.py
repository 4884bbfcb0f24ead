"""Token alignment against a plain walk over both tokenizers' outputs."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from candela.llm import alignment, queries


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_rows(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = {c: i for i, c in ((i, chr(i)) for i in range(256)) if c.isprintable() and i not in (32, 160, 173)}
    plain |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if chr(i) not in plain)}
    rows, pairs = [], []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(plain[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, ""))
            pairs.append([])
            continue
        groups, links, left_a, left_b, place = [], [], [], [], [0, 0]
        rest = list(zip(ids_b, bytes_b))
        for i, raw in zip(ids_a, bytes_a):
            left_a.append(i)
            place[0] += len(raw)
            while rest and place[1] + len(rest[0][1]) <= place[0]:
                j, piece = rest.pop(0)
                left_b.append(j)
                place[1] += len(piece)
            if place[0] == place[1]:
                groups.append(",".join(map(str, left_a)) + "|" + ",".join(map(str, left_b)))
                links.append((left_a[-1], left_b[-1]))
                left_a, left_b = [], []
        rows.append((len(ids_a), len(ids_b), ";".join(groups)))
        pairs.append(links)
    counts = Counter(p for links in pairs for p in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [
        (n_a, n_b, len(links), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), sha256(g.encode()).hexdigest() if g else "")
        for (n_a, n_b, g), links in zip(rows, pairs)
    ]


def test_query_equals_a_plain_walk(spark, odd_tables, odd_documents, no_documents, files):
    found = queries.align_tokenizers(spark, odd_tables).collect()
    expected = [(row[0], *rest) for row, rest in zip(odd_documents, expected_rows([r[1] for r in odd_documents], files))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert queries.align_tokenizers(spark, no_documents).count() == 0


def test_galloping_finds_what_both_lists_hold():
    draw = np.random.default_rng(5)
    for sizes in ((0, 5), (1, 1), (3, 400), (400, 3), (200, 250)):
        a, b = (sorted(draw.choice(500, n, replace=False).tolist()) for n in sizes)
        in_a, in_b = alignment.common_ends(a, b)
        assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


def test_linked_tokens_end_alike():
    pairs = alignment.possible_links([b"ab", b"b", b"x", b""], [b"b", b"cab", b"y", b"ab"])
    assert [(int(p) >> 32, int(p) & 0xFFFFFFFF) for p in pairs] == [(0, 0), (0, 1), (0, 3), (1, 0), (1, 1), (1, 3)]
