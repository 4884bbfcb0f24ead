"""Removal of repeated strings against a search of every string, on made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest

from candela.llm import repeats
from test_operators import words


def left_over(texts: list[str | None], length: int) -> list[tuple]:
    """What stays of each text when every string of ``length`` bytes is looked up."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    found = []
    for r in raws:
        gone = [any(seen[r[i : i + length]] > 1 for i in range(max(0, k - length + 1), min(k, len(r) - length) + 1)) for k in range(len(r))]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return found


@pytest.mark.parametrize("crowd", [0, 3, 10_000])
def test_every_repeated_string_goes(spark, tmp_path, crowd):
    common, other = words(7, 50), words(8, 50)
    texts = [words(k, 20) + common[k % 5 :] + words(k + 50, 20) for k in range(100, 112)]
    texts += [None, "", "ü" * 150, other, other, other[:199], other[3:] + "!" + other[:205], "ab" * 200, words(9, 400)]
    ids = [k // 2 for k in range(len(texts))]  # two texts under each id
    rows = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, row string").repartition(3)
    found = repeats.remove_repeated_strings(rows, str(tmp_path / "work"), crowd=crowd).collect()
    expected = [(i, *x) for i, x in zip(ids, left_over(texts, 200))]
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == sorted(expected)
