"""The manifest against a tree that is hashed level by level in memory."""

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from candela.llm import manifest, queries


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings to the left and right on each leaf's path."""
    level, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for k in below[i]:
                    paths[k].append(("".join(level[run.start : i]), "".join(level[i + 1 : run.stop])))
        below = [[k for i in run for k in below[i]] for run in runs]
        level = [digest("".join(level[i] for i in run)) for run in runs]
    return level[0], paths


def expected_rows(rows):
    lower = lambda t: t and "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        altered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0
        one, other = (leaf([doc_id, source, lang, n_chars, t]) for t in (text, lower(text) if altered else text))
        groups.setdefault((lang is not None, (lang or "").encode()), []).append(((doc_id is not None, doc_id or 0, one), doc_id, one, other))
    trees = [(sorted(groups[g], key=lambda r: r[0])) for g in sorted(groups)]
    hashed = [tree([r[2] for r in part]) for part in trees]
    root, tops = tree([subroot for subroot, _ in hashed])
    for part, (subroot, paths), top in zip(trees, hashed, tops):
        for (_, doc_id, one, other), path in zip(part, paths):
            folded = other
            for left, right in path + top:
                folded = digest(left + folded + right)
            yield doc_id, one, subroot, root, digest("".join(a + b for a, b in path + top)), folded, folded == root


def test_query_equals_a_tree_in_memory(spark, odd_tables, odd_documents, no_documents):
    found = list(map(tuple, queries.prove_documents(spark, odd_tables).collect()))
    assert sorted(map(str, found)) == sorted(map(str, expected_rows(odd_documents)))
    assert {row[-1] for row in found} == {True, False}
    assert queries.prove_documents(spark, no_documents).count() == 0


def test_trees_of_every_height(spark, write_documents):
    for sizes in ((1,), (1, 1), (8,), (9, 1), (65, 8, 1), (600,), (3, *[1] * 9)):
        rows = [(i, f"Text {i}", f"l{k:02}", None, None) for k, n in enumerate(sizes) for i in range(1000 * k, 1000 * k + n)]
        found = queries.prove_documents(spark, write_documents(rows))
        assert sorted(map(tuple, found.collect())) == sorted(expected_rows(rows))


def test_rows_keep_their_columns(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "x", 7), (2, "a", "y", 8)], "key long, value string, leaf string, at long")
    found = manifest.prove(rows, str(tmp_path / "m"), "value", "key").withColumn("back", manifest.fold(F.col("leaf"), F.col("path")))
    assert found.columns[:4] == rows.columns and found.where("back = root and root = subroot").count() == 2
