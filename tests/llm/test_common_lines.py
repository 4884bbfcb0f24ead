"""Removal of common lines against plain counting, and the store of line counts."""

from collections import Counter
from hashlib import sha256

from candela.llm import common_lines, queries

BLANK = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def test_query_equals_plain_counting(spark, odd_tables, odd_documents, no_documents):
    texts = [(r[0], (r[1] or "").split("\n")) for r in odd_documents]
    counts = Counter(k for _, lines in texts for k in {key(line) for line in lines} - {""})
    expected = []
    for doc_id, lines in texts:
        kept = [line for line in lines if counts[key(line)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    found = queries.remove_common_lines(spark, odd_tables)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert found.where("n_dropped > 0").count() == 13
    assert queries.remove_common_lines(spark, no_documents).count() == 0


def test_runs_count_over_batches_and_reopen(spark, tmp_path):
    folder, total = str(tmp_path / "runs"), Counter()
    for batch in range(7):
        lines = [bytes([i]) for i in range(20) for _ in range(1 + i * batch % 4)]
        runs = common_lines.LineRuns(spark, folder, min_docs=9, buckets=3, fan_out=2)  # opened anew each time
        assert runs.batches == batch
        runs.add(spark.createDataFrame([(line,) for line in lines], "line binary"))
        total.update(lines)
        assert {bytes(r["line"]) for r in runs.common().collect()} == {line for line, n in total.items() if n >= 9}
    assert runs.spans(7) == [(0, 4), (4, 6), (6, 7)] and runs.spans(8) == [(0, 8)]


def test_runs_are_merged_where_they_lie(spark, tmp_path):
    runs = common_lines.LineRuns(spark, str(tmp_path / "runs"), min_docs=2, buckets=3)
    for _ in range(2):
        runs.add(spark.createDataFrame([(b"a",), (b"a",), (b"b",)], "line binary"))
    plan = runs._run((0, 1)).groupBy("line").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    assert [r["docs"] for r in runs._run((1, 2)).collect()] == [1]  # the common line is not stored again
