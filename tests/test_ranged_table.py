"""The range-indexed candle table against a plain dictionary of candles."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candela.plans.candles import index_candle_table
from candela.session import job_dir
from candela.sources.ranged_table import RangedCandles
from candela.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)


def page_rows(seed: int = 1) -> list[tuple]:
    """Made-up fetch runs that overlap, interleave and revise candles; some rows are malformed."""
    rng, rows = random.Random(seed), []
    for run in range(8):
        symbol, start = rng.choice(["A", "B", "a"]), rng.randrange(60)
        for k in range(25):
            raw = [float(MS + (start + k) * 60_000), 1.0, 2.0, 0.5, float(run), float(k)]
            raw = None if k == 7 and run % 3 == 0 else raw[:5] if k == 9 else raw
            fetched = T0 + dt.timedelta(seconds=run * 20 + k)
            rows.append((len(rows), 90 - run, symbol, "1m", 0, fetched, raw))
    return sorted(rows, key=lambda r: (r[5], r[0]))


def expected(rows) -> dict:
    began, found = {}, {}
    for _, run, *_, fetched, _ in rows:
        began[run] = min(began.get(run, fetched), fetched)
    for row_id, run, symbol, timeframe, _, fetched, raw in sorted(rows, key=lambda r: (began[r[1]], r[1], r[5], r[0])):
        if raw and len(raw) == 6:
            found.setdefault((symbol, timeframe, int(raw[0])), tuple(raw[1:]))
    return found


def stored(table: RangedCandles) -> dict:
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in table.read().withColumn("ts", F.unix_millis("ts")).collect()}


def check_index(table: RangedCandles, max_rows: int) -> None:
    rows = sorted(table.index().collect(), key=lambda r: (r["symbol"], r["first_ts"]))
    assert all(a["symbol"] != b["symbol"] or a["last_ts"] < b["first_ts"] for a, b in zip(rows, rows[1:]))
    files: dict[str, int] = {}
    for r in rows:
        files[r["file"]] = files.get(r["file"], 0) + r["candles"]
        inside = table.read().where((F.col("symbol") == r["symbol"]) & F.col("ts").between(r["first_ts"], r["last_ts"]))
        assert inside.count() == r["candles"]
    assert max(files.values()) <= max_rows and len(files) <= 1 + 2 * sum(files.values()) / max_rows


@pytest.mark.parametrize("backwards", [False, True])
def test_merges_in_any_order_keep_the_earliest_run(spark, tmp_path, backwards):
    rows = page_rows()
    pages = spark.createDataFrame(rows, SCHEMAS["candle_pages"])
    runs = sorted({r[1] for r in rows}, reverse=not backwards)
    for run in runs[:5]:
        assert RangedCandles(spark, str(tmp_path), max_rows=20).merge(pages.where(F.col("fetch_id") == run), f"run-{run}")
    table = RangedCandles(spark, str(tmp_path), max_rows=20)
    assert not table.merge(pages.where(F.col("fetch_id") == runs[0]), f"run-{runs[0]}")
    assert stored(table) == expected([r for r in rows if r[1] in runs[:5]])
    check_index(table, 20)
    assert table.quarantine().count() == sum(not r[6] or len(r[6]) != 6 for r in rows if r[1] in runs[:5])
    table.merge(pages.limit(0), "nothing")
    assert stored(table) == expected([r for r in rows if r[1] in runs[:5]])


def test_a_merge_reads_only_files_it_overlaps(spark, tmp_path):
    table = RangedCandles(spark, str(tmp_path), max_rows=50)
    page = lambda first, last: spark.range(first, last).select(
        F.col("id").alias("row_id"), F.lit(first).cast("long").alias("fetch_id"), F.lit("A").alias("symbol"), F.lit("1m").alias("timeframe"),
        F.lit(0).alias("page_no"), F.timestamp_seconds(F.lit(1_800_000_000 + first)).alias("fetched_at"),
        F.array(F.lit(float(MS)) + F.col("id") * 60_000, *[F.lit(1.0)] * 5).alias("raw"),
    )
    table.merge(page(0, 400), "whole")
    table.merge(page(395, 420), "end")
    assert table.reports()["end"] == {"rows": 25, "files_read": 1, "candles_read": 50, "files_written": 2, "candles_written": 70}
    assert table.read().count() == 420


def test_many_runs_take_few_merges(spark, tmp_path):
    """Forty made-up runs of ten minutes each, of which every one repeats half of the run before."""
    rows = [
        (run * 10 + k, run, "A", "1m", 0, T0 + dt.timedelta(hours=run), [float(MS + (run * 5 + k) * 60_000), 1.0, 2.0, 0.5, float(run), 1.0])
        for run in range(40)
        for k in range(10)
    ]
    pages = spark.createDataFrame(rows, SCHEMAS["candle_pages"])
    pages.write.parquet(str(tmp_path / "candle_pages.parquet"))
    index = index_candle_table(spark, str(tmp_path), max_rows=50)
    root = job_dir(spark, "index_candle_table", str(tmp_path), fresh=False, follow_changes=False)
    table = RangedCandles(spark, root, max_rows=50)
    assert len(table.commits()) == 4 and index.agg(F.sum("candles")).first()[0] == 205
    assert stored(table) == expected(rows)
    check_index(table, 50)
    reports = {r["fetch_id"]: r for r in table.run_reports().collect()}
    assert sorted(reports) == list(range(40)) and all(r["rows"] == 10 for r in reports.values())
    assert reports[0]["files_read"] == 0 and reports[5]["files_read"] == 1 and all(r["files_written"] >= 1 for r in reports.values())
    index_candle_table(spark, str(tmp_path), max_rows=50)
    assert len(table.commits()) == 4
