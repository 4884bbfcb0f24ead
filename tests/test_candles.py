"""Candle ingestion, merging, bars and file round trips on made-up and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from candela.sources import candle_pages as CP
from candela.sources.files import read_candle_files, write_candle_csv
from candela.sources.tables import read_table

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
MS = T0.timestamp() * 1000
PAGES = "row_id long, fetch_id long, symbol string, timeframe string, page_no int, fetched_at timestamp, raw array<double>"


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def test_ingest_quarantines_malformed_and_keeps_first_copy(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 10, "A/B", "1m", 1, T0, [MS, 1.0, 2.0, 0.5, 1.5, 10.0]),
        (2, 11, "A/B", "1m", 1, T0 + dt.timedelta(hours=1), [MS, 1.0, 2.5, 0.5, 1.7, 12.0]),  # revised, later
        (3, 10, "A/B", "1m", 1, T0, [MS + 60_000, 1.5, 1.5, 1.5, 1.5, 0.0]),  # flat, zero volume
        (4, 10, "A/B", "1m", 1, T0, [MS + 120_000, 1.0, nan, 0.5, 1.5, 1.0]),
        (5, 10, "A/B", "1m", 1, T0, [MS + 180_000, 1.0, 2.0, 0.5, 1.5]),
        (6, 10, "A/B", "1m", 1, T0, [MS + 240_000, 1.0, None, 0.5, 1.5, 1.0]),
        (7, 10, "A/B", "1m", 1, T0, [MS + 300_000, 1.0, inf, 0.5, 1.5, 1.0]),
        (8, 12, "a/b", "1m", 1, T0, [MS, 1.0, 2.0, 0.5, 1.5, 10.0]),  # other symbol by case
    ]
    clean, quarantine = CP.ingest_candles(pages(spark, rows))
    assert clean.count() == 3
    assert clean.where(F.col("symbol") == "A/B").orderBy("ts").first()["close"] == 1.5
    reasons = dict(quarantine.select("row_id", "reason").collect())
    assert reasons == {4: "nan_element", 5: "wrong_length", 6: "null_element", 7: "infinite_element"}
    assert clean.count() + quarantine.count() + 1 == len(rows)  # one repeated copy dropped


def test_ingest_laws_on_odd_tables(spark, data_root):
    raw = read_table(spark, str(data_root / "odd"), "candle_pages")
    clean, quarantine = CP.ingest_candles(raw)
    valid, _ = CP.split_valid(raw)
    assert valid.count() + quarantine.count() == raw.count()
    assert clean.count() == valid.select("symbol", "timeframe", "ts").distinct().count()
    assert clean.groupBy("symbol", "timeframe", "ts").count().where("count > 1").count() == 0


def test_merge_batches_earlier_run_wins(spark):
    rows = [
        (1, 20, "A/B", "1m", 1, T0 + dt.timedelta(hours=2), [MS, 1.0, 2.0, 0.5, 9.9, 1.0]),
        (2, 21, "A/B", "1m", 1, T0, [MS, 1.0, 2.0, 0.5, 1.1, 1.0]),
        (3, 20, "A/B", "1m", 1, T0 + dt.timedelta(hours=2), [MS + 60_000, 1.0, 2.0, 0.5, 1.2, 1.0]),
    ]
    merged = CP.merge_batches(pages(spark, rows)).orderBy("ts").collect()
    assert [(r["close"], r["source_fetch_id"]) for r in merged] == [(1.1, 21), (1.2, 20)]


def test_candle_csv_round_trip(spark, tmp_path, tiny):
    candles = CP.clean_candles(read_table(spark, tiny, "candle_pages"))
    folder = str(tmp_path / "csv")
    write_candle_csv(candles, folder, files=3)
    back = read_candle_files(spark, folder)
    assert back.exceptAll(candles.select(*back.columns)).count() == 0
    assert candles.select(*back.columns).exceptAll(back).count() == 0
    with pytest.raises(FileNotFoundError):
        read_candle_files(spark, str(tmp_path / "missing"))
