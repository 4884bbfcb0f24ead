"""Replaced inputs, strict numbers, deep bodies and other cases that once gave wrong results."""

from __future__ import annotations

import datetime as dt
import shutil
from candela.plans import candles as CA
from candela.plans import indicators as IN
from candela.plans import training as TR
from candela.sources.tables import SCHEMAS


def test_replaced_table_is_read_anew(spark, tiny, data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copyfile(f"{tiny}/candle_pages.parquet", folder / "candle_pages.parquet")
    first = IN.sma(spark, str(folder)).count()
    shutil.copyfile(data_root / "sf0.01" / "candle_pages.parquet", folder / "candle_pages.parquet")
    spark.catalog.clearCache()
    assert IN.sma(spark, str(folder)).count() == CA.ingest_candle_pages(spark, str(folder)).count() > first


def test_cached_candles_keep_series_apart(spark):
    assert CA._entry_name("A/B", "1m", "x", "y") != CA._entry_name("A-B", "1m", "x", "y")


def test_every_compact_training_row_is_used(spark, tiny):
    prepared = TR.compact_prepared(spark, tiny).where("split = 'train'").count()
    assert TR.training_summary(spark, tiny).first()["n_samples"] == prepared


def test_numeric_symbols_stay_text(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, 1, "000001", "1m", 0, dt.datetime(2026, 2, 2), [1.77e12, 1.0, 2.0, 0.5, 1.5, 3.0])], SCHEMAS["candle_pages"]
    )
    pages.write.parquet(f"{tmp_path}/candle_pages.parquet")
    assert [r["symbol"] for r in CA.ingest_candle_pages(spark, str(tmp_path)).collect()] == ["000001"]
