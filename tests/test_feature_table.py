"""Features that follow their candles run by run equal one computation over all of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from helpers import random_series
from pyspark.sql import functions as F

from candela.operators import indicators as I
from candela.sources.feature_table import KEPT, FeatureTable
from candela.sources.tables import SCHEMAS


def test_runs_append_insert_and_repeat(spark, tmp_path):
    rows = random_series(KEPT + 220, zero_volume_every=11)
    rows["number"] = range(len(rows))
    other = random_series(90, seed=2, symbol="B").assign(number=-1)

    def pages(part, run: int):
        """The candles as made-up fetched rows."""
        raw = [[t.timestamp() * 1000, *p] for t, *p in part[["ts", *I.PRICES]].itertuples(index=False)]
        when = rows["ts"].iloc[-1] + np.timedelta64(run, "D")
        return spark.createDataFrame([(run * 10_000 + i, run, s, "1m", 0, when.to_pydatetime(), r) for i, (s, r) in enumerate(zip(part["symbol"], raw))], SCHEMAS["candle_pages"])

    missing = rows["number"] == KEPT + 120  # comes late, before the end of its series
    runs = [rows[(rows["number"] < KEPT + 150) & ~missing], rows[rows["number"] >= KEPT + 140], other, rows[missing]]
    for i, part in enumerate(runs):
        assert FeatureTable(spark, str(tmp_path)).update(pages(part, i), f"run-{i}")
    table = FeatureTable(spark, str(tmp_path))
    assert not table.update(pages(runs[0], 0), "run-0")
    table.update(pages(runs[1].assign(close=1.0), 9), "revised copies")
    assert [(r["rows_added"], r["rows_recomputed"]) for r in table.reports().values()] == [(KEPT + 149, 0), (70, 0), (90, 0), (1, 99), (0, 0)]

    found = table.read().orderBy("symbol", "ts").toPandas()
    whole = I.features(table.candles.read(), "full").orderBy("symbol", "ts").toPandas()
    assert len(found) == len(whole) == len(rows) + 90 and list(found.columns) == list(whole.columns)
    for name in [*I.PRICES, *I.FULL_FEATURES]:
        assert np.allclose(found[name].astype(float), whole[name].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), name
    assert table.read().where(F.isnan("vwap")).count() == 0


def test_waiting_runs_take_one_update_and_are_reported_one_by_one(spark, tmp_path):
    series = random_series(60)
    raw = [[t.timestamp() * 1000, *p] for t, *p in series[["ts", *I.PRICES]].itertuples(index=False)]
    when = series["ts"].iloc[-1].to_pydatetime()

    def pages(runs: dict[int, list]):
        """Made-up fetch runs, one a day, each with the given candles."""
        rows = [(run * 1000 + i, run, "A", "1m", 0, when + dt.timedelta(days=run), r) for run, found in runs.items() for i, r in enumerate(found)]
        return spark.createDataFrame(rows, SCHEMAS["candle_pages"])

    runs = {1: raw[:20] + raw[21:30], 2: raw[28:40], 3: raw[20:21], 4: raw[:40], 5: raw[45:], 6: raw[40:45] + raw[50:55]}
    table = FeatureTable(spark, str(tmp_path))
    table.candles.merge(pages({run: runs[run] for run in (1, 2, 3)}), "up-to-run-3")  # as if a call had stopped here
    assert table.apply_all(pages(runs)) == [1, 2, 3, 4, 5, 6] and table.apply_all(pages(runs)) == []
    assert [run for _, _, run in table.commits()] == ["up-to-run-3", "up-to-run-6"]

    reports = [tuple(r) for r in table.run_reports().orderBy("fetch_id").collect()]
    assert reports == [(1, 29, 0), (2, 10, 0), (3, 1, 19), (4, 0, 0), (5, 15, 0), (6, 5, 15)]
    found = table.read().orderBy("ts").toPandas()
    whole = I.features(table.candles.read(), "full").orderBy("ts").toPandas()
    assert len(found) == len(whole) == 60
    for name in [*I.PRICES, *I.FULL_FEATURES]:
        assert np.allclose(found[name].astype(float), whole[name].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), name
