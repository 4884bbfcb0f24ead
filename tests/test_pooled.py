"""The shared cut, its gap and the search for forest settings."""

from __future__ import annotations

import pandas as pd
import pytest
from helpers import random_series, to_spark
from pyspark.sql import functions as F

from candela.operators.split import shared_cut_split, times_at
from candela.plans.candles import candles
from candela.plans.training import compact_prepared


def split_by_hand(rows: list[tuple], series: dict, cut, horizon: int) -> dict:
    """Split of each (symbol, timeframe, ts), by looking at the candles after it."""
    found = {}
    for symbol, timeframe, ts in rows:
        after = [t for t in series[symbol, timeframe] if t > ts][:horizon]
        found[symbol, timeframe, ts] = "test" if ts >= cut else "gap" if any(t >= cut for t in after) else "train"
    return found


def test_gap_ends_where_labels_stay_before_the_cut(spark):
    table = pd.concat([random_series(90, gap_every=7), random_series(60, symbol="B"), random_series(20, symbol="ends early")])
    rows = to_spark(spark, table)
    place = int(len(table) * 0.7)
    assert times_at(rows, [0, place, len(table) - 1]) == [int(t.timestamp() * 1e6) for t in table["ts"].sort_values().iloc[[0, place, len(table) - 1]]]
    cut = times_at(rows, [place])[0]
    found = shared_cut_split(rows, rows, cut, 10).withColumn("ts", F.unix_micros("ts")).collect()
    keys = [(r["symbol"], r["timeframe"], r["ts"]) for r in found]
    series = {}
    for symbol, timeframe, ts in sorted(keys):
        series.setdefault((symbol, timeframe), []).append(ts)
    expected = split_by_hand(keys, series, cut, 10)
    assert {k: r["split"] for k, r in zip(keys, found)} == expected and set(expected.values()) == {"train", "gap", "test"}
    with pytest.raises(IndexError):
        times_at(rows, [len(table)])
