"""Barrier labels and the time split against brute-force Python versions."""

from __future__ import annotations

import numpy as np
import pytest

from candela.operators import labels as L
from candela.operators.split import chronological_index, out_of_time_split
from helpers import random_series, to_spark


def brute_pct(close, h, t):
    out = []
    for i, c in enumerate(close):
        up = down = None
        for j in range(i, min(i + h, len(close))):
            change = (close[j] - c) / c * 100
            if up is None and change >= t:
                up = j
            if down is None and change <= -t:
                down = j
        if up is not None and (down is None or up < down):
            out.append(1)
        elif down is not None and (up is None or down < up):
            out.append(0)
        else:
            out.append(2)
    return out


def brute_level(close, h, t):
    out = []
    for i, c in enumerate(close[: len(close) - h]):
        up = down = None
        for j in range(i + 1, i + h + 1):
            if up is None and close[j] >= c * (1 + t / 100):
                up = j
            if down is None and close[j] <= c * (1 - t / 100):
                down = j
        if up is not None and (down is None or up < down):
            out.append(1)
        elif down is not None:
            out.append(0)
        else:
            out.append(2)
    return out


@pytest.mark.parametrize("block_rows", [45, 10**6])
def test_pct_label_matches_brute_force(spark, block_rows):
    pdf = random_series(400, seed=21)
    got = L.label_pct(to_spark(spark, pdf), horizon=12, threshold=0.3, block_rows=block_rows)
    got = got.orderBy("ts").select("target").toPandas()["target"].tolist()
    assert got == brute_pct(pdf["close"].tolist(), 12, 0.3)


@pytest.mark.parametrize("block_rows", [45, 10**6])
def test_level_label_matches_brute_force(spark, block_rows):
    pdf = random_series(400, seed=22)
    got = L.label_level(to_spark(spark, pdf), horizon=12, threshold=0.3, block_rows=block_rows)
    got = got.orderBy("ts").select("target").toPandas()["target"].tolist()
    assert got == brute_level(pdf["close"].tolist(), 12, 0.3)


def test_flat_series_is_neither(spark):
    pdf = random_series(50, seed=1)
    pdf["close"] = 10.0
    got = L.label_pct(to_spark(spark, pdf), horizon=5).select("target").distinct().collect()
    assert [r[0] for r in got] == [2]


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError):
        L.trim_horizon(to_spark(spark, random_series(10)), horizon=0)


def test_trim_drops_last_rows_of_every_series(spark):
    import pandas as pd

    pdf = pd.concat([random_series(40, symbol="A/B"), random_series(25, symbol="C/D")])
    got = L.trim_horizon(to_spark(spark, pdf), horizon=7).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in got} == {"A/B": 33, "C/D": 18}


def test_split_cut_in_double_precision(spark):
    pdf = random_series(90, seed=4)
    got = out_of_time_split(to_spark(spark, pdf), test_size=0.3).orderBy("ts").toPandas()
    assert (got["split"] == "train").sum() == int(90 * (1 - 0.3)) == 62
    assert got["split"].tolist() == ["train"] * 62 + ["test"] * 28


@pytest.mark.parametrize("n", [1, 2])
def test_split_of_tiny_series(spark, n):
    got = out_of_time_split(to_spark(spark, random_series(n)), test_size=0.3).orderBy("ts").toPandas()
    assert got["split"].tolist() == (["test"] if n == 1 else ["train", "test"])


def test_positions_across_day_buckets_and_partitions(spark):
    pdf = random_series(3000, seed=9, gap_every=50)  # spans several days
    got = chronological_index(to_spark(spark, pdf.sample(frac=1.0, random_state=3), partitions=7))
    got = got.orderBy("ts").select("pos").toPandas()["pos"].to_numpy()
    assert np.array_equal(got, np.arange(1, 3001))


def test_label_sweep_equals_single_labels(spark):
    pdf = random_series(300, seed=31)
    df = to_spark(spark, pdf)
    sweep = L.level_labels_sweep(df, [5, 12], [0.2, 0.4], block_rows=40).toPandas()
    closes = pdf["close"].tolist()
    for h in (5, 12):
        for t in (0.2, 0.4):
            got = sweep[(sweep["horizon"] == h) & (sweep["threshold"] == t)].sort_values("ts")["target"].tolist()
            assert got == brute_level(closes, h, t)
