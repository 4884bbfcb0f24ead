"""Indicators against values worked out row by row, and blocked against unblocked runs."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from candela.operators import indicators as I
from helpers import random_series, to_spark

N = 1500


def one_row(bars: list[dict], i: int) -> dict[str, float]:
    """Every full-profile value of bar ``i`` worked out from the bars up to it; what is undefined is left out."""
    bar, past = bars[i], bars[: i + 1]
    close, volume = bar["close"], bar["volume"]
    last = lambda n, of="close": [b[of] for b in past[-n:]] if len(past) >= n else None

    def faded(values, span):
        weights = [((span - 1) / (span + 1)) ** age for age in range(len(values))]
        return sum(w * x for w, x in zip(weights, reversed(values))) / sum(weights)

    def balance(moves, n):
        """Share of upward moves among all of the last ``n``, in percent."""
        recent = moves[-n:]
        return 100 * sum(m for m in recent if m > 0) / sum(abs(m) for m in recent)

    found = {"price_range": (bar["high"] - bar["low"]) / close, "spread_ratio": (bar["high"] - bar["low"]) / close, "bid_ask_spread": bar["high"] - bar["low"]}
    found |= {f"price_change_{k}": (close - bars[i - k]["close"]) / bars[i - k]["close"] for k in (1, 5, 15, 30) if i >= k}
    if i:
        found["volume_change"] = (volume - bars[i - 1]["volume"]) / bars[i - 1]["volume"]
    found |= {f"sma_{n}": statistics.fmean(last(n)) for n in (5, 10, 20, 50) if last(n)}
    found |= {f"volatility_{n}": statistics.stdev(last(n)) for n in (10, 20) if last(n)}
    closes = [b["close"] for b in past]
    found |= {f"ema_{n}": faded(closes, n) for n in (5, 10, 20)}
    found["vwap"] = sum(b["close"] * b["volume"] for b in past) / sum(b["volume"] for b in past)
    if last(10):
        found["volume_sma_10"] = statistics.fmean(last(10, "volume"))
        found["volume_ratio"] = volume / found["volume_sma_10"]
    for name, base in (("price_sma_5_ratio", "sma_5"), ("price_sma_20_ratio", "sma_20"), ("price_ema_10_ratio", "ema_10"), ("price_vwap_ratio", "vwap")):
        if base in found:
            found[name] = close / found[base]
    steps = [0.0] + [y - x for x, y in zip(closes, closes[1:])]
    found |= {f"rsi_{n}": balance(steps, n) for n in (7, 14) if last(n)}
    lines = [faded(closes[: k + 1], 12) - faded(closes[: k + 1], 26) for k in range(max(0, i - 200), i + 1)]
    found |= {"macd": lines[-1], "macd_signal": faded(lines, 9), "macd_histogram": lines[-1] - faded(lines, 9)}
    found["bb_position"] = 0.5
    if last(20):
        centre, reach = found["sma_20"], 2 * found["volatility_20"]
        found |= {"bb_upper": centre + reach, "bb_lower": centre - reach, "bb_width": 2 * reach / centre, "bb_position": 0.5 + (close - centre) / (2 * reach)}
        floor, roof = min(last(20, "low")), max(last(20, "high"))
        found |= {"support_level": floor, "resistance_level": roof, "support_distance": 1 - floor / close, "resistance_distance": roof / close - 1}

    def height(k):
        """Where bar ``k`` closes in the range of its last 14 bars, from 0 to 1."""
        span = bars[k - 13 : k + 1]
        low, high = min(b["low"] for b in span), max(b["high"] for b in span)
        return (bars[k]["close"] - low) / (high - low)

    if last(14):
        found |= {"stoch_k": 100 * height(i), "williams_r": 100 * height(i) - 100}
        reached = [(b["high"], b["low"], *([bars[k - 1]["close"]] if k else [])) for k, b in list(enumerate(past))[-14:]]
        found["atr"] = statistics.fmean(max(x) - min(x) for x in reached)
        typical = [(b["high"] + b["low"] + b["close"]) / 3 for b in past]
        signs = [0] + [(y > x) - (y < x) for x, y in zip(typical, typical[1:])]
        found["mfi"] = balance([s * t * b["volume"] for s, t, b in zip(signs, typical, past)], 14)
    if i >= 15:
        found["stoch_d"] = 100 * statistics.fmean(height(k) for k in (i - 2, i - 1, i))
    hour, day = bar["ts"].hour, bar["ts"].weekday()
    turn = lambda part: (math.sin(2 * math.pi * part), math.cos(2 * math.pi * part))
    found |= {"hour": hour, "day_of_week": day, "is_weekend": int(day in (5, 6))}
    found |= dict(zip(("hour_sin", "hour_cos", "dow_sin", "dow_cos"), turn(hour / 24) + turn(day / 7)))
    return found


@pytest.fixture(scope="module")
def series():
    return random_series(N, seed=3, gap_every=97)


@pytest.fixture(scope="module")
def full(spark, series):
    shuffled = series.sample(frac=1.0, random_state=1)
    got = I.features(to_spark(spark, shuffled), "full", block_rows=400).toPandas()
    return got.sort_values("ts").reset_index(drop=True)


def test_full_profile_columns_in_model_order(full):
    assert list(full.columns) == ["symbol", "timeframe", "ts", *I.PRICES, *I.FULL_FEATURES]
    assert len(I.FULL_FEATURES) == 49
    assert len(I.model_inputs("full")) == 54


@pytest.mark.parametrize("i", [0, 3, 12, 13, 15, 19, 48, 49, 399, 400, 801, N - 1])
def test_every_full_feature_of_a_row(full, series, i):
    want = one_row(series.to_dict("records"), i)
    for name in I.FULL_FEATURES:
        got = full[name][i]
        assert (name in want) != bool(pd.isna(got)), name
        if name in want:
            assert got == pytest.approx(want[name], rel=1e-7, abs=1e-7), name


def test_warm_up_rows(full):
    assert full["sma_50"].isna().sum() == 49
    assert full["rsi_14"].isna().sum() == 14 - 1
    assert full["stoch_d"].isna().sum() == 15
    assert full["ema_5"].notna().all()


def test_blocks_do_not_change_results(spark, series):
    df = to_spark(spark, series)
    small = I.features(df, "compact", block_rows=700).toPandas().sort_values("ts").reset_index(drop=True)
    whole = I.features(df, "compact", block_rows=10**9).toPandas().sort_values("ts").reset_index(drop=True)
    for name in I.COMPACT_FEATURES:
        a, b = small[name].to_numpy(dtype="float64"), whole[name].to_numpy(dtype="float64")
        assert np.array_equal(np.isnan(a), np.isnan(b)), name
        np.testing.assert_allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-12, atol=1e-12)


def test_compact_profile_differences(spark):
    pdf = random_series(300, seed=11)
    got = I.features(to_spark(spark, pdf), "compact").toPandas().sort_values("ts").reset_index(drop=True)
    assert len(I.COMPACT_FEATURES) == 27
    c, v = pdf["close"], pdf["volume"]
    np.testing.assert_allclose(got["volume_ratio"][19:], (v / v.rolling(20).mean())[19:], rtol=1e-9)
    mid, sd = c.rolling(20).mean(), c.rolling(20).std()
    np.testing.assert_allclose(got["bb_width"][19:], (4 * sd)[19:], rtol=1e-9)
    assert got["bb_position"][:19].isna().all()


def test_zero_volume_gives_infinity_not_error(spark):
    pdf = random_series(60, seed=5, zero_volume_every=10)
    got = I.features(to_spark(spark, pdf), "full").toPandas().sort_values("ts").reset_index(drop=True)
    assert np.isinf(got["volume_change"]).sum() > 0
    assert not got["volume_change"].isin([np.nan]).all()


def test_series_are_independent(spark):
    a = random_series(200, seed=1, symbol="AAA/USDQ")
    b = random_series(150, seed=2, symbol="BBB/USDQ")
    both = I.features(to_spark(spark, pd.concat([a, b])), "full", block_rows=60).toPandas()
    alone = I.features(to_spark(spark, b), "full").toPandas()
    mine = both[both["symbol"] == "BBB/USDQ"].sort_values("ts").reset_index(drop=True)
    alone = alone.sort_values("ts").reset_index(drop=True)
    pd.testing.assert_frame_equal(mine, alone, check_exact=False, rtol=1e-12)


def test_hot_pair_does_not_depend_on_blocks(spark, tiny):
    from candela.plans.indicators import hot_pair_features

    small = hot_pair_features(spark, tiny, block_rows=120).toPandas().sort_values("ts").reset_index(drop=True)
    whole = hot_pair_features(spark, tiny, block_rows=10**9).toPandas().sort_values("ts").reset_index(drop=True)
    assert len(small) == len(whole) > 120
    pd.testing.assert_frame_equal(small, whole, check_exact=False, rtol=1e-12, atol=1e-12)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_averages_of_many_short_blocks_survive_filters_and_sums(spark):
    """The averages depend on row order, which neither a filter nor an aggregate above them may undo."""
    bars = pd.concat([random_series(900, seed=k, symbol=f"S{k}") for k in range(5)])
    rows = I.indicator_table(to_spark(spark, bars.sample(frac=1, random_state=1)), ["ema_5", "macd"], block_rows=1)
    for symbol, own in bars.groupby("symbol"):
        expected = own.sort_values("ts")["close"].ewm(span=5).mean()
        one = rows.where(rows["symbol"] == symbol)
        assert one.groupBy().sum("ema_5").first()[0] == pytest.approx(expected.sum())
        assert one.orderBy("ts", ascending=False).first()["ema_5"] == pytest.approx(expected.iloc[-1])


def test_columns_of_single_rows_need_no_shuffle(spark):
    bars = to_spark(spark, random_series(50, seed=1))
    for names in (["price_range"], ["bid_ask_spread", "spread_ratio"], ["hour", "is_weekend"], ["hour_sin", "dow_cos"]):
        assert "hashpartitioning" not in plan_of(I.indicator_table(bars, names))
