"""Made-up candle series for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def random_series(n: int, seed: int = 7, symbol: str = "AAA/USDQ", timeframe: str = "1m", flat_every: int = 0,
                  zero_volume_every: int = 0, gap_every: int = 0) -> pd.DataFrame:
    """A random walk of n one-minute candles, with optional flat bars, zero volumes and gaps."""
    rng = np.random.default_rng(seed)
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.004, n)))
    open_ = np.concatenate([[close[0]], close[:-1]])
    high = np.maximum(open_, close) * (1 + rng.uniform(0, 0.002, n))
    low = np.minimum(open_, close) * (1 - rng.uniform(0, 0.002, n))
    volume = rng.uniform(1, 50, n)
    minutes = np.arange(n)
    if gap_every:
        minutes = minutes + (minutes // gap_every) * 3
    if flat_every:
        f = np.arange(0, n, flat_every)
        open_[f] = high[f] = low[f] = close[f]
    if zero_volume_every:
        volume[np.arange(0, n, zero_volume_every)] = 0.0
    ts = [START + dt.timedelta(minutes=int(m)) for m in minutes]
    return pd.DataFrame(
        {"symbol": symbol, "timeframe": timeframe, "ts": ts, "open": open_, "high": high, "low": low,
         "close": close, "volume": volume}
    )


CANDLE_SCHEMA = (
    "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double"
)


def to_spark(spark, pdf: pd.DataFrame, partitions: int = 3):
    return spark.createDataFrame(pdf, CANDLE_SCHEMA).repartition(partitions)
