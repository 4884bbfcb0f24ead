"""Missing time ranges, and exits and returns of trades, against plain walks along made-up series."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from helpers import random_series, to_spark
from pyspark.sql import functions as F

from candela.operators import backtest as B

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_trades_exit_at_the_first_level(spark, block_rows):
    table = pd.concat([random_series(120), random_series(80, seed=3, symbol="B")], ignore_index=True)
    table["number"] = table.groupby("symbol").cumcount()
    chosen = table[(table["number"] >= 20) & (table["number"] < 65)].assign(predicted=lambda t: t["number"] % 3)
    candles = to_spark(spark, table.drop(columns="number"))
    signals = spark.createDataFrame(chosen[["symbol", "timeframe", "ts", "predicted"]], "symbol string, timeframe string, ts timestamp, predicted int")
    found = B.trades(B.exits(signals, candles, horizon=10, threshold=0.5, block_rows=block_rows))
    got = {(r["symbol"], r["ts"]): tuple(r)[5:] for r in found.withColumns({"ts": F.unix_seconds("ts"), "exit_ts": F.unix_seconds("exit_ts")}).collect()}
    series = {s: list(zip(t["ts"].map(lambda x: int(x.timestamp())), t["close"])) for s, t in table.groupby("symbol")}
    for row in chosen.itertuples():
        ahead = series[row.symbol][row.number + 1 : row.number + 11]
        when, close = next((x for x in ahead if x[1] >= row.close * 1.005 or x[1] <= row.close * 0.995), ahead[-1])
        position = {1: 1, 0: -1, 2: 0}[row.predicted]
        change = close / row.close - 1
        assert got[row.symbol, int(row.ts.timestamp())] == pytest.approx((when, close, position, change, position * change))
    report = {r["symbol"]: r["trades"] for r in B.returns(found).collect()}
    assert report == {"A" if s == "A" else s: int((chosen[chosen["symbol"] == s]["predicted"] != 2).sum()) for s in series}
