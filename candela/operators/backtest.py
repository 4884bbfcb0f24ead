"""Trades that follow predicted directions, with exits at price levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.arith import div
from candela.operators import series as S


def exits(signals: DataFrame, candles: DataFrame, *, horizon: int, threshold: float, keys: Sequence[str] = ("symbol", "timeframe"), block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``close, exit_ts, exit_close`` to signals: where a position opened at their candle ends.

    That is the first of the next ``horizon`` candles whose close is ``threshold`` percent or more
    above or below, else the last of them.  Candles before a series' first signal are not looked at.
    """
    keys = list(keys)
    began = signals.groupBy(*keys).agg(F.min("ts").alias("_first"))
    later = candles.select(*keys, "ts", "close").join(began, keys).where(F.col("ts") >= F.col("_first")).drop("_first")
    placed = S.blocked(later, keys, back=0, fwd=horizon, block_rows=block_rows)
    ahead = F.collect_list(F.struct("ts", "close")).over(S.block_window(keys).rowsBetween(1, horizon))
    rows = S.home_rows(placed.withColumn("_ahead", ahead))
    up, down = (F.col("close") * (F.lit(1.0) + F.lit(sign * float(threshold)) / 100) for sign in (1, -1))
    rows = rows.withColumns({"_up": up, "_down": down})
    hit = F.filter("_ahead", lambda x: (x["close"] >= F.col("_up")) | (x["close"] <= F.col("_down")))
    rows = rows.withColumn("_exit", F.coalesce(F.get(hit, 0), F.try_element_at("_ahead", F.lit(-1))))
    return signals.join(rows.select(*keys, "ts", "close", F.col("_exit.ts").alias("exit_ts"), F.col("_exit.close").alias("exit_close")), [*keys, "ts"])


def trades(exited: DataFrame) -> DataFrame:
    """Add ``position`` (1 for a predicted rise, -1 for a fall, else 0), ``price_return`` and ``trade_return``."""
    position = F.when(F.col("predicted") == 1, 1).when(F.col("predicted") == 0, -1).otherwise(0)
    earned = F.when(F.col("position") == 0, 0.0).otherwise(F.col("position") * F.col("price_return"))
    return exited.withColumns({"position": position, "price_return": div(F.col("exit_close"), F.col("close")) - 1}).withColumn("trade_return", earned)


def returns(traded: DataFrame, *, keys: Sequence[str] = ("symbol", "timeframe")) -> DataFrame:
    """Per series: number of trades, share with a positive return, and mean return."""
    gain = F.col("trade_return")
    return traded.where(F.col("position") != 0).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"), F.avg((gain > 0).cast("double")).alias("positive_share"), F.avg(gain).alias("mean_return")
    )
