"""Trading the compact model's predictions over its test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import backtest as B
from candela.plans.candles import candles
from candela.plans.training import KEYS, prediction_table
from candela.session import job_dir
from candela.sources.files import write_report


def backtest_signals(spark: SparkSession, tables_dir: str, horizon: int = 30, threshold: float = 0.5) -> DataFrame:
    """One row per test candle: the position that its prediction opens, its exit and its return.

    Positions may overlap and cost nothing.  A report of trades and returns per series is written.
    """
    out = job_dir(spark, "backtest_signals", tables_dir)
    signals = prediction_table(spark, tables_dir).select(*KEYS, "predicted")
    traded = B.trades(B.exits(signals, candles(spark, tables_dir), horizon=horizon, threshold=threshold))
    traded.write.parquet(f"{out}/trades")
    found = spark.read.parquet(f"{out}/trades")
    write_report(spark, B.returns(found), f"{out}/returns")
    return found.select(*KEYS, "predicted", "position", "exit_ts", "exit_close", "price_return", "trade_return")
