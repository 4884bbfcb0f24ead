"""Flows with replaced stages: a custom source, labeller and trainer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.models import training as T
from candela.plans import candles as CA
from candela.plans import stages as ST
from helpers import random_series, to_spark


def test_flow_with_custom_stages(spark):
    def source(spark_, tables_dir):
        return to_spark(spark_, random_series(1200, seed=8))

    def next_bar_up(rows):
        w = Window.partitionBy("symbol", "timeframe").orderBy("ts")
        with_next = rows.withColumn("_next", F.lead("close").over(w)).where(F.col("_next").isNotNull())
        return with_next.withColumn("target", (F.col("_next") > F.col("close")).cast("int")).drop("_next")

    def logistic(rows, inputs):
        return {"logistic": T.fit(T.finite_rows(rows, inputs), inputs, T.logistic(50))}

    flow = ST.with_stage(ST.COMPACT, source=source, label=next_bar_up, train=logistic)
    table = ST.prepared(spark, "unused", flow)
    assert {r[0] for r in table.select("target").distinct().collect()} <= {0, 1}
    assert table.where("split = 'train'").count() == int((1199 - 49) * 0.7)  # 49 warm-up rows removed
    report = ST.run(spark, "unused", flow).collect()
    assert [r["model"] for r in report] == ["logistic"]
    assert 0.0 <= report[0]["accuracy"] <= 1.0 and report[0]["samples"] > 0


def test_each_of_five_stages_can_be_replaced(spark, tiny):
    found = ST.train_custom_stages(spark, tiny).collect()
    bars = {}
    for r in CA.bars_from_trades(spark, tiny, "5 minutes").orderBy("symbol", "ts").collect():
        bars.setdefault(r["symbol"], []).append(r)
    expected = {}
    for symbol, rows in bars.items():
        for before, bar, after in zip(rows, rows[1:], rows[2:]):
            target = 1 if after["close"] > bar["close"] else 0 if after["close"] < bar["close"] else 2
            expected[symbol, bar["ts"]] = (bar["close"] / before["close"] - 1, bar["volume"] / bar["trades"], target)
    assert {(r["symbol"], r["ts"]): (r["price_change"], r["trade_size"], r["target"]) for r in found} == expected
    days = sorted({r["ts"].date() for r in found})
    trained = set(days[: int(len(days) * (1 - 0.3))])
    assert all((r["split"] == "train") == (r["ts"].date() in trained) for r in found)
    assert {r["predicted"] for r in found} <= {r["target"] for r in found if r["split"] == "train"}

    untrained = replace(ST.BARS, split=lambda rows: rows.withColumn("split", F.lit("test")))
    assert ST.train_custom_stages(spark, tiny, untrained).where("predicted is not null").count() == 0
    forest = replace(ST.BARS, train=lambda rows, inputs: T.fit(rows, inputs, T.forest("notebook", trees=2)))
    assert ST.train_custom_stages(spark, tiny, forest).count() == len(found)
