"""Replaceable stages of the two preparation-and-training flows.

A flow is six stages, each a plain function: a source of candles, an
enricher that adds indicator columns, a cleaner that removes rows with
missing inputs, a labeller that adds ``target``, a splitter that adds
``split``, and a trainer that fits named models on the train rows.  The
full flow cleans before labelling, the compact flow after.  Every stage but the trainer is ``DataFrame -> DataFrame``, so
the flow is one lazy plan chained with ``DataFrame.transform`` up to the
split, which is written once before fitting.  Swap any stage to change one
step and keep the rest; ``FULL`` and ``COMPACT`` are the two built-in flows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from candela.functions.arith import div
from candela.models import training as T
from candela.operators import dataset as D
from candela.operators import indicators as I
from candela.operators import labels as L
from candela.operators import metrics as M
from candela.operators import series as S
from candela.operators.split import out_of_time_split
from candela.plans.candles import bars_from_trades, candles
from candela.session import job_dir
from candela.sources.files import write_report

Source = Callable[[SparkSession, str], DataFrame]
Step = Callable[[DataFrame], DataFrame]
Trainer = Callable[[DataFrame, Sequence[str]], dict[str, PipelineModel]]


@dataclass(frozen=True)
class Flow:
    source: Source
    enrich: Step
    clean: Step
    label: Step
    split: Step
    train: Trainer
    inputs: tuple[str, ...]
    clean_first: bool


def complete_rows(profile: str) -> Step:
    return lambda rows: rows.where(D.complete(I.model_inputs(profile)))


def forests(preset: str) -> Trainer:
    def train(rows: DataFrame, inputs: Sequence[str]) -> dict[str, PipelineModel]:
        return {f"forest_{preset}": T.fit_preset(T.finite_rows(rows, inputs), inputs, preset)}

    return train


FULL = Flow(
    source=candles,
    enrich=lambda df: I.features(df, "full"),
    clean=complete_rows("full"),
    label=lambda df: L.label_pct_then_trim(df, horizon=30, threshold=0.5),
    split=lambda df: out_of_time_split(df, test_size=0.3),
    train=forests("command_line"),
    inputs=tuple(I.model_inputs("full")),
    clean_first=True,
)

COMPACT = Flow(
    source=candles,
    enrich=lambda df: I.features(df, "compact"),
    clean=complete_rows("compact"),
    label=lambda df: L.label_level(df, horizon=30, threshold=0.5),
    split=lambda df: out_of_time_split(df, test_size=0.3),
    train=forests("staged"),
    inputs=tuple(I.model_inputs("compact")),
    clean_first=False,
)


def prepared(spark: SparkSession, tables_dir: str, flow: Flow) -> DataFrame:
    """Source, enrich, clean and label (in the flow's order) and split, as one lazy plan."""
    rows = flow.source(spark, tables_dir).transform(flow.enrich)
    steps = (flow.clean, flow.label) if flow.clean_first else (flow.label, flow.clean)
    for step in steps:
        rows = rows.transform(step)
    return rows.transform(flow.split)


def run(spark: SparkSession, tables_dir: str, flow: Flow) -> DataFrame:
    """Prepare, write the split once, fit the trainer's models, and report test accuracy per model."""
    out = job_dir(spark, "stages", tables_dir)
    prepared(spark, tables_dir, flow).write.partitionBy("split").parquet(f"{out}/prepared")
    table = spark.read.parquet(f"{out}/prepared")
    models = flow.train(table.where(F.col("split") == "train"), list(flow.inputs))
    reports = []
    for name, model in models.items():
        scored = T.predict(model, T.finite_rows(table.where(F.col("split") == "test"), flow.inputs))
        counts = M.pair_counts(
            scored.select(F.lit(name).alias("model"), F.col("target").alias("actual"), F.col("prediction").alias("predicted")),
            model="model",
        )
        reports.append(M.accuracy(counts, model="model"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def with_stage(flow: Flow, **stages) -> Flow:
    """A copy of ``flow`` with the named stages replaced."""
    return replace(flow, **stages)


@dataclass(frozen=True)
class Stages:
    """Five stages of a training job over rows of any kind; each may be replaced alone.

    ``source`` gives the rows, ``features`` adds the ``inputs``, ``target`` adds the label and may drop
    rows, ``split`` adds 'train' or 'test' as ``split``, and ``train`` fits a model on the train rows.
    """

    source: Source
    features: Step
    target: Step
    split: Step
    train: Callable[[DataFrame, Sequence[str]], PipelineModel]
    inputs: tuple[str, ...]


def _series(rows: DataFrame, columns: Callable[[WindowSpec], dict[str, Column]]) -> DataFrame:
    """Add columns that look one row back or ahead in each symbol's series."""
    placed = S.blocked(rows, ["symbol"], back=1, fwd=1)
    return S.home_rows(placed.withColumns(columns(S.block_window(["symbol"]))))


def bar_features(bars: DataFrame) -> DataFrame:
    """Change of the close from the bar before, and mean quantity of a trade."""
    change = lambda w: {"price_change": div(F.col("close"), F.lag("close").over(w)) - 1}
    return _series(bars, change).withColumn("trade_size", div(F.col("volume"), F.col("trades")))


def next_direction(bars: DataFrame) -> DataFrame:
    """Label 1 before a higher close, 0 before a lower and 2 before an equal one.

    A series' first and last bars and bars with an input that is not finite are dropped.
    """
    labelled = _series(bars, lambda w: {"_before": F.lag("close").over(w), "_next": F.lead("close").over(w)})
    target = F.when(F.col("_next") > F.col("close"), 1).when(F.col("_next") < F.col("close"), 0).otherwise(2)
    kept = labelled.where(F.col("_before").isNotNull() & F.col("_next").isNotNull()).withColumn("target", target)
    return T.finite_rows(kept.dropna(subset=list(BARS.inputs)), BARS.inputs).drop("_before", "_next")


def whole_days(test_size: float = 0.3) -> Step:
    """Split all series between two UTC days, so that the earliest share of the days trains."""

    def split(rows: DataFrame) -> DataFrame:
        day = F.to_date("ts")
        days = [r["day"] for r in rows.select(day.alias("day")).distinct().orderBy("day").collect()]
        train = int(len(days) * (1 - test_size))
        is_train = day <= F.lit(days[train - 1]) if train else F.lit(False)
        return rows.withColumn("split", F.when(is_train, "train").otherwise("test"))

    return split


BARS = Stages(
    source=lambda spark, tables_dir: bars_from_trades(spark, tables_dir, "5 minutes"),
    features=bar_features,
    target=next_direction,
    split=whole_days(),
    train=lambda rows, inputs: T.fit(rows, inputs, T.logistic(100)),
    inputs=("price_change", "trade_size"),
)


def train_custom_stages(spark: SparkSession, tables_dir: str, stages: Stages = BARS) -> DataFrame:
    """Run five stages and return their rows with ``predicted``, null where no row trains.

    Writes accuracy and classification report of the test rows.
    """
    out = job_dir(spark, "train_custom_stages", tables_dir)
    labelled = stages.source(spark, tables_dir).transform(stages.features).transform(stages.target)
    labelled.write.parquet(f"{out}/labelled")
    table = spark.read.parquet(f"{out}/labelled").transform(stages.split)
    train = table.where(F.col("split") == "train")
    if train.isEmpty():
        scored = table.withColumn("predicted", F.lit(None).cast("int"))
    else:
        scored = T.predict(stages.train(train, list(stages.inputs)), table).withColumnRenamed("prediction", "predicted")
    columns = [c for c in ("symbol", "timeframe", "ts") if c in table.columns]
    scored.select(*columns, *stages.inputs, "target", "split", "predicted").write.parquet(f"{out}/predictions")
    found = spark.read.parquet(f"{out}/predictions")
    tested = found.where((F.col("split") == "test") & F.col("predicted").isNotNull())
    counts = M.pair_counts(tested.select(F.lit(0).alias("model_id"), F.col("target").alias("actual"), "predicted"))
    write_report(spark, M.accuracy(counts).drop("model_id"), f"{out}/accuracy")
    write_report(spark, M.classification_report(M.confusion_cells(counts)).drop("model_id"), f"{out}/report")
    return found
