"""Model-ready tables: the two preparation profiles and their audits.

``full`` (command-line preparation): 54 inputs; drop incomplete rows, then
label by percent change over the kept rows and drop the tail.  ``compact``
(staged preparation): 32 inputs; label by price level and drop the tail,
then drop incomplete rows and split by time.  The stage order differs on
purpose and changes which rows a label can see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.arith import is_infinite
from candela.operators import indicators as I
from candela.operators import labels as L
from candela.operators import series as S
from candela.operators.split import train_rows

KEYS = ("symbol", "timeframe")
KEY_COLUMNS = ("symbol", "timeframe", "ts")
N_INPUTS = {"full": 54, "compact": 32}


def complete(inputs: Sequence[str]):
    """True when none of ``inputs`` is null (infinities count as values)."""
    cond = F.lit(True)
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return cond


def finite(inputs: Sequence[str]):
    cond = F.lit(True)
    for c in inputs:
        cond = cond & ~is_infinite(F.col(c))
    return cond


def drop_incomplete(rows: DataFrame, inputs: Sequence[str], *, finite_only: bool = False) -> DataFrame:
    """Rows with every input present; with ``finite_only`` also without infinities."""
    cond = complete(inputs)
    if finite_only:
        cond = cond & finite(inputs)
    return rows.where(cond)


def label_compact(
    candles: DataFrame,
    *,
    horizon: int = 30,
    threshold: float = 0.5,
    keys: Sequence[str] = KEYS,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Compact features and level labels in one block pass, tail dropped, nulls kept."""
    L._check_horizon(horizon)
    inputs = I.model_inputs("compact")

    def label(df, ctx):
        return L.keep_rows_ahead(
            df.withColumn("target", L.first_touch_level(ctx.w, horizon, threshold)), ctx.w, horizon
        )

    d = I.with_indicators(
        candles, I.COMPACT_FEATURES, keys=keys, profile="compact", block_rows=block_rows, fwd=horizon, extra=label
    )
    return S.home_rows(d).select(*keys, "ts", *inputs, "target")


def compact_summary(labelled: DataFrame, *, keys: Sequence[str] = KEYS, test_size: float = 0.3) -> DataFrame:
    """Row counts through compact preparation, per series, from one aggregate.

    The split sizes follow from the kept count, so no second pass is needed.
    """
    inputs = I.model_inputs("compact")
    counts = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(complete(inputs)).alias("rows_after")
    )
    train = train_rows(F.col("rows_after"), test_size)
    return counts.select(
        *keys,
        "rows_before",
        "rows_after",
        train.alias("train_rows"),
        (F.col("rows_after") - train).alias("test_rows"),
        F.lit(N_INPUTS["compact"]).cast("int").alias("n_features"),
    )


def label_distribution(rows: DataFrame, *, keys: Sequence[str] = KEYS) -> DataFrame:
    """Label counts per series; absent labels give no row."""
    return rows.groupBy(*keys, "target").agg(F.count(F.lit(1)).alias("rows"))


def class_weights(train: DataFrame, label: str = "target") -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` over the classes present.

    The totals are taken over the per-class counts, a table of at most one
    row per class.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything).cast("double")
    k = F.count(F.lit(1)).over(everything).cast("double")
    return counts.select(
        F.col(label).alias("target"), "rows", (n / (k * F.col("rows").cast("double"))).alias("weight")
    )


def infinite_audit(rows: DataFrame, inputs: Sequence[str], *, min_count: int = 2) -> DataFrame:
    """Per input column, rows holding +/- infinity; only columns with at least ``min_count``."""
    counts = rows.agg(*[F.count_if(is_infinite(F.col(c))).alias(c) for c in inputs])
    long = counts.unpivot([], list(inputs), "column", "infinite")
    return long.where(F.col("infinite") >= min_count).select("column", F.col("infinite").cast("long"))


def feature_columns(table: DataFrame, exclude: Sequence[str] = (*KEY_COLUMNS, "split")) -> list[str]:
    """Model inputs of a labelled table: every column but the label, keys and split, in order."""
    if "target" not in table.columns:
        raise ValueError("the table has no 'target' column")
    return [c for c in table.columns if c != "target" and c not in exclude]


def features_and_target(table: DataFrame):
    """(ordered input names, input columns, label column) of a labelled table."""
    names = feature_columns(table)
    return names, table.select(*names), table.select("target")
