"""Random forests and other MLlib classifiers over prepared candle tables.

Three forest presets, all seed 42, mirror the preparation profiles:

* ``staged``: 100 trees, depth 10, at least 2 rows per leaf, square-root
  feature sampling, balanced class weights;
* ``command_line``: 40 trees, unlimited depth (MLlib's maximum, 30);
* ``notebook``: 40 trees, depth 6, at least 10 rows per leaf.

MLlib bins features and draws its own random stream, so fitted forests
match these settings, not another library's trees.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.dataset import class_weights, finite
from candela.operators.joins import broadcast_if_small

SEED = 42
MAX_DEPTH = 30

PRESETS: dict[str, dict] = {
    "staged": {"trees": 100, "max_depth": 10, "min_leaf": 2, "balanced": True},
    "command_line": {"trees": 40, "max_depth": MAX_DEPTH, "min_leaf": 1, "balanced": False},
    "notebook": {"trees": 40, "max_depth": 6, "min_leaf": 10, "balanced": False},
}

LABEL = "target"
WEIGHT = "_weight"


def finite_rows(table: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Rows whose inputs hold no infinity (MLlib refuses infinite features)."""
    return table.where(finite(inputs))


def bounded_values(table: DataFrame, inputs: Sequence[str], largest: float = 1e300) -> DataFrame:
    """Every row, with infinities as the largest finite values: trees only need the order kept."""
    return table.withColumns({c: F.greatest(F.least(F.col(c).cast("double"), F.lit(largest)), F.lit(-largest)) for c in inputs})


def with_balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``n / (k * n_c)`` per row; the weight table has one row per class."""
    w = class_weights(train, label).select(F.col("target").alias(label), F.col("weight").alias(WEIGHT))
    return train.join(broadcast_if_small(w), label)


def forest(preset: str = "staged", **overrides) -> RandomForestClassifier:
    p = {**PRESETS[preset], **overrides}
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="_label",
        numTrees=int(p["trees"]),
        maxDepth=min(int(p["max_depth"] or MAX_DEPTH), MAX_DEPTH),
        minInstancesPerNode=int(p.get("min_leaf", 1)),
        featureSubsetStrategy="sqrt",
        seed=SEED,
    )
    if p.get("balanced"):
        rf.setWeightCol(WEIGHT)
    return rf


def logistic(max_iter: int = 1000) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="_label", maxIter=int(max_iter))


def fit(train: DataFrame, inputs: Sequence[str], classifier, *, balanced: bool = False) -> PipelineModel:
    """Assemble ``inputs`` in order and fit ``classifier`` on the ``target`` label."""
    data = train.withColumn("_label", F.col(LABEL).cast("double"))
    if balanced:
        data = with_balanced_weights(data)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="features"), classifier])
    return pipe.fit(data)


def fit_preset(train: DataFrame, inputs: Sequence[str], preset: str = "staged") -> PipelineModel:
    return fit(train, inputs, forest(preset), balanced=PRESETS[preset]["balanced"])


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Add ``prediction`` (int) and ``probabilities`` (array indexed by class label)."""
    out = model.transform(table)
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probabilities", vector_to_array("probability")
    ).drop("features", "rawPrediction", "probability")


def predict_vectors(model: PipelineModel, table: DataFrame, values: str = "values") -> DataFrame:
    """Score rows that carry their inputs as an array in training order."""
    from pyspark.ml.functions import array_to_vector

    d = table.withColumn("features", array_to_vector(F.col(values)))
    out = classifier_of(model).transform(d)
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probabilities", vector_to_array("probability")
    ).drop("features", "rawPrediction", "probability")


def accuracy_of(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"),
    )


def importances(spark: SparkSession, model: PipelineModel, inputs: Sequence[str], k: int | None = None) -> DataFrame:
    """Inputs ranked by forest importance, ties by name; ``k`` keeps the top k.

    The importance vector has one entry per input, so it is read from the
    fitted model on the driver.
    """
    imp = classifier_of(model).featureImportances.toArray().tolist()
    rows = sorted(zip(inputs, imp), key=lambda t: (-t[1], t[0]))
    if k is not None:
        rows = rows[:k]
    return spark.createDataFrame(
        [(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double"
    )


def hyperparameters(model: PipelineModel) -> dict:
    c = classifier_of(model)
    keep = ("numTrees", "maxDepth", "minInstancesPerNode", "featureSubsetStrategy", "seed", "maxIter", "weightCol")
    out = {}
    for p, v in c.extractParamMap().items():
        if p.name in keep:
            out[p.name] = v
    return out


def training_summary(model: PipelineModel, train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """One row: type, parameters, input and row counts, classes, label distribution, training accuracy."""
    scored = predict(model, train)
    per_label = scored.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(LABEL)).alias("hits")
    )
    info = json.dumps(hyperparameters(model), sort_keys=True, default=str)
    return per_label.agg(
        F.array_sort(F.collect_list(F.col(LABEL).cast("int"))).alias("classes"),
        F.map_from_entries(F.collect_list(F.struct(F.col(LABEL).cast("int"), F.col("n")))).alias("distribution"),
        F.sum("n").cast("long").alias("n_samples"),
        (F.sum("hits") / F.sum("n")).alias("train_accuracy"),
    ).select(
        F.lit(type(classifier_of(model)).__name__.replace("Model", "")).alias("model_type"),
        F.lit(info).alias("params"),
        F.lit(len(inputs)).cast("int").alias("n_features"),
        "n_samples",
        "classes",
        "distribution",
        "train_accuracy",
    )
