"""Training and evaluation jobs on the prepared candle tables.

Prepared tables and fitted bundles are published once per input folder and
reused by the jobs that only read them (scoring, importances, summaries), so
a forest is not refitted for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.models import training as T
from candela.models.store import Bundle, BundleStore, load_bundle, save_bundle
from candela.operators import indicators as I
from candela.operators import metrics as M
from candela.operators.split import out_of_time_split
from candela.plans import datasets as DS
from candela.session import job_dir
from candela.sources.files import published_table, write_json_doc

KEYS = ["symbol", "timeframe", "ts"]
COMPACT_INPUTS = I.model_inputs("compact")
FULL_INPUTS = I.model_inputs("full")


def compact_prepared(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """The compact prepared and split table, built once per input folder."""
    root = job_dir(spark, f"prepared_compact_h{horizon}", tables_dir, fresh=False)
    return published_table(spark, root, lambda: DS.prepared_compact(spark, tables_dir, horizon=horizon))


def full_prepared(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """The full prepared table, built once per input folder."""
    root = job_dir(spark, f"prepared_full_h{horizon}", tables_dir, fresh=False)
    return published_table(spark, root, lambda: DS.prepared_full(spark, tables_dir, horizon=horizon))


def _with_probabilities(scored: DataFrame, classes: int = 3) -> DataFrame:
    return scored.select(
        "*",
        *[F.coalesce(F.get("probabilities", c), F.lit(0.0)).alias(f"predicted_proba_class_{c}") for c in range(classes)],
    )


def fit_compact(spark: SparkSession, tables_dir: str) -> tuple[Bundle, DataFrame, int]:
    """Fit the staged forest on the written compact train files.

    Features and targets are paired back from their files, refusing unmatched
    keys. Every row is used, infinite inputs as very large values.
    """
    out = job_dir(spark, "train_compact_model", tables_dir)
    paths = DS.write_compact_split(spark, compact_prepared(spark, tables_dir), out)
    train = DS.read_split(spark, paths["train_features"], paths["train_targets"])
    # Fitting reads the rows many times, so the files are paired once.
    T.bounded_values(train, COMPACT_INPUTS).write.parquet(f"{out}/train")
    kept = spark.read.parquet(f"{out}/train")
    model = T.fit_preset(kept, COMPACT_INPUTS, "staged")
    dist = {str(r["target"]): r["n"] for r in kept.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    imp = classifier_importances(model)
    meta = {
        "model_type": "RandomForestClassifier",
        "hyperparameters": T.hyperparameters(model),
        "class_distribution": dist,
        "importances": dict(zip(COMPACT_INPUTS, imp)),
    }
    return Bundle(model=model, feature_names=list(COMPACT_INPUTS), metadata=meta), kept, out


def classifier_importances(model) -> list[float]:
    return [float(x) for x in T.classifier_of(model).featureImportances.toArray()]


def compact_store(spark: SparkSession, tables_dir: str) -> BundleStore:
    return BundleStore(spark, job_dir(spark, "compact_model", tables_dir, fresh=False))


def compact_bundle(spark: SparkSession, tables_dir: str) -> Bundle:
    """The latest published compact model, fitted and published when there is none."""
    store = compact_store(spark, tables_dir)
    bundle = store.load_latest()
    if bundle is None:
        bundle, _, _ = fit_compact(spark, tables_dir)
        store.publish(bundle)
    return bundle


def train_compact_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged training: fit the class-balanced forest, publish the bundle, summarise it."""
    bundle, kept, out = fit_compact(spark, tables_dir)
    compact_store(spark, tables_dir).publish(bundle)
    T.importances(spark, bundle.model, COMPACT_INPUTS).write.json(f"{out}/importances")
    summary = T.training_summary(bundle.model, kept, COMPACT_INPUTS)
    return summary.select("model_type", "n_features", "n_samples", "classes", "train_accuracy")


def _test_rows(spark, tables_dir) -> DataFrame:
    return compact_prepared(spark, tables_dir).where(F.col("split") == "test")


def score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and class probabilities for every compact test row."""
    model = compact_bundle(spark, tables_dir).model
    return T.predict(model, _test_rows(spark, tables_dir)).select(*KEYS, "prediction", "probabilities")


def prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with actual, predicted and per-class probabilities padded with zero."""
    model = compact_bundle(spark, tables_dir).model
    scored = _with_probabilities(T.predict(model, _test_rows(spark, tables_dir)))
    return scored.select(
        *KEYS,
        F.col("target").alias("actual"),
        F.col("prediction").alias("predicted"),
        "predicted_proba_class_0",
        "predicted_proba_class_1",
        "predicted_proba_class_2",
    )


def evaluate_compact_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the compact test split and write summary, detail, predictions and importances."""
    out = job_dir(spark, "evaluate_compact_model", tables_dir)
    bundle = compact_bundle(spark, tables_dir)
    table = prediction_table(spark, tables_dir)
    table.write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    counts = preds.select(F.lit(0).alias("model_id"), "actual", "predicted").groupBy("model_id", "actual", "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = M.confusion_cells(counts)
    summary = M.evaluation_summary(cells)
    summary.coalesce(1).write.json(f"{out}/summary")
    M.classification_report(cells).coalesce(1).write.json(f"{out}/report")
    summary.join(M.per_class_arrays(cells), "model_id").coalesce(1).write.json(f"{out}/detail")
    preds.write.option("header", True).csv(f"{out}/predictions_csv")
    T.importances(spark, bundle.model, COMPACT_INPUTS).write.json(f"{out}/importances")
    return preds


def feature_importance(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Inputs of the compact forest ranked by importance (all, or the top ``k``)."""
    return T.importances(spark, compact_bundle(spark, tables_dir).model, COMPACT_INPUTS, k)


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, parameters, counts, classes, distribution and training accuracy of the compact forest."""
    bundle = compact_bundle(spark, tables_dir)
    train = T.bounded_values(compact_prepared(spark, tables_dir).where(F.col("split") == "train"), COMPACT_INPUTS)
    return T.training_summary(bundle.model, train, COMPACT_INPUTS)


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the compact bundle, load it back and score the test rows with both."""
    out = job_dir(spark, "model_round_trip", tables_dir)
    bundle = compact_bundle(spark, tables_dir)
    save_bundle(spark, bundle, f"{out}/bundle")
    reloaded = load_bundle(spark, f"{out}/bundle")
    test = _test_rows(spark, tables_dir)
    a = T.predict(bundle.model, test).select(*KEYS, "prediction", "probabilities")
    b = T.predict(reloaded.model, test).select(
        *KEYS, F.col("prediction").alias("predicted_reloaded"), F.col("probabilities").alias("probabilities_reloaded")
    )
    return a.join(b.hint("merge"), KEYS).select(
        *KEYS, F.col("prediction").alias("predicted"), "predicted_reloaded", "probabilities", "probabilities_reloaded"
    )


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three presets on the finite compact train rows and report training accuracy.

    The numbers of rows kept and dropped for an infinite input are written beside it.
    """
    train = compact_prepared(spark, tables_dir).where(F.col("split") == "train")
    kept = T.finite_rows(train, COMPACT_INPUTS).cache()
    used = kept.count()
    dropped = {"rows": used, "infinite_rows_dropped": train.count() - used}
    write_json_doc(spark, dropped, f"{job_dir(spark, 'train_forest', tables_dir)}/rows")
    rows = []
    for name, p in T.PRESETS.items():
        model = T.fit_preset(kept, COMPACT_INPUTS, name)
        acc = T.accuracy_of(T.predict(model, kept)).first()
        rows.append((name, int(p["trees"]), int(p["max_depth"]), int(acc["rows"]), float(acc["accuracy"])))
    kept.unpersist()
    return spark.createDataFrame(rows, "preset string, trees int, max_depth int, rows bigint, train_accuracy double")


def _split_report(spark, models: dict, split_table: DataFrame, inputs, out: str) -> DataFrame:
    rows = []
    for name, model in models.items():
        scored = T.predict(model, split_table)
        for r in scored.groupBy("split").agg(
            F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("acc")
        ).collect():
            rows.append((name, r["split"], int(r["rows"]), float(r["acc"])))
        counts = scored.where(F.col("split") == "test").select(
            F.lit(0).alias("model_id"), F.col("target").alias("actual"), F.col("prediction").alias("predicted")
        ).groupBy("model_id", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
        M.classification_report(M.confusion_cells(counts)).coalesce(1).write.json(f"{out}/report_{name}")
    return spark.createDataFrame(rows, "model string, split string, rows bigint, accuracy double")


def compare_models(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("forest_40", "logistic")):
    """Fit each named classifier on the compact train rows; accuracy per model and split.

    A classification report per model is written beside the result.
    """
    out = job_dir(spark, "compare_models", tables_dir)
    table = T.finite_rows(compact_prepared(spark, tables_dir), COMPACT_INPUTS).cache()
    train = table.where(F.col("split") == "train")
    choices = {"forest_40": lambda: T.forest("command_line"), "logistic": lambda: T.logistic(1000)}
    models = {n: T.fit(train, COMPACT_INPUTS, choices[n]()) for n in names}
    result = _split_report(spark, models, table, COMPACT_INPUTS, out) if models else spark.createDataFrame(
        [], "model string, split string, rows bigint, accuracy double"
    )
    table.unpersist()
    return result


def train_full_models(spark: SparkSession, tables_dir: str, test_size: float = 0.3):
    """Command-line training: a 40-tree forest on the full profile, accuracy per split.

    Rows with infinite inputs are dropped (the count is written), the rest
    split per series by time; importances are written, top 10 first.
    """
    out = job_dir(spark, "train_full_models", tables_dir)
    prepared = full_prepared(spark, tables_dir)
    finite = T.finite_rows(prepared, FULL_INPUTS)
    table = out_of_time_split(finite, test_size=test_size).cache()
    write_json_doc(
        spark,
        {"rows": prepared.count(), "finite_rows": table.count()},
        f"{out}/infinite_rows",
    )
    model = T.fit_preset(table.where(F.col("split") == "train"), FULL_INPUTS, "command_line")
    T.importances(spark, model, FULL_INPUTS, 10).coalesce(1).write.json(f"{out}/importances_top10")
    result = _split_report(spark, {"random_forest": model}, table, FULL_INPUTS, out)
    table.unpersist()
    return result
