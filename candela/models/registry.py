"""Fitted models for the deployed model registry.

The ``models`` table describes each deployed model: profile, type, input
order, class labels and hyperparameters.  A bundle per model is fitted on
the prepared table of its profile (horizon from the model name, e.g.
``_h5``; 30 otherwise), restricted to the model's class labels, and
published so it is fitted only once per input folder.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.models import training as T
from candela.models.store import Bundle, BundleStore

DEFAULT_HORIZON = 30


def horizon_of(name: str) -> int:
    m = re.search(r"_h(\d+)$", name or "")
    return int(m.group(1)) if m else DEFAULT_HORIZON


def classifier_for(model_type: str, params: dict):
    if (model_type or "").startswith("LogisticRegression"):
        return T.logistic(int(params.get("max_iter") or 100)), False
    rf = T.forest(
        "staged",
        trees=int(params.get("n_estimators") or 100),
        max_depth=params.get("max_depth") or T.MAX_DEPTH,
        min_leaf=int(params.get("min_samples_leaf") or 1),
        balanced=params.get("class_weight") == "balanced",
    )
    return rf, params.get("class_weight") == "balanced"


def fit_registered(spark: SparkSession, spec, train: DataFrame) -> Bundle:
    params = json.loads(spec["params"] or "{}")
    names = list(spec["feature_names"])
    labels = [int(x) for x in spec["class_labels"]]
    rows = T.finite_rows(train.where(F.col("target").isin(labels)), names)
    clf, balanced = classifier_for(spec["model_type"], params)
    model = T.fit(rows, names, clf, balanced=balanced)
    meta = {
        "model_id": int(spec["model_id"]),
        "name": spec["name"],
        "model_type": spec["model_type"],
        "version": spec["version"],
        "class_labels": labels,
        "params": params,
    }
    return Bundle(model=model, feature_names=names, metadata=meta)


def registry_bundles(spark: SparkSession, models: DataFrame, root: str, training_table) -> dict[int, Bundle]:
    """model_id -> bundle, fitting and publishing the ones not yet published.

    ``training_table(profile, horizon)`` returns the labelled train rows.  The
    registry is a handful of rows, read on the driver.
    """
    out: dict[int, Bundle] = {}
    for spec in models.collect():
        store = BundleStore(spark, f"{root}/{int(spec['model_id'])}")
        bundle = store.load_latest()
        if bundle is None:
            train = training_table(spec["profile"], horizon_of(spec["name"]))
            bundle = fit_registered(spark, spec, train)
            store.publish(bundle)
        out[int(spec["model_id"])] = bundle
    return out
