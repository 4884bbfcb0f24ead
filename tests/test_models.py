"""Forests learn a planted rule, importances rank it first, and a saved bundle scores the same."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from candela.models import training as T
from candela.models.store import Bundle, load_bundle, save_bundle
from candela.operators.dataset import class_weights

INPUTS = ["signal", "noise_a", "noise_b"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(42)
    rows = []
    for i in range(3000):
        s, a, b = rng.random(), rng.random(), rng.random()
        target = 0 if s < 0.33 else (1 if s < 0.66 else 2)
        rows.append((i, s, a, b, target))
    return spark.createDataFrame(rows, "id long, signal double, noise_a double, noise_b double, target int")


@pytest.fixture(scope="module")
def model(planted):
    return T.fit_preset(planted.where("id < 2000"), INPUTS, "notebook")


def test_forest_learns_planted_rule(model, planted):
    scored = T.predict(model, planted.where("id >= 2000"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    assert acc > 0.95
    probs = scored.select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in probs)


def test_importances_rank_signal_first(spark, model):
    imp = T.importances(spark, model, INPUTS).orderBy("rank").collect()
    assert imp[0]["feature"] == "signal"
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert T.importances(spark, model, INPUTS, k=2).count() == 2


def test_bundle_round_trip_scores_the_same(spark, model, planted, tmp_path):
    folder = str(tmp_path / "bundle")
    save_bundle(spark, Bundle(model=model, feature_names=INPUTS, metadata={"model_type": "forest"}), folder)
    back = load_bundle(spark, folder)
    assert back.feature_names == INPUTS and back.metadata["model_type"] == "forest"
    a = T.predict(model, planted).select("id", "prediction", "probabilities")
    b = T.predict(back.model, planted).select("id", "prediction", "probabilities")
    assert a.exceptAll(b).count() == 0
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, str(tmp_path / "missing"))


def test_balanced_class_weights(spark):
    train = spark.createDataFrame([(0,)] * 6 + [(1,)] * 3 + [(2,)] * 1, "target int")
    w = {r["target"]: (r["rows"], r["weight"]) for r in class_weights(train).collect()}
    assert w == {0: (6, pytest.approx(10 / 18)), 1: (3, pytest.approx(10 / 9)), 2: (1, pytest.approx(10 / 3))}
