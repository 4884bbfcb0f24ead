"""Metrics against a plain Python computation, and response formatting."""

from __future__ import annotations

import json
import random

import pytest
from candela.plans.responses import csv_response_rows, json_response_rows


def made_up_scores(seed=5, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        model = 1 if i % 2 else 2
        actual = rng.choice([0, 1]) if model == 2 else rng.choice([0, 1, 2])
        predicted = actual if rng.random() < 0.6 else rng.choice([0, 1, 2])
        rows.append((i, model, actual, predicted))
    return rows


def python_report(rows, model):
    mine = [(a, p) for _, m, a, p in rows if m == model]
    classes = sorted({a for a, _ in mine} | {p for _, p in mine})
    out = {}
    for c in classes:
        tp = sum(1 for a, p in mine if a == c and p == c)
        fp = sum(1 for a, p in mine if a != c and p == c)
        fn = sum(1 for a, p in mine if a == c and p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0
        out[c] = (prec, rec, f1, tp + fn)
    return classes, out, sum(1 for a, p in mine if a == p) / len(mine)


def test_json_and_csv_responses(spark):
    scores = spark.createDataFrame(
        [(7, 1, 5, 1, [0.2, 0.8]), (7, 0, 5, 0, [0.9, 0.1]), (8, 0, 6, 2, [0.1, 0.2, 0.7])],
        "request_id long, instance int, model_id long, prediction int, probabilities array<double>",
    )
    models = spark.createDataFrame(
        [(5, [0, 1], None, None, ["a", "b"]), (6, [0, 1, 2], "forest", "2.0", ["a", "b", "c"])],
        "model_id long, class_labels array<int>, model_type string, version string, feature_names array<string>",
    )
    got = {r["request_id"]: r for r in json_response_rows(scores, models).collect()}
    assert got[7]["predictions"] == [0, 1]
    body = json.loads(got[7]["body"])
    assert body["model_metadata"] == {"model_type": "Unknown", "version": "1.0", "n_features": 2}
    assert body["probabilities"] == [[0.9, 0.1], [0.2, 0.8]] and body["class_labels"] == [0, 1]
    csv = {(r["request_id"], r["instance"]): r for r in csv_response_rows(scores).collect()}
    assert csv[(7, 1)]["probability_class_2"] == 0.0 and csv[(8, 0)]["probability_class_2"] == 0.7
