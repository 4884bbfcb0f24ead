"""Drift of model inputs against shares counted value by value."""

from __future__ import annotations

import datetime as dt
import json
import random

from candela.operators import drift as D

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)  # a Monday
MODELS = "model_id long, feature_names array<string>, class_labels array<int>, model_type string, version string"
REQUESTS = "request_id long, model_id long, received_at timestamp, content_type string, body string"


def test_equals_shares_counted_one_by_one(spark, tmp_path):
    rng, rows, seen = random.Random(4), [], {}
    for i in range(300):  # made-up requests over three weeks
        model, day = rng.choice([1, 2]), rng.randrange(1 if i else 0, 21)
        instances = [{"a": round(rng.gauss(day / 9, 1), 1), "b": str(rng.randrange(3)), "extra": "x"} for _ in range(rng.randrange(1, 4))]
        if i % 10 == 3:
            instances[0]["a"] = None  # the whole request fails
        else:
            for one in instances:
                for name in "ab":
                    seen.setdefault((model, name, day // 7), []).append(float(one[name]))
        rows.append((i, model, START + dt.timedelta(days=day, hours=5), "application/json", json.dumps({"instances": instances})))
    models = spark.createDataFrame([(m, ["a", "b"], [0, 1], "forest", None) for m in (1, 2)], MODELS)
    values = D.scored_values(spark.createDataFrame(rows, REQUESTS), models)
    found = {(r["model_id"], r["feature"], (r["week_start"] - START.date()).days // 7): (r["instances"], r["drift"]) for r in D.feature_drift(values, str(tmp_path / "d")).collect()}

    share = lambda values, x: sum(v <= x for v in values) / len(values)
    expected = {}
    for (model, name, week), here in seen.items():
        base = seen[(model, name, min(w for m, _, w in seen if m == model))]
        expected[(model, name, week)] = (len(here), max(abs(share(here, x) - share(base, x)) for x in here + base))
    assert found == expected and {d for (_, _, w), (_, d) in found.items() if w == 0} == {0.0}
    assert D.feature_drift(values.limit(0), str(tmp_path / "e")).count() == 0


def test_sums_run_on_over_ranges(spark, tmp_path):
    rows = spark.range(1000).selectExpr("if(id < 900, 'hot', 'cold') k", "(id * 7919) % 1000 as x", "id % 5 as n")
    found = {(r["k"], r["x"]): r["n"] for r in D.running_sums(rows, ["k"], "x", ["n"], str(tmp_path / "s")).collect()}
    total = {"hot": 0, "cold": 0}
    for k, x, n in sorted(map(tuple, rows.collect()), key=lambda r: r[1]):
        total[k] += n
        assert found[(k, x)] == total[k]
