"""Preparation, training and scoring jobs over a small folder, against pandas and their own laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from candela.operators import indicators as I
from candela.plans import datasets as DS
from candela.plans import evaluation as EV
from candela.plans import training as TR
from candela.plans.candles import candles
from candela.sources.tables import read_table

SERIES = ["symbol", "timeframe"]
KEYS = [*SERIES, "ts"]


def frame(rows) -> pd.DataFrame:
    return rows.toPandas().sort_values(KEYS, ignore_index=True)


def first_touch(closes: np.ndarray, up: float, down: float) -> int:
    """Which level the closes reach first: 1 up, 0 down, 2 neither."""
    return next((1 if c >= up else 0 for c in closes if c >= up or c <= down), 2)


@pytest.fixture(scope="module")
def full(spark, tiny) -> pd.DataFrame:
    """Full-profile rows with all inputs and their labels, the last 30 of each series dropped."""
    parts = []
    for _, rows in frame(I.features(candles(spark, tiny), "full")).dropna(subset=I.model_inputs("full")).groupby(SERIES):
        change = lambda i: (rows["close"].iloc[i : i + 30] / rows["close"].iloc[i] - 1).to_numpy() * 100
        parts.append(rows.assign(target=[first_touch(change(i), 0.5, -0.5) for i in range(len(rows))]).iloc[:-30])
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def labelled(spark, tiny) -> pd.DataFrame:
    """Compact-profile rows with 30 candles after them, and their labels."""
    parts = []
    for _, rows in frame(I.features(candles(spark, tiny), "compact")).groupby(SERIES):
        closes = rows["close"].to_numpy()
        target = [first_touch(closes[i + 1 : i + 31], closes[i] * 1.005, closes[i] * 0.995) for i in range(len(rows))]
        parts.append(rows.assign(target=target).iloc[:-30])
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def compact(labelled) -> pd.DataFrame:
    kept = labelled.dropna(subset=I.model_inputs("compact")).reset_index(drop=True)
    groups = kept.groupby(SERIES)["ts"]
    train = groups.cumcount() < (groups.transform("size") * (1 - 0.3)).astype(int)
    return kept.assign(split=np.where(train, "train", "test"))


def same(found, expected: pd.DataFrame, columns: list[str]) -> None:
    pd.testing.assert_frame_equal(frame(found)[columns], expected.sort_values(KEYS, ignore_index=True)[columns], check_dtype=False, rtol=1e-9)


def test_full_preparation(spark, tiny, full):
    same(DS.prepare_full_dataset(spark, tiny), full, [*KEYS, "close", "rsi_14", "macd", "bb_position", "target"])
    same(DS.write_enriched(spark, tiny), full, [*KEYS, "close", "target"])


def test_complete_and_infinite_rows(spark, tiny):
    rows = frame(I.features(candles(spark, tiny), "full"))
    inputs = I.model_inputs("full")
    complete = rows.dropna(subset=inputs)
    same(DS.drop_incomplete(spark, tiny), complete, [*KEYS, "close"])
    same(DS.drop_incomplete(spark, tiny, finite=True), complete[np.isfinite(complete[inputs].astype(float)).all(axis=1)], [*KEYS, "close"])
    counts = np.isinf(rows[inputs].astype(float)).sum()
    assert {r["column"]: r["infinite"] for r in DS.infinite_audit(spark, tiny).collect()} == counts[counts >= 2].to_dict()


def test_compact_preparation(spark, tiny, compact, tmp_path):
    same(DS.prepare_compact_dataset(spark, tiny), compact, [*KEYS, "close", "rsi", "bb_width", "target", "split"])
    sizes = {r["file"]: r["rows"] for r in DS.write_split(spark, tiny).collect()}
    parts = compact["split"].value_counts()
    assert sizes == {f"{part}_{kind}": parts[part] for part in ("train", "test") for kind in ("features", "targets")} | {"feature_list": 32}
    assert [r["feature"] for r in DS.features_and_target(spark, tiny).orderBy("position").collect()] == I.model_inputs("compact")

    paths = DS.write_compact_split(spark, DS.prepared_compact(spark, tiny), str(tmp_path / "split"))
    same(DS.read_split(spark, paths["test_features"], paths["test_targets"]), compact[compact["split"] == "test"], [*KEYS, "close", "target"])
    with pytest.raises(ValueError, match="unmatched keys"):
        DS.read_split(spark, paths["test_features"], paths["train_targets"])
    with pytest.raises(FileNotFoundError):
        DS.read_split(spark, paths["test_features"], str(tmp_path / "none"))


def test_pairing_tables_of_rows_never_broadcasts_one(spark, tmp_path, capsys):
    rows = spark.range(50).selectExpr("'a' symbol", "'1m' timeframe", "timestamp_seconds(id * 60) ts", "cast(id as double) close", "cast(id % 3 as int) target")
    rows.drop("target").write.parquet(f"{tmp_path}/features")
    rows.drop("close").write.parquet(f"{tmp_path}/targets")
    paired = DS.read_split(spark, f"{tmp_path}/features", f"{tmp_path}/targets")
    assert paired.where("close % 3 = target").count() == 50
    paired.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_counts_of_the_compact_table(spark, tiny, labelled, compact):
    expected = compact.groupby([*SERIES, "target"]).size().to_dict()
    assert {tuple(r)[:3]: r["rows"] for r in DS.label_distribution(spark, tiny).collect()} == expected
    train = compact[compact["split"] == "train"]
    for r in DS.dataset_summary(spark, tiny).collect():
        mine = lambda rows: int(((rows["symbol"] == r["symbol"]) & (rows["timeframe"] == r["timeframe"])).sum())
        assert tuple(r)[2:] == (mine(labelled), mine(compact), mine(train), mine(compact) - mine(train), 32)
    counts = train["target"].value_counts()
    weights = {r["target"]: (r["rows"], r["weight"]) for r in DS.class_weights(spark, tiny).collect()}
    assert weights == {c: (n, pytest.approx(len(train) / (len(counts) * n))) for c, n in counts.items()}


def test_compact_model_reports(spark, tiny, compact):
    train, test = (compact[compact["split"] == part] for part in ("train", "test"))
    summary = TR.train_compact_model(spark, tiny).first()
    assert (summary["n_features"], summary["n_samples"], summary["classes"]) == (32, len(train), sorted(train["target"].unique()))

    table = TR.evaluate_compact_model(spark, tiny)
    same(table.withColumnRenamed("actual", "target"), test, [*KEYS, "target"])
    shares = frame(table)[[f"predicted_proba_class_{c}" for c in range(3)]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1) and (shares.argmax(axis=1) == frame(table)["predicted"]).all()
    scored = frame(TR.score(spark, tiny))
    assert (scored["prediction"] == frame(TR.prediction_table(spark, tiny))["predicted"]).all()
    again = TR.model_round_trip(spark, tiny)
    assert again.count() == len(test) == again.where("predicted = predicted_reloaded and probabilities = probabilities_reloaded").count()
    ranked = TR.feature_importance(spark, tiny).orderBy("rank").collect()
    assert {r["feature"] for r in ranked} == set(I.model_inputs("compact")) and sum(r["importance"] for r in ranked) == pytest.approx(1)
    assert [r["importance"] for r in ranked] == sorted((r["importance"] for r in ranked), reverse=True)


def test_scores_of_a_reloaded_model_are_joined_without_a_broadcast(spark, tiny, capsys):
    TR.model_round_trip(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_several_models_are_compared(spark, tiny, full, compact):
    finite = lambda rows, profile: rows[np.isfinite(rows[I.model_inputs(profile)].astype(float)).all(axis=1)]
    sizes = finite(compact, "compact")["split"].value_counts()
    found = {(r["model"], r["split"]): r for r in TR.compare_models(spark, tiny).collect()}
    assert {k: r["rows"] for k, r in found.items()} == {(m, s): n for m in ("forest_40", "logistic") for s, n in sizes.items()}
    assert found["forest_40", "train"]["accuracy"] > 0.9  # trees of any depth fit their own rows
    presets = {r["preset"]: (r["trees"], r["max_depth"], r["rows"]) for r in TR.train_forest(spark, tiny).collect()}
    assert presets == {"staged": (100, 10, sizes["train"]), "command_line": (40, 30, sizes["train"]), "notebook": (40, 6, sizes["train"])}
    assert sum(r["rows"] for r in TR.train_full_models(spark, tiny).collect()) == len(finite(full, "full"))


def test_evaluation_summary_of_each_model(spark, tiny):
    feedback = read_table(spark, tiny, "prediction_feedback").toPandas().dropna(subset=["actual"]).drop_duplicates("feedback_id")
    found = {r["model_id"]: r for r in EV.write_evaluation(spark, tiny).collect()}
    assert set(found) == set(feedback["model_id"])
    for model, rows in feedback.groupby("model_id"):
        r = found[model]
        cells = np.array(r["confusion"])
        assert r["classes"] == sorted({*rows["actual"].astype(int), *rows["predicted"]}) and r["samples"] == len(rows) == cells.sum()
        expected = pd.crosstab(rows["actual"].astype(int), rows["predicted"]).reindex(index=r["classes"], columns=r["classes"], fill_value=0)
        assert (cells == expected.to_numpy()).all() and r["accuracy"] == pytest.approx((rows["actual"] == rows["predicted"]).mean())
        hits, named, real = np.diag(cells), cells.sum(axis=0), cells.sum(axis=1)
        assert r["macro_precision"] == pytest.approx(np.mean(hits / np.maximum(named, 1)))
        assert r["macro_recall"] == pytest.approx(np.mean(hits / np.maximum(real, 1)))
        assert r["macro_f1"] == pytest.approx(np.mean(2 * hits / np.maximum(named + real, 1)))
