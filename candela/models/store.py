"""Model bundles: a fitted pipeline with its input order, importances and metadata.

A bundle folder holds ``model/`` (MLlib persistence) and ``metadata/`` (one
JSON document: input names in training order, importances, parameters, class
distribution).  Versions of a bundle live side by side under a store folder;
a version counts once its ``published`` mark exists, so a save that stopped
half way is never loaded.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from candela.sources.files import list_files, path_exists, read_json_doc, touch, write_json_doc


@dataclass
class Bundle:
    model: PipelineModel
    feature_names: list[str] | None = None
    metadata: dict = field(default_factory=dict)


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> str:
    bundle.model.write().save(f"{folder}/model")
    doc = dict(bundle.metadata)
    if bundle.feature_names is not None:
        doc["feature_names"] = list(bundle.feature_names)
    write_json_doc(spark, doc, f"{folder}/metadata")
    return folder


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """Load a bundle; the model is required, names and metadata are optional."""
    if not path_exists(spark, f"{folder}/model"):
        raise FileNotFoundError(f"no model in {folder}")
    model = PipelineModel.load(f"{folder}/model")
    meta = read_json_doc(spark, f"{folder}/metadata") if path_exists(spark, f"{folder}/metadata") else {}
    names = meta.get("feature_names")
    if names is not None:
        assembled = list(model.stages[0].getInputCols())
        if assembled != list(names):
            raise ValueError("saved feature order does not match the model's inputs")
    return Bundle(model=model, feature_names=names, metadata=meta)


class BundleStore:
    """Published versions of one bundle under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, bundle: Bundle) -> str:
        version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        save_bundle(self.spark, bundle, f"{self.root}/{version}")
        touch(self.spark, f"{self.root}/published/{version}")
        return f"{self.root}/{version}"

    def latest(self) -> str | None:
        marks = list_files(self.spark, f"{self.root}/published")
        return f"{self.root}/{marks[-1]}" if marks else None

    def load_latest(self) -> Bundle | None:
        path = self.latest()
        return load_bundle(self.spark, path) if path else None
