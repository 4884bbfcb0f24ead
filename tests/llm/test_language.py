"""Which languages are learned, and what stays of a corpus that names none; the texts are made up."""

from __future__ import annotations

import corpus_pipeline
from candela.llm import language
from test_operators import words

SCHEMA = "doc_id long, text string, lang string"


def test_language_of_long_texts_only_is_learned(spark):
    rows = [(k, words(k, 60), "short") for k in range(20)] + [(k, "ωμέγα και άλφα " * 3000, "long") for k in range(20, 23)]
    trees = language.fit_languages(spark.createDataFrame(rows, SCHEMA))
    assert trees.languages == ["long", "short"]
    found = language.identify(spark.createDataFrame([(1, "άλφα και ωμέγα", None)], SCHEMA), trees).first()
    assert found["lang_pred"] == "long"


def test_corpus_without_languages_stays_whole(spark):
    rows = [(1, "some text", None), (2, None, None), (3, "", None), (3, "", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "made-up-folder")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows, SCHEMA).collect()))
