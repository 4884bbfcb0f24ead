"""Evaluation jobs over logged predictions and their realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import metrics as M
from candela.session import job_dir
from candela.sources.tables import read_table


def _cells(spark, tables_dir) -> DataFrame:
    scored = M.scored_feedback(read_table(spark, tables_dir, "prediction_feedback"))
    return M.confusion_cells(M.pair_counts(scored))


def accuracy(spark, tables_dir):
    """Share of predictions matching the outcome, per model."""
    scored = M.scored_feedback(read_table(spark, tables_dir, "prediction_feedback"))
    return M.accuracy(M.pair_counts(scored)).select("model_id", "samples", "correct", "accuracy")


def confusion_matrix(spark, tables_dir):
    """Actual-by-predicted counts per model, zero cells included."""
    return _cells(spark, tables_dir)


def per_class_metrics(spark, tables_dir):
    """Precision, recall, F1 and support per class and model (undefined as 0)."""
    return M.per_class(_cells(spark, tables_dir))


def macro_metrics(spark, tables_dir):
    """Unweighted class means of precision, recall and F1 per model."""
    return M.macro(M.per_class(_cells(spark, tables_dir)))


def classification_report(spark, tables_dir, zero_division: str = "zero"):
    """Class rows plus accuracy, macro and weighted average rows per model."""
    return M.classification_report(_cells(spark, tables_dir), zero_division=zero_division)


def model_accuracy_daily(spark, tables_dir):
    """Accuracy per model and UTC day of the outcome."""
    scored = M.scored_feedback(read_table(spark, tables_dir, "prediction_feedback"))
    return M.daily_accuracy(scored).select("model_id", "day", "samples", "correct", "accuracy")


def write_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-model summary and detail JSON and the predictions CSV; return the summary read back."""
    out = job_dir(spark, "write_evaluation", tables_dir)
    scored = M.scored_feedback(read_table(spark, tables_dir, "prediction_feedback"))
    cells = M.confusion_cells(M.pair_counts(scored))
    summary = M.evaluation_summary(cells)
    summary.coalesce(1).write.json(f"{out}/summary")
    summary.join(M.per_class_arrays(cells), "model_id").coalesce(1).write.json(f"{out}/detail")
    scored.select("model_id", "feedback_id", "request_id", "instance", "actual", "predicted").write.option(
        "header", True
    ).csv(f"{out}/predictions")
    schema = summary.schema
    return spark.read.schema(schema).json(f"{out}/summary")


# Oracle SQL (DuckDB) over the tables registered as views under their names.

# Feedback rows with an outcome, each feedback id once.
_SCORED = """
    SELECT DISTINCT feedback_id, model_id, actual, predicted, observed_at
    FROM prediction_feedback
    WHERE actual IS NOT NULL
"""

# Share of correct predictions per model.
ACCURACY_SQL = f"""
WITH scored AS ({_SCORED})
SELECT model_id, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy
FROM scored
GROUP BY model_id
"""

# Actual-by-predicted counts over each model's classes squared, zeros included.
CONFUSION_MATRIX_SQL = f"""
WITH scored AS ({_SCORED}),
classes AS (
    SELECT model_id, actual AS class FROM scored
    UNION SELECT model_id, predicted FROM scored
),
grid AS (
    SELECT a.model_id, a.class AS actual, p.class AS predicted
    FROM classes a JOIN classes p ON a.model_id = p.model_id
)
SELECT g.model_id, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(s.feedback_id) AS BIGINT) AS n
FROM grid g
LEFT JOIN scored s ON s.model_id = g.model_id AND s.actual = g.actual AND s.predicted = g.predicted
GROUP BY ALL
"""

# Accuracy per model and UTC day of the outcome.
MODEL_ACCURACY_DAILY_SQL = f"""
WITH scored AS ({_SCORED})
SELECT model_id, CAST(timezone('UTC', observed_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy
FROM scored
GROUP BY ALL
"""

# Precision, recall, F1 and support per class of each model; undefined values are 0.
PER_CLASS_METRICS_SQL = f"""
WITH cells AS ({CONFUSION_MATRIX_SQL}),
per AS (
    SELECT model_id, actual AS class,
           sum(n) FILTER (WHERE actual = predicted) AS tp,
           sum(n) AS support
    FROM cells GROUP BY model_id, actual
),
pred AS (
    SELECT model_id, predicted AS class, sum(n) AS predicted_n FROM cells GROUP BY model_id, predicted
)
SELECT per.model_id, CAST(per.class AS INTEGER) AS class,
       CASE WHEN pred.predicted_n > 0 THEN tp / pred.predicted_n ELSE 0.0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
       CASE WHEN support + pred.predicted_n > 0 THEN 2 * tp / (support + pred.predicted_n) ELSE 0.0 END AS f1,
       CAST(support AS BIGINT) AS support
FROM per JOIN pred ON per.model_id = pred.model_id AND per.class = pred.class
"""

# Unweighted class means of precision, recall and F1 per model.
MACRO_METRICS_SQL = f"""
WITH pc AS ({PER_CLASS_METRICS_SQL})
SELECT model_id, avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM pc GROUP BY model_id
"""
