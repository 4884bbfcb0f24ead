"""Monitoring jobs over the endpoint log and prediction feedback."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import functions as F

from candela.operators import drift as D
from candela.operators import monitoring as MO
from candela.operators import requests as R
from candela.session import job_dir
from candela.sources import daily_table
from candela.sources.tables import read_table


def activity_metrics(spark, tables_dir):
    """Per 300-second period: invocations, errors, latency and training job states."""
    return MO.activity_metrics(read_table(spark, tables_dir, "endpoint_events"))


def accuracy_alarm(spark, tables_dir):
    """Periods where a model's accuracy stayed below 0.6 for two periods running."""
    return MO.accuracy_alarm(read_table(spark, tables_dir, "prediction_feedback"))


def latency_quantiles_approx(spark, tables_dir):
    """Approximate median, p95 and p99 invocation latency per 300-second period."""
    return MO.latency_quantiles(read_table(spark, tables_dir, "endpoint_events"))


def feature_drift(spark, tables_dir):
    """How far each model's scoring inputs have moved, week by week, from its first week."""
    values = D.scored_values(read_table(spark, tables_dir, "scoring_requests"), read_table(spark, tables_dir, "models"))
    return D.feature_drift(values, job_dir(spark, "feature_drift", tables_dir))


def monitor_models_daily(spark, tables_dir, days: Sequence[dt.date] | None = None):
    """Traffic, rejections, errors, latency and accuracy of each model per day, kept in a daily table.

    With ``days`` only the requests of these days are read and only these days are replaced.
    Returns the whole table as it then stands.
    """
    requests = read_table(spark, tables_dir, "scoring_requests")
    if days is not None:
        requests = requests.where(F.to_date("received_at").isin(list(days)))
    checked = R.strict_outcome(requests, read_table(spark, tables_dir, "models"))
    checked = checked.select("request_id", "model_id", F.to_date("received_at").alias("day"), (F.col("outcome") != "valid").alias("rejected"))
    work = job_dir(spark, "checked_requests", tables_dir)
    checked.write.parquet(work)  # bodies are parsed once, not once for each of the three counts
    logs = [read_table(spark, tables_dir, t) for t in ("endpoint_events", "prediction_feedback")]
    table = job_dir(spark, "monitor_models_daily", tables_dir, fresh=False, follow_changes=False)
    daily_table.write_days(MO.models_daily(spark.read.parquet(work), *logs), table, days)
    return daily_table.read_days(spark, table).select("model_id", "day", "requests", "rejected", "errors", "avg_latency_ms", "outcomes", "accuracy", "alarm")


# Oracle SQL (DuckDB) over the tables registered as views under their names.

# Per 300-second period with any event: invocation counts and latency, training
# job outcomes, and jobs started but not finished by the period end.
ACTIVITY_METRICS_SQL = """
WITH e AS (
    SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pb
    FROM endpoint_events
),
periods AS (
    SELECT pb,
           count(*) FILTER (WHERE event_type = 'invocation') AS invocations,
           count(*) FILTER (WHERE event_type = 'invocation' AND status IN ('client_error', 'server_error')) AS errors,
           avg(latency_ms) FILTER (WHERE event_type = 'invocation') AS avg_latency_ms,
           count(*) FILTER (WHERE event_type = 'training_job' AND status = 'completed') AS jobs_completed,
           count(*) FILTER (WHERE event_type = 'training_job' AND status = 'failed') AS jobs_failed
    FROM e
    GROUP BY pb
),
jobs AS (
    SELECT job_name,
           min(epoch_us(ts)) FILTER (WHERE status = 'started') AS started,
           min(epoch_us(ts)) FILTER (WHERE status IN ('completed', 'failed')) AS finished
    FROM endpoint_events
    WHERE event_type = 'training_job' AND job_name IS NOT NULL
    GROUP BY job_name
)
SELECT make_timestamp(p.pb * 300000000) AS period_start,
       CAST(p.invocations AS BIGINT) AS invocations, CAST(p.errors AS BIGINT) AS errors, p.avg_latency_ms,
       CAST(p.jobs_completed AS BIGINT) AS jobs_completed, CAST(p.jobs_failed AS BIGINT) AS jobs_failed,
       CAST((SELECT count(*) FROM jobs j
             WHERE j.started < (p.pb + 1) * 300000000
               AND (j.finished IS NULL OR j.finished >= (p.pb + 1) * 300000000)) AS BIGINT) AS jobs_in_progress
FROM periods p
"""

# Breaching 300-second periods whose preceding period of the same model also breached.
ACCURACY_ALARM_SQL = """
WITH s AS (
    SELECT DISTINCT feedback_id, model_id, predicted, actual, observed_at
    FROM prediction_feedback
    WHERE actual IS NOT NULL
),
p AS (
    SELECT model_id, CAST(floor(epoch_us(observed_at) / 300000000) AS BIGINT) AS pb,
           avg(CAST(predicted = actual AS DOUBLE)) AS accuracy, count(*) AS observations
    FROM s
    GROUP BY ALL
)
SELECT cur.model_id, make_timestamp(cur.pb * 300000000) AS period_start, cur.accuracy,
       prev.accuracy AS previous_accuracy, CAST(cur.observations AS BIGINT) AS observations
FROM p cur
JOIN p prev ON prev.model_id = cur.model_id AND prev.pb = cur.pb - 1
WHERE cur.accuracy < 0.6 AND prev.accuracy < 0.6
"""
