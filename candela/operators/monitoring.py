"""Endpoint and model monitoring over event and feedback logs.

Periods are 300-second windows aligned to the epoch.  All results are
functions of the whole log, so arrival order and lateness do not matter here;
the streaming versions add watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.bars import bar_start
from candela.operators.metrics import scored_feedback

PERIOD_SECONDS = 300
ACCURACY_FLOOR = 0.6

def _invocation():
    return F.col("event_type") == "invocation"


def _training():
    return F.col("event_type") == "training_job"


def _error():
    return F.col("status").isin("client_error", "server_error")


def invocation_columns():
    return [
        F.count_if(_invocation()).alias("invocations"),
        F.count_if(_invocation() & _error()).alias("errors"),
        F.avg(F.when(_invocation(), F.col("latency_ms"))).alias("avg_latency_ms"),
    ]


def activity_metrics(events: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per period with any event: invocations, errors, mean latency, and training jobs
    completed, failed and in progress at the period end.

    Jobs in progress come from a sweep over period indices: +1 in the period of
    a job's first start, -1 in the period of its first finish.  The sweep runs
    over a table of periods and jobs, which grows with the time span, not with
    the number of events.
    """
    e = events.withColumn("period_start", bar_start(F.col("ts"), seconds))
    stats = e.groupBy("period_start").agg(
        *invocation_columns(),
        F.count_if(_training() & (F.col("status") == "completed")).alias("jobs_completed"),
        F.count_if(_training() & (F.col("status") == "failed")).alias("jobs_failed"),
    )
    jobs = (
        e.where(_training() & F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(
            F.min(F.when(F.col("status") == "started", F.col("period_start"))).alias("opened"),
            F.min(F.when(F.col("status").isin("completed", "failed"), F.col("period_start"))).alias("closed"),
        )
        .where(F.col("opened").isNotNull() & (F.col("closed").isNull() | (F.col("closed") > F.col("opened"))))
    )
    deltas = jobs.select(F.col("opened").alias("period_start"), F.lit(1).alias("d")).unionByName(
        jobs.where(F.col("closed").isNotNull()).select(F.col("closed").alias("period_start"), F.lit(-1).alias("d"))
    )
    marks = stats.select("period_start", F.lit(0).alias("d")).unionByName(deltas)
    running = Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    level = (
        marks.groupBy("period_start")
        .agg(F.sum("d").alias("d"))
        .select("period_start", F.sum("d").over(running).cast("long").alias("jobs_in_progress"))
    )
    return stats.join(level, "period_start", "left").select(
        "period_start",
        "invocations",
        "errors",
        "avg_latency_ms",
        "jobs_completed",
        "jobs_failed",
        F.coalesce("jobs_in_progress", F.lit(0)).cast("long").alias("jobs_in_progress"),
    )


def period_accuracy(scored: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per model and period with observations: share correct and count."""
    return (
        scored.withColumn("period_start", bar_start(F.col("observed_at"), seconds))
        .groupBy("model_id", "period_start")
        .agg(
            F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def alarms_from_periods(periods: DataFrame, floor: float = ACCURACY_FLOOR, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Breaching periods whose immediately preceding period of the model also breached.

    The window runs over per-period aggregates (models x periods), not over
    raw observations.
    """
    w = Window.partitionBy("model_id").orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_acc = F.lag("accuracy").over(w)
    d = periods.select("*", prev_start.alias("_prev_start"), prev_acc.alias("previous_accuracy"))
    adjacent = F.col("_prev_start") == F.col("period_start") - F.expr(f"INTERVAL {seconds} SECONDS")
    return d.where(
        (F.col("accuracy") < floor) & adjacent & (F.col("previous_accuracy") < floor)
    ).select("model_id", "period_start", "accuracy", "previous_accuracy", "observations")


def accuracy_alarm(feedback: DataFrame, floor: float = ACCURACY_FLOOR, seconds: int = PERIOD_SECONDS) -> DataFrame:
    return alarms_from_periods(period_accuracy(scored_feedback(feedback), seconds), floor, seconds)


def latency_quantiles(events: DataFrame, seconds: int = PERIOD_SECONDS, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 invocation latency per period, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per period and merges sketches
    across tasks; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    inv = events.where(_invocation() & F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        inv.groupBy(bar_start(F.col("ts"), seconds).alias("period_start"))
        .agg(F.count(F.lit(1)).alias("invocations"), q.alias("q"))
        .select("period_start", "invocations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def models_daily(requests: DataFrame, events: DataFrame, feedback: DataFrame, floor: float = ACCURACY_FLOOR) -> DataFrame:
    """Traffic, errors, latency and accuracy per model and UTC day of the request.

    ``requests`` holds ``request_id, model_id, day, rejected``.  Events and feedback count for the
    day of their request, however late they come; those without a known request are left out.
    Where several requests share an id, they belong to the earliest.  Three small tables of one row
    per model and day are added up, so a day without events or feedback keeps its row.
    """
    owner = requests.where("request_id is not null").groupBy("request_id").agg(F.min(F.struct("day", "model_id")).alias("o"))
    owner = owner.select("request_id", "o.day", "o.model_id")
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    calls = events.where(_invocation()).select("request_id", _error().alias("error"), latency.alias("latency"))
    outcomes = feedback.where("actual is not null").dropDuplicates(["feedback_id"]).select("request_id", (F.col("predicted") == F.col("actual")).alias("hit"))
    parts = [
        requests.groupBy("model_id", "day").agg(F.count("*").alias("requests"), F.count_if("rejected").alias("rejected")),
        calls.join(owner, "request_id").groupBy("model_id", "day").agg(F.count_if("error").alias("errors"), F.sum("latency").alias("latency"), F.count("latency").alias("timed")),
        outcomes.join(owner, "request_id").groupBy("model_id", "day").agg(F.count("*").alias("outcomes"), F.count_if("hit").alias("hits")),
    ]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    names = ("requests", "rejected", "errors", "latency", "timed", "outcomes", "hits")
    total = both.groupBy("model_id", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names))
    accuracy = F.when(F.col("outcomes") > 0, F.col("hits") / F.col("outcomes"))
    return total.select(
        "model_id", "day", "requests", "rejected", "errors",
        F.when(F.col("timed") > 0, F.col("latency") / F.col("timed")).alias("avg_latency_ms"),
        "outcomes", accuracy.alias("accuracy"), F.coalesce(accuracy < floor, F.lit(False)).alias("alarm"),
    )
