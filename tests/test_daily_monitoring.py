"""The daily monitoring table: its numbers, and days that are run again."""

from __future__ import annotations

import datetime as dt

from candela.operators import monitoring as MO
from candela.plans import monitoring
from candela.sources import daily_table
from candela.sources.tables import read_table

D1, D2, D3 = (dt.date(2026, 2, d) for d in (1, 2, 3))


def test_late_events_count_for_the_day_of_their_request(spark):
    requests = spark.createDataFrame([(1, 7, D1, False), (2, 7, D1, True), (3, 7, D2, False), (4, 8, D2, False)], "request_id long, model_id long, day date, rejected boolean")
    events = [(1, "invocation", "ok", 10.0), (1, "invocation", "server_error", 30.0), (2, "invocation", "client_error", None), (1, "invocation", "ok", float("nan")),
              (None, "invocation", "ok", 99.0), (77, "invocation", "server_error", 99.0), (3, "training_job", "failed", None)]
    feedback = [(1, 1, 0, 0), (1, 1, 0, 0), (2, 1, 1, 0), (3, 1, 1, None), (4, 3, 1, 1), (5, 77, 1, 1)]
    found = MO.models_daily(requests, spark.createDataFrame(events, "request_id long, event_type string, status string, latency_ms double"),
                            spark.createDataFrame(feedback, "feedback_id long, request_id long, predicted int, actual int"))
    assert sorted(map(tuple, found.collect())) == [
        (7, D1, 2, 1, 2, 20.0, 2, 0.5, True), (7, D2, 1, 0, 0, None, 1, 1.0, False), (8, D2, 1, 0, 0, None, 0, None, False)]


def test_run_replaces_its_days_only(spark, tmp_path):
    def after(rows, days=None):
        daily_table.write_days(spark.createDataFrame(rows, "day date, n int"), str(tmp_path), days)
        return sorted(map(tuple, daily_table.read_days(spark, str(tmp_path)).select("day", "n").collect()))

    assert after([(D1, 1), (D2, 2), (D2, 3)]) == [(D1, 1), (D2, 2), (D2, 3)]
    assert after([(D2, 4)], [D2, D3]) == [(D1, 1), (D2, 4)]
    assert after([], [D1]) == [(D2, 4)]
    spark.createDataFrame([(D2, 9)], "day date, n int").write.parquet(f"{tmp_path}/rows/run={2**62}")  # stopped before its days were listed
    assert after([(D3, 5)], [D3]) == [(D2, 4), (D3, 5)]
    assert after([(D1, 6)]) == [(D1, 6)]


def test_days_run_one_by_one_equal_the_whole_run(spark, tiny):
    rows = lambda frame: sorted(map(str, frame.collect()))
    whole = monitoring.monitor_models_daily(spark, tiny)
    expected, days = rows(whole), sorted({r["day"] for r in whole.collect()})
    assert sum(r["requests"] for r in whole.collect()) == read_table(spark, tiny, "scoring_requests").count()
    assert rows(monitoring.monitor_models_daily(spark, tiny, days[:2])) == expected
