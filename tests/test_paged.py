"""The paged candle source with made-up exchange clients."""

from __future__ import annotations

import datetime as dt

import pytest

from candela.sources import paged as P

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)


class FakeExchange:
    """A made-up exchange: one candle per minute for 2,500 minutes; fails every third call once."""

    def __init__(self, options: dict):
        self.calls = 0
        self.flaky = options.get("flaky") == "1"

    def fetch_ohlcv(self, symbol, timeframe, since_ms, limit):
        self.calls += 1
        if self.flaky and self.calls % 3 == 1:
            raise ConnectionError("made-up outage")
        start = max(since_ms, MS)
        first = -(-(start - MS) // 60_000)
        out = []
        for k in range(first, min(first + limit, 2500)):
            t = MS + k * 60_000
            out.append([t, 1.0, 2.0, 0.5, 1.5, float(k)])
        return out


def test_read_slice_pages_and_closed_interval():
    rows = list(P.read_slice(FakeExchange({}), "A/B", "1m", MS, MS + 1200 * 60_000, page_size=500, pause=0))
    assert len(rows) == 1201
    assert rows[0][6:] == (1.5, 0.0) and rows[-1][7] == 1200.0


def test_retries_then_fails():
    class Down:
        def fetch_ohlcv(self, *a):
            raise ConnectionError("made-up outage")

    with pytest.raises(ConnectionError):
        list(P.read_slice(Down(), "A/B", "1m", MS, MS + 60_000, max_retries=3, retry_wait=0.0, pause=0))


def test_source_reads_every_slice_in_parallel(spark):
    df = P.paged_candles(
        spark, FakeExchange, ["A/B", "C/D"], "1m",
        T0.isoformat(), (T0 + dt.timedelta(minutes=2499)).isoformat(),
        slice_days=0.5, page_size=400, pause=0, retry_wait=0.0, **{"client.flaky": "1"},
    )
    assert df.rdd.getNumPartitions() == 8  # two symbols, four half-day slices each
    counts = dict(df.groupBy("symbol").count().collect())
    assert counts == {"A/B": 2500, "C/D": 2500}
    assert df.select("ts").distinct().count() == 2500


def test_slice_ends_when_the_exchange_repeats_its_latest_candle():
    class Repeating:
        """A made-up exchange that always answers with its latest candle."""

        calls = 0

        def fetch_ohlcv(self, symbol, timeframe, since_ms, limit):
            self.calls += 1
            return [[MS, 1.0, 1.0, 1.0, 1.0, 1.0]]

    client = Repeating()
    assert len(list(P.read_slice(client, "A/B", "1m", MS, MS + 60_000_000, pause=0))) == 1 and client.calls == 2
