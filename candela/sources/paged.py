"""Candles from a paged exchange client, as a Spark data source.

The read is split into one input partition per symbol and time slice, so
many slices are fetched at once on the executors.  Within a slice the
client is asked for pages of up to ``page_size`` candles starting at a
cursor; the cursor moves to one millisecond past the last candle of the
page, and an empty or short page, or a candle past the slice end, ends the
slice.  Both ends of the range are inclusive.

A failed page is retried: ``max_retries`` counts all attempts, and attempt
``k`` (from 0) waits ``2**k * retry_wait`` seconds before the next.  When
every attempt fails the read fails rather than returning partial data.
Pages are ``pause`` seconds apart, to respect exchange rate limits.

The caller passes a client factory: a function of the options whose names
start with ``client.`` (prefix removed) that returns an object with
``fetch_ohlcv(symbol, timeframe, since_ms, limit) -> list[list[float]]``,
rows ``[epoch_ms, open, high, low, close, volume]`` in time order.  The
factory is shipped to the executors with the source and called once per
partition, so each task opens its own connection.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "symbol string, timeframe string, ts timestamp, "
    "open double, high double, low double, close double, volume double"
)
DAY_MS = 86_400_000


def _ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def client_options(options: dict) -> dict:
    return {k[len("client."):]: v for k, v in options.items() if k.startswith("client.")}


class Slice(InputPartition):
    def __init__(self, symbol: str, start_ms: int, end_ms: int):
        super().__init__(None)
        self.symbol = symbol
        self.start_ms = start_ms
        self.end_ms = end_ms


def fetch_with_retry(fetch, max_retries: int, retry_wait: float):
    """Call ``fetch()``; up to ``max_retries`` attempts in all, waiting 2**k * retry_wait after attempt k."""
    for attempt in range(max_retries):
        try:
            return fetch()
        except Exception:
            if attempt == max_retries - 1:
                raise
            time.sleep((2**attempt) * retry_wait)
    raise ValueError("max_retries must be at least 1")


def read_slice(client, symbol: str, timeframe: str, start_ms: int, end_ms: int, *, page_size: int = 1000,
               max_retries: int = 5, retry_wait: float = 1.0, pause: float = 1.0) -> Iterator[tuple]:
    """Candles of one symbol with ``start_ms <= epoch_ms <= end_ms``, page by page."""
    cursor = start_ms
    while cursor <= end_ms:
        page = fetch_with_retry(
            lambda: client.fetch_ohlcv(symbol, timeframe, cursor, page_size), max_retries, retry_wait
        )
        if not page:
            return
        for row in page:
            epoch = int(row[0])
            if epoch > end_ms:
                return
            if epoch >= cursor:
                yield (
                    symbol,
                    timeframe,
                    dt.datetime.fromtimestamp(epoch / 1000, tz=dt.timezone.utc),
                    *(None if v is None else float(v) for v in row[1:6]),
                )
        if int(page[-1][0]) < cursor:  # nothing new: the exchange repeats its latest candles
            return
        cursor = int(page[-1][0]) + 1
        if pause > 0:
            time.sleep(pause)


class PagedCandleReader(DataSourceReader):
    def __init__(self, options: dict, factory: Callable[[dict], object]):
        self.options = options
        self.factory = factory
        self.symbols = [s.strip() for s in options["symbols"].split(",") if s.strip()]
        self.timeframe = options.get("timeframe", "1m")
        self.start_ms = _ms(options["start"])
        self.end_ms = _ms(options["end"]) if options.get("end") else int(time.time() * 1000)
        self.slice_ms = int(float(options.get("slice_days", "7")) * DAY_MS)

    def partitions(self):
        parts = []
        for symbol in self.symbols:
            a = self.start_ms
            while a <= self.end_ms:
                b = min(a + self.slice_ms - 1, self.end_ms)
                parts.append(Slice(symbol, a, b))
                a = b + 1
        return parts

    def read(self, partition: Slice):
        client = self.factory(client_options(self.options))
        yield from read_slice(
            client,
            partition.symbol,
            self.timeframe,
            partition.start_ms,
            partition.end_ms,
            page_size=int(self.options.get("page_size", "1000")),
            max_retries=int(self.options.get("max_retries", "5")),
            retry_wait=float(self.options.get("retry_wait", "1.0")),
            pause=float(self.options.get("pause", "1.0")),
        )


def source_for(factory: Callable[[dict], object]) -> type[DataSource]:
    """A ``paged_candles`` data source class bound to ``factory``."""

    class PagedCandleSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_candles"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return PagedCandleReader(dict(self.options), factory)

    return PagedCandleSource


def paged_candles(
    spark,
    factory: Callable[[dict], object],
    symbols: list[str],
    timeframe: str,
    start: str,
    end: str | None = None,
    **options,
):
    """Read candles for ``symbols`` between ``start`` and ``end`` (inclusive) through the client.

    The source and the factory travel to the executors by value, so neither
    module has to be installed there.
    """
    for module in {__name__, factory.__module__}:
        if module in sys.modules and module != "__main__":
            cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(source_for(factory))
    reader = (
        spark.read.format("paged_candles")
        .option("symbols", ",".join(symbols))
        .option("timeframe", timeframe)
        .option("start", start)
    )
    if end:
        reader = reader.option("end", end)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
