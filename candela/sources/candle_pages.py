"""Raw paged candle rows to clean candle series.

Exchanges deliver candles as six-number arrays ``[epoch_ms, open, high, low,
close, volume]`` in pages; overlapping fetch runs deliver some candles twice.
This module names the positions, quarantines malformed rows with a reason,
and keeps one candle per ``(symbol, timeframe, ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.arith import nan_to_null

SERIES_KEYS = ("symbol", "timeframe")
CANDLE_KEYS = ("symbol", "timeframe", "ts")
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
CANDLE_COLUMNS = CANDLE_KEYS + PRICE_COLUMNS

# Epoch milliseconds from this magnitude on do not fit a timestamp.
_MAX_EPOCH_MS = 9.2e15


def _epoch_to_ts(e):
    return F.when(
        F.abs(e) < F.lit(_MAX_EPOCH_MS),
        F.timestamp_millis(F.floor(e).cast("bigint")),
    )


def candles_from_arrays(pages: DataFrame) -> DataFrame:
    """Name the six array positions, one output row per input row.

    A short array or a null element gives null in that column and NaN
    becomes null; nothing is removed.
    """
    el = [nan_to_null(F.get(F.col("raw"), i)) for i in range(6)]
    return pages.select(
        "row_id",
        "symbol",
        "timeframe",
        "fetched_at",
        _epoch_to_ts(el[0]).alias("ts"),
        *[e.alias(n) for e, n in zip(el[1:], PRICE_COLUMNS)],
    )


def rejection_reason(raw):
    """Why a raw array cannot be a candle, or null when it can."""

    def bad(pred):
        return F.exists(raw, pred)

    return (
        F.when(raw.isNull(), F.lit("null_array"))
        .when(F.size(raw) != 6, F.lit("wrong_length"))
        .when(bad(lambda x: x.isNull()), F.lit("null_element"))
        .when(bad(lambda x: F.isnan(x)), F.lit("nan_element"))
        .when(bad(lambda x: F.abs(x) == F.lit(float("inf"))), F.lit("infinite_element"))
        .when(F.abs(F.get(raw, 0)) >= F.lit(_MAX_EPOCH_MS), F.lit("bad_time"))
    )


def split_valid(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows as named candles with provenance, quarantined raw rows with reason)."""
    tagged = pages.withColumn("reason", rejection_reason(F.col("raw")))
    quarantine = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).select(
        "row_id",
        "fetch_id",
        "symbol",
        "timeframe",
        "fetched_at",
        F.timestamp_millis(F.floor(F.get("raw", 0)).cast("bigint")).alias("ts"),
        *[F.get("raw", i + 1).alias(n) for i, n in enumerate(PRICE_COLUMNS)],
    )
    return valid, quarantine


def first_delivered(rows: DataFrame, order: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per candle key: the row smallest in ``order``.

    An aggregate with ``min_by`` instead of a ranking window: the partial
    aggregate runs before the shuffle, so a key delivered many times ships one
    row per task, not every copy.
    """
    payload = F.struct(*[F.col(c) for c in PRICE_COLUMNS + extra])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        rows.groupBy(*CANDLE_KEYS)
        .agg(F.min_by(payload, rank).alias("_first"))
        .select(*CANDLE_KEYS, *[F.col(f"_first.{c}").alias(c) for c in PRICE_COLUMNS + extra])
    )


def dedupe_candles(candles: DataFrame) -> DataFrame:
    """Keep the first delivered copy of each candle: earliest ``fetched_at``, then ``row_id``."""
    return first_delivered(candles, ["fetched_at", "row_id"])


def ingest_candles(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean candles, quarantine) from raw candle pages."""
    valid, quarantine = split_valid(pages)
    return dedupe_candles(valid), quarantine


def clean_candles(pages: DataFrame) -> DataFrame:
    return ingest_candles(pages)[0]


def batch_order(pages: DataFrame) -> DataFrame:
    """Fetch runs in application order: smallest ``fetched_at``, ties by ``fetch_id``.

    One row per fetch run, so the table stays small however many candles a
    run delivers.
    """
    runs = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("run_started_at"))
    return runs.select(
        "fetch_id",
        "run_started_at",
        F.struct("run_started_at", "fetch_id").alias("run_order"),
    )


def merge_batches(pages: DataFrame) -> DataFrame:
    """Union overlapping fetch runs; the earliest run wins each candle key.

    Within a run the smallest ``row_id`` wins.  The result carries the run a
    candle came from in ``source_fetch_id``.
    """
    valid, _ = split_valid(pages)
    # One row per fetch run: Spark broadcasts it when its measured size allows.
    ranked = valid.join(batch_order(pages), "fetch_id")
    merged = first_delivered(
        ranked.withColumn("source_fetch_id", F.col("fetch_id")),
        ["run_order", "row_id"],
        extra=("source_fetch_id",),
    )
    return merged
