"""Candle jobs: ingest raw pages, merge fetch runs, restrict, trim, index, cache, bars."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import labels as L
from candela.operators.gaps import missing_ranges
from candela.operators.split import chronological_index as _index
from candela.session import configure, job_dir
from candela.sources import candle_pages as CP
from candela.sources import upsert as U
from candela.sources.feature_table import FeatureTable
from candela.sources.files import list_dirs, path_exists, published_table, read_candle_files
from candela.sources.ranged_table import RangedCandles
from candela.sources.tables import read_table

CANDLE_COLUMNS = list(CP.CANDLE_COLUMNS)


def candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean candles of the folder's ``candle_pages``, written once per input folder and read back.

    Every indicator, label and split job starts from this table.  Writing it
    once means the raw pages are validated and deduplicated once, and the
    window jobs, which read their input several times (positions, blocks,
    running totals), scan a compact Parquet table instead of repeating the
    deduplicating aggregate.
    """
    root = job_dir(spark, "clean_candles", tables_dir, fresh=False)
    return published_table(
        spark, root, lambda: CP.clean_candles(read_table(spark, tables_dir, "candle_pages"))
    ).select(*CANDLE_COLUMNS)


def ingest_candle_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and deduplicate raw pages; write the candle table and the quarantine.

    The candle table is partitioned by symbol; the quarantine keeps rejected
    rows unchanged with their reason.  Returns the written candle table.
    """
    pages = read_table(spark, tables_dir, "candle_pages")
    clean, quarantine = CP.ingest_candles(pages)
    out = job_dir(spark, "ingest_candle_pages", tables_dir)
    quarantine.write.parquet(f"{out}/quarantine")
    clean.write.partitionBy("symbol").parquet(f"{out}/candles")
    written = spark.read.schema(clean.schema).parquet(f"{out}/candles")  # a symbol such as 000001 stays text
    return written.select(*CANDLE_COLUMNS)


def candles_from_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the raw array positions, one row per raw row, nothing removed."""
    return CP.candles_from_arrays(read_table(spark, tables_dir, "candle_pages"))


def dedupe_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete named candles, one per key, the first delivered copy winning."""
    named = CP.candles_from_arrays(read_table(spark, tables_dir, "candle_pages"))
    complete = named.dropna(subset=["ts", *CP.PRICE_COLUMNS])
    return CP.dedupe_candles(complete).select(*CANDLE_COLUMNS)


def merge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping fetch runs merged; the earliest run wins each candle."""
    merged = CP.merge_batches(read_table(spark, tables_dir, "candle_pages"))
    return merged.select(*CANDLE_COLUMNS, "source_fetch_id")


def upsert_candle_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fetch runs in order into a persistent candle table, the earlier run winning; resumes after a stop."""
    table = U.CandleTable(spark, job_dir(spark, "upsert_candle_pages", tables_dir, fresh=False, follow_changes=False))
    table.apply_all(read_table(spark, tables_dir, "candle_pages"))
    return table.read().select(*CANDLE_COLUMNS)


def update_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the new fetch runs to the stored feature table, with a report for each; returns its rows."""
    table = FeatureTable(spark, job_dir(spark, "update_features", tables_dir, fresh=False, follow_changes=False))
    table.apply_all(read_table(spark, tables_dir, "candle_pages"))
    return table.read()


def run_groups(sizes: list[tuple[int, int]], held: int, least: int) -> dict[int, int]:
    """The group of each fetch run, from the runs in order with their rows.

    Every group but the last brings as many rows as the table held before it, and ``least`` at the
    least, so the number of groups grows with the logarithm of the rows, not with the number of runs.
    """
    groups, number, size = {}, 0, 0
    for run, rows in sizes:
        groups[run] = number
        size += rows
        if size >= max(held, least):
            held, number, size = held + size, number + 1, 0
    return groups


def index_candle_table(spark: SparkSession, tables_dir: str, max_rows: int = 100_000) -> DataFrame:
    """Merge new fetch runs into the range-indexed candle table, earliest first; returns its index.

    Consecutive runs are merged together, with a report for each of them.
    """
    table = RangedCandles(spark, job_dir(spark, "index_candle_table", tables_dir, fresh=False, follow_changes=False), max_rows)
    pages = read_table(spark, tables_dir, "candle_pages")
    runs = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("run_started_at"), F.count(F.lit(1)).alias("n"))
    order = runs.join(table.runs(), "fetch_id", "left_anti").orderBy("run_started_at", "fetch_id").collect()
    held = table.index().agg(F.coalesce(F.sum("candles"), F.lit(0))).first()[0]
    groups = run_groups([(int(r["fetch_id"]), r["n"]) for r in order], held, max_rows)
    if groups:
        staged = job_dir(spark, "fetch_runs", tables_dir)
        dealt = spark.createDataFrame(list(groups.items()), "fetch_id long, part int")
        pages.join(dealt, "fetch_id").write.partitionBy("part").parquet(staged)
    last = {number: run for run, number in groups.items()}
    for number, run in last.items():
        table.merge(spark.read.schema(pages.schema).parquet(f"{staged}/part={number}"), f"up-to-run-{run}", by_run=True)
    return table.index()


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time ranges missing inside each candle series, to be fetched again."""
    return missing_ranges(candles(spark, tables_dir))


def time_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-02-16T00:00:00Z",
    end: str = "2026-03-02T00:00:00Z",
) -> DataFrame:
    """Candles with ``start <= ts <= end`` (both inclusive)."""
    return restrict(candles(spark, tables_dir), start, end).select(*CANDLE_COLUMNS)


def restrict(df: DataFrame, start: str, end: str) -> DataFrame:
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    return df.where((F.col("ts") >= lo) & (F.col("ts") <= hi))


def trim_horizon(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Every series without its last ``horizon`` rows."""
    return L.trim_horizon(candles(spark, tables_dir), horizon=horizon).select(*CANDLE_COLUMNS)


def chronological_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of each candle in time order within its series."""
    return _index(candles(spark, tables_dir)).select("symbol", "timeframe", "ts", F.col("pos").cast("long"))


def cached_candles_for(
    spark: SparkSession,
    tables_dir: str,
    symbol: str,
    timeframe: str,
    start: str,
    end: str,
    *,
    skip_fetch: bool = False,
) -> DataFrame:
    """Candles of one series and range, from the saved copy when there is one.

    The entry is keyed by symbol, timeframe, start and end.  Without an entry
    the range is built from the source and saved, unless ``skip_fetch``, in
    which case it is an error.
    """
    root = job_dir(spark, "cached_candles", tables_dir, fresh=False)
    entry = f"{root}/{_entry_name(symbol, timeframe, start, end)}"
    saved = [a for a in list_dirs(spark, entry) if path_exists(spark, f"{entry}/{a}/_SUCCESS")]
    if saved:
        return spark.read.parquet(f"{entry}/{saved[0]}").select(*CANDLE_COLUMNS)
    if skip_fetch:
        raise FileNotFoundError(f"no saved candles for {symbol} {timeframe} {start}..{end}")
    rows = restrict(candles(spark, tables_dir), start, end).where(
        (F.col("symbol") == symbol) & (F.col("timeframe") == timeframe)
    )
    # Each build writes its own attempt folder; a build that stopped half way
    # has no _SUCCESS mark and is never read.
    attempt = f"{entry}/attempt-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(attempt)
    return spark.read.parquet(attempt).select(*CANDLE_COLUMNS)


def _entry_name(symbol: str, timeframe: str, start: str, end: str) -> str:
    """A folder name that no other series or range shares."""
    return hashlib.sha256(json.dumps([symbol, timeframe, start, end]).encode()).hexdigest()


def cached_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest series over its whole span, through the cache (built on first call)."""
    configure(spark)
    bound = lambda ts: F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    series = (
        candles(spark, tables_dir)
        .groupBy("symbol", "timeframe")
        .agg(F.count(F.lit(1)).alias("n"), bound(F.min("ts")).alias("lo"), bound(F.max("ts")).alias("hi"))
        .orderBy(F.desc("n"), "symbol", "timeframe")
        .first()
    )
    return cached_candles_for(spark, tables_dir, series["symbol"], series["timeframe"], series["lo"], series["hi"])


def read_candles_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every candle CSV file in ``folder`` under the candle file schema."""
    return read_candle_files(spark, folder)


def bars_from_trades(spark: SparkSession, tables_dir: str, timeframe: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol from the folder's trades."""
    return B.bars_from_trades(read_table(spark, tables_dir, "trades"), timeframe)


# Oracle SQL (DuckDB) over the tables registered as views under their names.

# Valid raw rows, the first delivered copy of each (symbol, timeframe, ts).
CLEAN_CANDLES_SQL = """
WITH valid AS (
    SELECT row_id, fetched_at, symbol, timeframe, raw
    FROM candle_pages
    WHERE len(raw) = 6
      AND len(list_filter(raw, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, raw[1] ORDER BY fetched_at, row_id) AS rn
    FROM valid
)
SELECT symbol, timeframe, make_timestamp(CAST(raw[1] AS BIGINT) * 1000) AS ts,
       raw[2] AS open, raw[3] AS high, raw[4] AS low, raw[5] AS close, raw[6] AS volume
FROM ranked
WHERE rn = 1
"""

# Position of each clean candle in time order within its series.
CHRONOLOGICAL_INDEX_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts,
       CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS BIGINT) AS pos
FROM candles
"""

# One-minute OHLCV bars of usable trades, each trade id once.  NaN prices are
# tested on their text form, which holds for every NaN bit pattern.
MINUTE_BARS_SQL = """
WITH usable AS (
    SELECT DISTINCT trade_id, symbol, ts, price, qty
    FROM trades
    WHERE price > 0 AND lower(CAST(price AS VARCHAR)) NOT IN ('nan', '-nan') AND qty IS NOT NULL
), bucketed AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS bar
    FROM usable
)
SELECT symbol, bar AS ts,
       arg_min(price, struct_pack(t := ts, i := trade_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(t := ts, i := trade_id)) AS close,
       sum(qty) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM bucketed
GROUP BY symbol, bar
"""

# Raw arrays named by position, one row per raw row; NaN and missing elements are null.
# NaN is tested on its text form, which holds for every NaN bit pattern.
NAMED_ARRAYS_SQL = """
WITH el AS (
    SELECT row_id, symbol, timeframe, fetched_at,
           list_transform(raw, lambda x: CASE WHEN lower(CAST(x AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE x END) AS v
    FROM candle_pages
)
SELECT row_id, symbol, timeframe, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN abs(v[1]) < 1e14 THEN make_timestamp(CAST(floor(v[1]) AS BIGINT) * 1000) END AS ts,
       v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close, v[6] AS volume
FROM el
"""

# Complete named candles, the earliest delivered copy of each key.
FIRST_COPY_SQL = f"""
WITH named AS ({NAMED_ARRAYS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY fetched_at, row_id) AS rn
    FROM named
    WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, timeframe, ts, open, high, low, close, volume FROM ranked WHERE rn = 1
"""

# Valid rows merged across fetch runs: the earliest run wins, then the smallest row id.
MERGED_RUNS_SQL = """
WITH runs AS (
    SELECT fetch_id, min(fetched_at) AS started FROM candle_pages GROUP BY fetch_id
),
valid AS (
    SELECT p.row_id, p.fetch_id, p.symbol, p.timeframe, p.raw, r.started
    FROM candle_pages p JOIN runs r USING (fetch_id)
    WHERE len(p.raw) = 6
      AND len(list_filter(p.raw, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, raw[1] ORDER BY started, fetch_id, row_id) AS rn
    FROM valid
)
SELECT symbol, timeframe, make_timestamp(CAST(raw[1] AS BIGINT) * 1000) AS ts,
       raw[2] AS open, raw[3] AS high, raw[4] AS low, raw[5] AS close, raw[6] AS volume,
       fetch_id AS source_fetch_id
FROM ranked
WHERE rn = 1
"""

# Each series without its last 30 rows.
TRIMMED_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts, open, high, low, close, volume
FROM candles
QUALIFY lead(ts, 30) OVER (PARTITION BY symbol, timeframe ORDER BY ts) IS NOT NULL
"""

# Clean candles with 2026-02-16 <= ts <= 2026-03-02, both ends inclusive.
TIME_RANGE_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT * FROM candles
WHERE ts BETWEEN TIMESTAMP '2026-02-16 00:00:00' AND TIMESTAMP '2026-03-02 00:00:00'
"""

# The longest series (most rows; ties by symbol, then timeframe) over its whole span.
LONGEST_SERIES_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
top AS (
    SELECT symbol, timeframe FROM candles
    GROUP BY symbol, timeframe
    ORDER BY count(*) DESC, symbol, timeframe
    LIMIT 1
)
SELECT c.symbol, c.timeframe, c.ts, c.open, c.high, c.low, c.close, c.volume
FROM candles c JOIN top t ON c.symbol = t.symbol AND c.timeframe = t.timeframe
"""

# Per pair of neighbouring candles of a series with times missing between them.
MISSING_RANGES_SQL = """
WITH clean AS (
    SELECT DISTINCT symbol, timeframe, CAST(floor(raw[1]) AS BIGINT) * 1000 AS t
    FROM candle_pages
    WHERE len(raw) = 6 AND len(list_filter(raw, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
pairs AS (
    SELECT *, lead(t) OVER (PARTITION BY symbol, timeframe ORDER BY t) AS following,
           CAST(regexp_extract(timeframe, '^[0-9]+') AS BIGINT) * 1000000
           * CASE right(timeframe, 1) WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END AS step
    FROM clean
    WHERE regexp_full_match(timeframe, '0*[1-9][0-9]*[mhd]')
)
SELECT symbol, timeframe, make_timestamp(t + step) AS start_ts,
       make_timestamp(t + (following - t - 1) // step * step) AS end_ts, (following - t - 1) // step AS missing
FROM pairs
WHERE following - t > step
"""
