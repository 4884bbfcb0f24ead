"""A stored candle table in few files, with an index of the time ranges that each file holds.

A merge reads and rewrites only the files whose ranges meet those of the new rows.  Of two copies of
a candle the one from the earlier fetch run stays, whichever arrived first, so rows may come in any
batches and more than once.  Layout under the table's folder::

    <attempt>/files/part=<n>/   candles that one merge wrote, at most ``max_rows`` in each part
    <attempt>/index/            the parts of the whole table after it, one row per part and series
    <attempt>/runs/             when each fetch run began
    <attempt>/quarantine/       malformed rows that came with it, with their reason
    <attempt>/report/           rows and files read and written
    <attempt>/run_report/       the same for each fetch run, where a merge takes in several
    commits/<n>__<attempt>__<batch>   empty mark, written last

Only marked attempts are read, and a marked batch is never merged again.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.sources import candle_pages as CP
from candela.sources.files import list_files, path_exists, read_json_doc, touch, write_json_doc

SERIES = list(CP.SERIES_KEYS)
RANK = ["run_started_at", "fetch_id", "fetched_at", "row_id"]
ROWS = (
    "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double, "
    "run_started_at timestamp, fetch_id long, fetched_at timestamp, row_id long"
)
INDEX = "file string, symbol string, timeframe string, first_ts timestamp, last_ts timestamp, candles long"
RUNS = "fetch_id long, run_started_at timestamp"
RUN_REPORT = "fetch_id long, rows long, files_read long, files_written long"


class RangedCandles:
    """``max_rows`` is the largest number of candles in a file."""

    def __init__(self, spark: SparkSession, root: str, max_rows: int = 100_000):
        self.spark, self.root, self.max_rows = spark, root.rstrip("/"), max_rows

    def commits(self) -> list[tuple[int, str, str]]:
        """Number, attempt and batch name of every merge, in order."""
        marks = (name.split("__", 2) for name in list_files(self.spark, f"{self.root}/commits"))
        return sorted((int(number), attempt, batch) for number, attempt, batch in marks)

    def _latest(self, part: str, schema: str) -> DataFrame:
        done = self.commits()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{done[-1][1]}/{part}")

    def index(self) -> DataFrame:
        """File, series, first and last time and number of candles, for every series in every file."""
        return self._latest("index", INDEX)

    def runs(self) -> DataFrame:
        """Every fetch run that was merged, and when it began."""
        return self._latest("runs", RUNS)

    def _files(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).parquet(*(f"{self.root}/{name}" for name in names))

    def read(self, by_run: bool = False) -> DataFrame:
        """All candles, with ``by_run`` also the ``fetch_id`` of the run that each came from."""
        rows = self._files([r["file"] for r in self.index().select("file").distinct().collect()])
        return rows.select(*CP.CANDLE_COLUMNS, *(["fetch_id"] if by_run else []))

    def quarantine(self) -> DataFrame | None:
        """All malformed rows so far, each once; None before the first merge."""
        folders = [f"{self.root}/{attempt}/quarantine" for _, attempt, _ in self.commits()]
        return self.spark.read.parquet(*folders) if folders else None

    def reports(self) -> dict[str, dict]:
        """By batch: rows that arrived, and files and candles read and written."""
        return {batch: read_json_doc(self.spark, f"{self.root}/{attempt}/report") for _, attempt, batch in self.commits()}

    def run_reports(self) -> DataFrame:
        """By fetch run: valid rows that arrived, files read that they overlap, and files written that hold their range."""
        folders = [f"{self.root}/{attempt}/run_report" for _, attempt, _ in self.commits()]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        return self.spark.read.schema(RUN_REPORT).parquet(*folders) if folders else self.spark.createDataFrame([], RUN_REPORT)

    def _by_run(self, valid: DataFrame, read: DataFrame, written: DataFrame) -> DataFrame:
        """One row per fetch run from the parts of the index that the merge read and wrote."""
        spans = valid.groupBy("fetch_id", *SERIES).agg(F.min("ts").alias("low"), F.max("ts").alias("high"), F.count(F.lit(1)).alias("rows"))
        parts = read.withColumn("old", F.lit(True)).unionByName(written.withColumn("old", F.lit(False)))
        meets = (F.col("first_ts") <= F.col("high")) & (F.col("last_ts") >= F.col("low"))
        met = spans.join(parts, SERIES).where(meets).groupBy("fetch_id").agg(
            F.count_distinct(F.when(F.col("old"), F.col("file"))).alias("files_read"),
            F.count_distinct(F.when(~F.col("old"), F.col("file"))).alias("files_written"),
        )
        return spans.groupBy("fetch_id").agg(F.sum("rows").alias("rows")).join(met, "fetch_id")

    def _overlapping(self, index: DataFrame, ranges: DataFrame) -> list[str]:
        """Files that share a time range with new rows.

        A file taken in for one series brings rows of others, between which files may lie that were
        not taken.  The ranges grow until no such file is left, so ranges in the new files never
        overlap those in the old ones.
        """
        names: list[str] = []
        while True:
            ranges = ranges.groupBy(*SERIES).agg(F.min("first_ts").alias("low"), F.max("last_ts").alias("high"))
            meets = (F.col("first_ts") <= F.col("high")) & (F.col("last_ts") >= F.col("low"))
            found = [r["file"] for r in index.join(ranges, SERIES).where(meets).select("file").distinct().collect()]
            if len(found) == len(names):
                return found
            names = found
            taken = index.where(F.col("file").isin(names)).select(*SERIES, "first_ts", "last_ts")
            ranges = ranges.select(*SERIES, F.col("low").alias("first_ts"), F.col("high").alias("last_ts")).unionByName(taken)

    def merge(self, pages: DataFrame, batch: str, by_run: bool = False) -> bool:
        """Merge fetched rows under a batch name; False when that batch is in the table already.

        ``by_run`` reports each fetch run of the batch as well.
        """
        done = self.commits()
        if batch in (name for _, _, name in done):
            return False
        attempt = uuid.uuid4().hex[:12]
        out = f"{self.root}/{attempt}"
        index = self.index()

        began = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("run_started_at")).unionByName(self._latest("runs", RUNS))
        began.groupBy("fetch_id").agg(F.min("run_started_at").alias("run_started_at")).write.parquet(f"{out}/runs")
        valid, rejected = CP.split_valid(pages)
        rejected.write.parquet(f"{out}/quarantine")
        ranked = valid.join(self.spark.read.schema(RUNS).parquet(f"{out}/runs"), "fetch_id")
        CP.first_delivered(ranked, RANK, extra=tuple(RANK)).write.parquet(f"{out}/new")
        new = self.spark.read.schema(ROWS).parquet(f"{out}/new")

        arrived = new.count()
        sizes = {r["file"]: r["n"] for r in index.groupBy("file").agg(F.sum("candles").alias("n")).collect()}
        read = self._overlapping(index, new.select(*SERIES, F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))) if arrived else []
        held = sum(sizes.values())
        rows = arrived + sum(sizes[name] for name in read)
        if len(sizes) - len(read) + -(-rows // self.max_rows) > 1 + 2 * held / self.max_rows:
            read, rows = list(sizes), arrived + held  # too many small files: join them all
        written = self._write(self._files(read).unionByName(new), f"{attempt}/files") if arrived else self.spark.createDataFrame([], INDEX)
        index.where(~F.col("file").isin(read)).unionByName(written).write.parquet(f"{out}/index")

        after = self.spark.read.schema(INDEX).parquet(f"{out}/index").where(F.col("file").startswith(attempt))
        totals = after.agg(F.count_distinct("file").alias("files"), F.coalesce(F.sum("candles"), F.lit(0)).alias("candles")).first()
        report = {"rows": arrived, "files_read": len(read), "candles_read": rows - arrived, "files_written": totals["files"], "candles_written": totals["candles"]}
        write_json_doc(self.spark, report, f"{out}/report")
        if by_run:
            self._by_run(valid, index.where(F.col("file").isin(read)), after).write.parquet(f"{out}/run_report")
        touch(self.spark, f"{self.root}/commits/{len(done)}__{attempt}__{batch}")
        return True

    def _write(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write rows, one of each candle, as files of equal size in series and time order; returns their index."""
        CP.first_delivered(rows, RANK, extra=tuple(RANK)).write.parquet(f"{self.root}/{folder}-unsorted")
        merged = self.spark.read.schema(ROWS).parquet(f"{self.root}/{folder}-unsorted")
        total = merged.count()
        size = -(-total // -(-total // self.max_rows))
        before = Window.orderBy(*SERIES).rowsBetween(Window.unboundedPreceding, -1)  # one row per series
        series = merged.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
        series = series.select(*SERIES, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
        placed = S.positions(merged, SERIES).join(series, SERIES)
        part = F.floor((F.col("_before") + F.col(S.POS) - 1) / F.lit(size)).cast("long")
        placed = placed.withColumn("part", part).drop("_before", S.POS)
        placed.repartition("part").sortWithinPartitions("part", *SERIES, "ts").write.partitionBy("part").parquet(f"{self.root}/{folder}")
        stored = self.spark.read.schema(f"{ROWS}, part long").parquet(f"{self.root}/{folder}")
        return stored.groupBy(F.concat(F.lit(f"{folder}/part="), F.col("part").cast("string")).alias("file"), *SERIES).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("candles")
        )
