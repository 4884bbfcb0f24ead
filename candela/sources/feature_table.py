"""A stored table of full-profile features that follows its candles as fetch runs bring them.

All runs that wait are applied in one update, which leaves the same rows as one update for each, and
every run has its report.  Most fetch runs append to a series.  The table keeps the end of each series: the last candles that any
indicator reads, with the running totals of the average price.  With these, new candles cost only
themselves.  Where a run changes candles before the end, the series is worked out again from there.
Layout under the table's folder::

    candles/                      the candle table, see ``ranged_table``
    fetched/<name>/               fetched rows that an update took in
    <attempt>/features/           rows that one update added or changed
    <attempt>/ends/               the end of every series after it
    <attempt>/report/             numbers of rows added and worked out again
    <attempt>/run_report/         the same for each fetch run, where an update takes in several
    commits/<n>__<attempt>__<run> empty mark, written last
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.arith import div
from candela.operators import indicators as I
from candela.operators import series as S
from candela.sources import candle_pages as CP
from candela.sources.files import list_files, path_exists, read_json_doc, touch, write_json_doc
from candela.sources.ranged_table import RangedCandles

SERIES, KEYS, CANDLE = list(CP.SERIES_KEYS), list(CP.CANDLE_KEYS), list(CP.CANDLE_COLUMNS)
KEPT = I.ema_lookback(I.MACD_SLOW) + I.ema_lookback(I.MACD_SIGNAL)  # no indicator reads further back
TOTALS = ["total_cv", "total_v"]  # of close times volume, and of volume, up to a row
RUN_REPORT = "fetch_id long, rows_added long, rows_recomputed long"
_SUMS = ["_cum_cv", "_carry_cv", "_cum_v", "_carry_v"]


class FeatureTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.candles = RangedCandles(spark, f"{self.root}/candles")

    def commits(self) -> list[tuple[int, str, str]]:
        """Number, attempt and name of every run, in order."""
        marks = (name.split("__", 2) for name in list_files(self.spark, f"{self.root}/commits"))
        return sorted((int(number), attempt, run) for number, attempt, run in marks)

    def reports(self) -> dict[str, dict]:
        """By run: rows in the table, rows added, and earlier rows worked out again."""
        return {run: read_json_doc(self.spark, f"{self.root}/{attempt}/report") for _, attempt, run in self.commits()}

    def run_reports(self) -> DataFrame:
        """By fetch run: rows added, and earlier rows worked out again, as if runs came one at a time."""
        folders = [f"{self.root}/{attempt}/run_report" for _, attempt, _ in self.commits()]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        return self.spark.read.schema(RUN_REPORT).parquet(*folders) if folders else self.spark.createDataFrame([], RUN_REPORT)

    def read(self) -> DataFrame:
        """One row per candle with its features as of the last run."""
        done = self.commits()
        if not done:
            return I.features(self.candles.read(), "full")
        rows = self.spark.read.parquet(*(f"{self.root}/{attempt}/features" for _, attempt, _ in done))
        values = [c for c in rows.columns if c not in (*KEYS, "version")]
        latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "version").alias("row"))
        return latest.select(*KEYS, "row.*")

    def _ends(self) -> DataFrame:
        done = self.commits()
        if not done:
            return self.candles.read().limit(0).withColumns({c: F.lit(0.0) for c in TOTALS})
        return self.spark.read.parquet(f"{self.root}/{done[-1][1]}/ends")

    def apply_all(self, pages: DataFrame) -> list[int]:
        """Apply every fetch run that is not in the features yet; returns them, earliest first.

        Where a call stopped after its candles were merged, its runs are completed before the others.
        """
        merged = self.candles.runs().select("fetch_id", F.lit(True).alias("merged"))
        waiting = CP.batch_order(pages).join(self.run_reports(), "fetch_id", "left_anti").join(merged, "fetch_id", "left")
        order = [(int(r["fetch_id"]), bool(r["merged"])) for r in waiting.orderBy("run_started_at", "fetch_id").collect()]
        for begun in (True, False):
            runs = [run for run, was_merged in order if was_merged == begun]
            if runs:
                staged = f"{self.root}/fetched/{uuid.uuid4().hex[:12]}"
                chosen = self.spark.createDataFrame([(run,) for run in runs], "fetch_id long")
                pages.join(chosen, "fetch_id", "left_semi").select(*pages.columns).write.parquet(staged)
                self.update(self.spark.read.schema(pages.schema).parquet(staged), f"up-to-run-{runs[-1]}", by_run=True)
        return [run for run, _ in order]

    def _by_run(self, pages: DataFrame, changed: DataFrame, stored: DataFrame) -> DataFrame:
        """The report of each fetch run, from the candles that all of them changed and those stored before.

        A run has its series worked out again from its first changed candle on: rows stored before, and
        rows of earlier runs.  Only runs that begin before the end of their series have any.
        """
        runs = CP.batch_order(pages).select("fetch_id", "run_order")
        rows = changed.join(runs, "fetch_id").join(stored.select(*KEYS, F.lit(True).alias("known")), KEYS, "left")
        new = F.col("known").isNull()
        spans = rows.groupBy(*SERIES, "fetch_id", "run_order").agg(
            F.min("ts").alias("low"), F.max("ts").alias("high"), F.count_if(new).alias("rows_added")
        )
        earlier = Window.partitionBy(*SERIES).orderBy("run_order").rowsBetween(Window.unboundedPreceding, -1)
        ends = stored.groupBy(*SERIES).agg(F.max("ts").alias("end"))
        late = spans.withColumn("before", F.max("high").over(earlier)).join(ends, SERIES, "left")
        late = late.where(F.col("low") <= F.greatest("before", "end")).select(*SERIES, "fetch_id", "run_order", "low")
        held = stored.select(*SERIES, "ts", F.lit(None).alias("came")).unionByName(rows.where(new).select(*SERIES, "ts", F.col("run_order").alias("came")))
        there = (F.col("ts") >= F.col("low")) & (F.col("came").isNull() | (F.col("came") < F.col("run_order")))
        again = late.join(held, SERIES).where(there).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows_recomputed"))
        added = spans.groupBy("fetch_id").agg(F.sum("rows_added").alias("rows_added"))
        found = runs.join(added, "fetch_id", "left").join(again, "fetch_id", "left")
        return found.select("fetch_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_added", "rows_recomputed")])

    def update(self, pages: DataFrame, run: str, by_run: bool = False) -> bool:
        """Merge fetched rows and bring the features up to date; False when the run was applied before.

        ``by_run`` reports each fetch run of the rows as well.

        Changed candles are found by comparing both tables from the run's first time on, so a run that
        broke off after its candles were merged is completed when it is applied again.
        """
        done = self.commits()
        if run in (name for _, _, name in done):
            return False
        self.candles.merge(pages, run)
        attempt = uuid.uuid4().hex[:12]
        out = f"{self.root}/{attempt}"

        valid, _ = CP.split_valid(pages)
        began = valid.groupBy(*SERIES).agg(F.min("ts").alias("_from"))
        since = lambda rows: rows.join(began, SERIES).where(F.col("ts") >= F.col("_from")).drop("_from")
        stored = since(self.read().select(*CANDLE)) if done else self.candles.read().limit(0)
        since(self.candles.read(by_run=True)).join(stored, CANDLE, "left_anti").write.parquet(f"{out}/changed")
        if by_run:
            self._by_run(pages, self.spark.read.parquet(f"{out}/changed"), stored).write.parquet(f"{out}/run_report")
        changed = self.spark.read.parquet(f"{out}/changed").groupBy(*SERIES).agg(F.min("ts").alias("_from"))

        ends = self._ends()
        last = ends.groupBy(*SERIES).agg(F.max("ts").alias("_end"))
        plan = changed.join(last, SERIES, "left").withColumn("_append", F.col("_from") > F.col("_end"))  # null for a new series
        later = F.col("_append").isNull() | ~F.col("_append") | (F.col("ts") >= F.col("_from"))
        rows = self.candles.read().join(plan, SERIES).where(later).withColumns({c: F.lit(None).cast("double") for c in TOTALS})
        before = ends.join(plan.where("_append"), SERIES).select(*rows.columns)
        rows.unionByName(before).write.parquet(f"{out}/input")
        rows = self.spark.read.parquet(f"{out}/input")

        # what the running totals held before the first row of a kept end
        base = rows.groupBy(*SERIES, "_from").agg(F.min_by(F.struct("close", "volume", *TOTALS), "ts").alias("f"))
        base = base.select(
            *SERIES, "_from",
            F.coalesce(F.col("f.total_cv") - F.col("f.close") * F.col("f.volume"), F.lit(0.0)).alias("_base_cv"),
            F.coalesce(F.col("f.total_v") - F.col("f.volume"), F.lit(0.0)).alias("_base_v"),
        )
        found = I.indicator_table(rows.select(*CANDLE), [*I.FULL_FEATURES, *_SUMS], profile="full", keep=I.PRICES).join(base, SERIES)
        found = found.withColumns({f"total_{x}": F.col(f"_cum_{x}") + F.col(f"_carry_{x}") + F.col(f"_base_{x}") for x in ("cv", "v")})
        found = found.withColumn("vwap", div(F.col("total_cv"), F.col("total_v"))).withColumn("price_vwap_ratio", div(F.col("close"), F.col("vwap")))
        found.drop(*_SUMS, "_base_cv", "_base_v").write.parquet(f"{out}/found")
        found = self.spark.read.parquet(f"{out}/found")

        new = found.where(F.col("ts") >= F.col("_from")).select(*KEYS, *I.PRICES, *I.FULL_FEATURES, F.lit(len(done)).alias("version"))
        new.write.parquet(f"{out}/features")
        kept = S.positions(found.select(*CANDLE, *TOTALS), SERIES, with_count=True).where(F.col(S.POS) > F.col(S.COUNT) - KEPT)
        kept.select(*ends.columns).unionByName(ends.join(changed, SERIES, "left_anti")).write.parquet(f"{out}/ends")

        written = self.spark.read.parquet(f"{out}/features").count()
        total = self.candles.index().agg(F.coalesce(F.sum("candles"), F.lit(0))).first()[0]
        before = read_json_doc(self.spark, f"{self.root}/{done[-1][1]}/report")["rows"] if done else 0
        write_json_doc(self.spark, {"rows": total, "rows_added": total - before, "rows_recomputed": written - total + before}, f"{out}/report")
        touch(self.spark, f"{self.root}/commits/{len(done)}__{attempt}__{run}")
        return True
