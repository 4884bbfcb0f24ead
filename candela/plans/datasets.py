"""Dataset jobs: labels, splits, the two prepared tables, their files and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import dataset as D
from candela.operators import indicators as I
from candela.operators import labels as L
from candela.operators.split import out_of_time_split as _split
from candela.plans.candles import CLEAN_CANDLES_SQL, candles
from candela.session import job_dir
from candela.sources import files as FS

KEYS = ["symbol", "timeframe", "ts"]


def full_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candles with the full-profile features, computed once per input folder."""
    root = job_dir(spark, "full_features", tables_dir, fresh=False)
    return FS.published_table(spark, root, lambda: I.features(candles(spark, tables_dir), "full"))


def compact_labelled(spark: SparkSession, tables_dir: str, horizon: int = 30, threshold: float = 0.5) -> DataFrame:
    """The candles with compact features and labels, rows with missing inputs included, computed once."""
    root = job_dir(spark, f"compact_labelled_h{horizon}_t{threshold}", tables_dir, fresh=False)
    return FS.published_table(spark, root, lambda: D.label_compact(candles(spark, tables_dir), horizon=horizon, threshold=threshold))


def label_first_touch_pct(spark, tables_dir, horizon: int = 30, threshold: float = 0.5):
    """Percent-barrier label of every candle over rows i..i+H-1."""
    return L.label_pct(candles(spark, tables_dir), horizon=horizon, threshold=threshold).select(*KEYS, "target")


def label_first_touch_level(spark, tables_dir, horizon: int = 30, threshold: float = 0.5):
    """Level-barrier label over rows i+1..i+H; the last H rows of a series are dropped."""
    return L.label_level(candles(spark, tables_dir), horizon=horizon, threshold=threshold).select(*KEYS, "target")


def out_of_time_split(spark, tables_dir, test_size: float = 0.3):
    """The earliest share of each series trains, the rest tests."""
    return _split(candles(spark, tables_dir), test_size=test_size).select(*KEYS, "split")


def drop_incomplete(spark, tables_dir, finite: bool = False):
    """Full-profile feature rows with every input present (optionally finite)."""
    table = full_features(spark, tables_dir)
    return D.drop_incomplete(table, I.model_inputs("full"), finite_only=finite).select(*KEYS, "close")


def infinite_audit(spark, tables_dir, min_count: int = 2):
    """Infinite values per full-profile input, columns with at least ``min_count``."""
    table = full_features(spark, tables_dir)
    return D.infinite_audit(table, I.model_inputs("full"), min_count=min_count)


def prepared_full(spark, tables_dir, horizon: int = 30, threshold: float = 0.5) -> DataFrame:
    """Full-profile rows with every input, labelled; the last rows of each series dropped."""
    kept = D.drop_incomplete(full_features(spark, tables_dir), I.model_inputs("full"))
    return L.label_pct_then_trim(kept, horizon=horizon, threshold=threshold).select(*KEYS, *I.model_inputs("full"), "target")


def prepared_compact(spark, tables_dir, horizon: int = 30, threshold: float = 0.5, test_size: float = 0.3):
    """Labelled compact-profile rows with every input, split by time."""
    labelled = compact_labelled(spark, tables_dir, horizon, threshold)
    return _split(D.drop_incomplete(labelled, I.model_inputs("compact")), test_size=test_size)


def prepare_full_dataset(spark: SparkSession, tables_dir: str, horizon: int = 30, threshold: float = 0.5):
    """Command-line preparation: 54 inputs and percent labels, written per symbol.

    Writes the labelled table (named by symbol, horizon and dates), a report of
    rows before and after null removal, and the label distribution.
    """
    out = job_dir(spark, "prepare_full_dataset", tables_dir)
    enriched = full_features(spark, tables_dir)
    flagged = enriched.withColumn("_complete", D.complete(I.model_inputs("full")))
    FS.write_report(
        spark,
        flagged.groupBy("symbol", "timeframe").agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if("_complete").alias("rows_after")
        ),
        f"{out}/null_removal",
    )
    table = prepared_full(spark, tables_dir, horizon, threshold)
    FS.write_enriched(table, f"{out}/enriched", horizon)
    written = FS.read_enriched(spark, f"{out}/enriched", table.schema)
    FS.write_report(spark, D.label_distribution(written), f"{out}/label_distribution")
    return written.select(*KEYS, "close", "rsi_14", "macd", "bb_position", "target")


def write_compact_split(spark: SparkSession, table: DataFrame, out: str) -> dict[str, str]:
    """Train and test feature and target files with the time key, and the ordered feature list.

    ``table`` is written once, split-partitioned, and the four files are cut
    from that copy, so preparation runs once.
    """
    inputs = D.feature_columns(table)
    table.write.partitionBy("split").parquet(f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    paths = {}
    for part in ("train", "test"):
        rows = prepared.where(F.col("split") == part)
        paths[f"{part}_features"] = f"{out}/{part}_features"
        paths[f"{part}_targets"] = f"{out}/{part}_targets"
        rows.select(*KEYS, *inputs).write.parquet(paths[f"{part}_features"])
        rows.select(*KEYS, "target").write.parquet(paths[f"{part}_targets"])
    paths["feature_list"] = f"{out}/feature_list"
    spark.createDataFrame(list(enumerate(inputs, start=1)), "position int, feature string").coalesce(1).write.option(
        "header", False
    ).csv(paths["feature_list"])
    return paths


def read_split(spark: SparkSession, features_path: str, targets_path: str) -> DataFrame:
    """Pair a feature file with its target file on (symbol, timeframe, ts).

    A missing file, or keys present on one side only, is an error that names
    how many keys did not pair.
    """
    for p in (features_path, targets_path):
        if not FS.path_exists(spark, p):
            raise FileNotFoundError(f"missing split file: {p}")
    feats = spark.read.parquet(features_path)
    targets = spark.read.parquet(targets_path)
    unmatched = (
        feats.select(*KEYS, F.lit(1).alias("_f"))
        .join(targets.select(*KEYS, F.lit(1).alias("_t")), KEYS, "full_outer")
        .where(F.col("_f").isNull() | F.col("_t").isNull())
        .agg(F.count_if(F.col("_t").isNull()).alias("features_only"), F.count_if(F.col("_f").isNull()).alias("targets_only"))
        .first()
    )
    if unmatched["features_only"] or unmatched["targets_only"]:
        raise ValueError(
            f"{unmatched['features_only'] + unmatched['targets_only']} unmatched keys: "
            f"{unmatched['features_only']} only in features, {unmatched['targets_only']} only in targets"
        )
    # Target files are small for their rows; broadcast, they would fill the driver as the table grows.
    return feats.join(targets.hint("merge"), KEYS, "inner")


def prepare_compact_dataset(
    spark: SparkSession, tables_dir: str, horizon: int = 30, threshold: float = 0.5, test_size: float = 0.3
):
    """Staged preparation: 32 inputs and level labels, split by time, written as files.

    Also writes the counts before and after null removal and the split sizes.
    """
    out = job_dir(spark, "prepare_compact_dataset", tables_dir)
    labelled = compact_labelled(spark, tables_dir, horizon, threshold)
    FS.write_report(spark, D.compact_summary(labelled, test_size=test_size), f"{out}/summary")
    table = _split(D.drop_incomplete(labelled, I.model_inputs("compact")), test_size=test_size)
    write_compact_split(spark, table, out)
    prepared = spark.read.parquet(f"{out}/prepared")
    return prepared.select(*KEYS, "close", "rsi", "bb_width", "target", "split")


def write_split(spark: SparkSession, tables_dir: str):
    """Row counts of the written split files and feature list."""
    out = job_dir(spark, "write_split", tables_dir)
    paths = write_compact_split(spark, prepared_compact(spark, tables_dir), out)
    counts = None
    for name, path in paths.items():
        df = spark.read.csv(path) if name == "feature_list" else spark.read.parquet(path)
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def write_enriched(spark: SparkSession, tables_dir: str, horizon: int = 30):
    """The full-profile labelled table written per symbol and read back."""
    out = job_dir(spark, "write_enriched", tables_dir)
    table = prepared_full(spark, tables_dir, horizon=horizon)
    FS.write_enriched(table, f"{out}/enriched", horizon)
    return FS.read_enriched(spark, f"{out}/enriched", table.schema).select(*KEYS, "close", "target")


def features_and_target(spark: SparkSession, tables_dir: str):
    """The ordered model inputs of the compact prepared table, with 1-based positions."""
    names, _, _ = D.features_and_target(prepared_compact(spark, tables_dir))
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def label_distribution(spark, tables_dir):
    """Label counts per series of the compact prepared table."""
    labelled = compact_labelled(spark, tables_dir)
    return D.label_distribution(D.drop_incomplete(labelled, I.model_inputs("compact")))


def dataset_summary(spark, tables_dir, test_size: float = 0.3):
    """Row counts through compact preparation per series."""
    return D.compact_summary(compact_labelled(spark, tables_dir), test_size=test_size)


def class_weights(spark, tables_dir):
    """Balanced class weights of the pooled compact training rows."""
    train = prepared_compact(spark, tables_dir).where(F.col("split") == "train")
    return D.class_weights(train)


def label_horizon_sweep(
    spark,
    tables_dir,
    horizons: tuple[int, ...] = (5, 15, 30, 60),
    thresholds: tuple[float, ...] = (0.25, 0.5, 1.0),
):
    """Label distribution per series for several horizons and thresholds, from one forward window.

    Shows how the share of up-first, down-first and neither labels moves with
    the look-ahead and the barrier width, which is how a horizon and threshold
    for a model are chosen.
    """
    labels = L.level_labels_sweep(candles(spark, tables_dir), horizons, thresholds)
    return labels.groupBy("symbol", "timeframe", "horizon", "threshold", "target").agg(
        F.count(F.lit(1)).alias("rows")
    )


# Oracle SQL (DuckDB) over the tables registered as views under their names.

# Train share of each series: the first int(n * (1 - 0.3)) rows in time order, in doubles.
TIME_SPLIT_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
ranked AS (
    SELECT symbol, timeframe, ts,
           row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS pos,
           count(*) OVER (PARTITION BY symbol, timeframe) AS n
    FROM candles
)
SELECT symbol, timeframe, ts,
       CASE WHEN pos <= floor(n * (1.0::DOUBLE - 0.3::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM ranked
"""

# Level-barrier labels with t = 0.5 and H = 30; the last 30 rows of each series are dropped.
LEVEL_LABELS_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
ahead AS (
    SELECT symbol, timeframe, ts, close,
           list(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts
                             ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS closes
    FROM candles
),
hits AS (
    SELECT symbol, timeframe, ts, len(closes) AS n,
           coalesce(list_position(list_transform(closes, lambda x: x >= close * (1.0 + 0.5::DOUBLE / 100)), true), 0) AS up,
           coalesce(list_position(list_transform(closes, lambda x: x <= close * (1.0 - 0.5::DOUBLE / 100)), true), 0) AS down
    FROM ahead
)
SELECT symbol, timeframe, ts,
       CAST(CASE WHEN up > 0 AND (down = 0 OR up < down) THEN 1 WHEN down > 0 THEN 0 ELSE 2 END AS INTEGER) AS target
FROM hits
WHERE n = 30
"""

# Percent-barrier labels with t = 0.5 over rows i..i+29, current row included; no row dropped.
PCT_LABELS_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
ahead AS (
    SELECT symbol, timeframe, ts, close,
           list(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts
                             ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS closes
    FROM candles
),
hits AS (
    SELECT symbol, timeframe, ts,
           coalesce(list_position(list_transform(closes, lambda x: (x - close) / close * 100 >= 0.5::DOUBLE), true), 0) AS up,
           coalesce(list_position(list_transform(closes, lambda x: (x - close) / close * 100 <= -0.5::DOUBLE), true), 0) AS down
    FROM ahead
)
SELECT symbol, timeframe, ts,
       CAST(CASE WHEN up > 0 AND (down = 0 OR up < down) THEN 1
                 WHEN down > 0 AND (up = 0 OR down < up) THEN 0 ELSE 2 END AS INTEGER) AS target
FROM hits
"""


def _level_labels_sql(h: int, t: float) -> str:
    """Level-barrier labels over the ``candles`` relation for horizon ``h`` and threshold ``t``."""
    return f"""
    SELECT symbol, timeframe, {h} AS horizon, {t}::DOUBLE AS threshold,
           CASE WHEN up > 0 AND (down = 0 OR up < down) THEN 1 WHEN down > 0 THEN 0 ELSE 2 END AS target
    FROM (
        SELECT symbol, timeframe, len(closes) AS n,
               coalesce(list_position(list_transform(closes, lambda x: x >= close * (1.0 + {t}::DOUBLE / 100)), true), 0) AS up,
               coalesce(list_position(list_transform(closes, lambda x: x <= close * (1.0 - {t}::DOUBLE / 100)), true), 0) AS down
        FROM (
            SELECT symbol, timeframe, close,
                   list(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts
                                     ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING) AS closes
            FROM candles
        )
    )
    WHERE n = {h}
    """


# Label counts per series, horizon (5, 15, 30, 60) and threshold (0.25, 0.5, 1.0 percent).
LABEL_HORIZON_SWEEP_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
labels AS ({" UNION ALL ".join(_level_labels_sql(h, t) for h in (5, 15, 30, 60) for t in (0.25, 0.5, 1.0))})
SELECT symbol, timeframe, CAST(horizon AS INTEGER) AS horizon, threshold, CAST(target AS INTEGER) AS target,
       CAST(count(*) AS BIGINT) AS rows
FROM labels
GROUP BY ALL
"""
