"""Out-of-time split: the earliest share of each series trains, the rest tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators import series as S


def train_rows(n, test_size: float):
    """``int(n * (1 - test_size))`` in double precision, truncated."""
    return F.floor(n.cast("double") * F.lit(float(1.0 - test_size))).cast("long")


def out_of_time_split(
    rows: DataFrame,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    test_size: float = 0.3,
    order: str = "ts",
) -> DataFrame:
    """Add ``split``: 'train' for the first ``int(n * (1 - test_size))`` rows of a series, else 'test'.

    Positions and series sizes come from the distributed position helper, so
    no series is ranked by a single task.
    """
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must lie in [0, 1], got {test_size}")
    d = S.positions(rows, keys, order, with_count=True)
    split = F.when(F.col(S.POS) <= train_rows(F.col(S.COUNT), test_size), "train").otherwise("test")
    return d.withColumn("split", split).drop(S.POS, S.COUNT)


def chronological_index(rows: DataFrame, *, keys: Sequence[str] = ("symbol", "timeframe"), order: str = "ts"):
    """Each row's 1-based position in time order within its series, as ``pos``."""
    return S.positions(rows, keys, order).withColumnRenamed(S.POS, "pos")


def times_at(rows: DataFrame, places: Sequence[int], order: str = "ts") -> list[int]:
    """The times, in microseconds, of the rows at 0-based ``places`` of all rows in time order.

    Exact for any number of rows: counts per day tell the day of each place, and counts per time the
    time within that day, so no task sorts the table.
    """
    time = F.unix_micros(order)
    day = F.floor(time / F.lit(86_400_000_000)).alias("day")
    days = rows.groupBy(day).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    found = []
    for place in places:
        for d in days:
            if place < d["n"]:
                break
            place -= d["n"]
        else:
            raise IndexError("no row at this place")
        times = rows.where(day == d["day"]).groupBy(time.alias("time")).agg(F.count(F.lit(1)).alias("n")).orderBy("time")
        for t in times.toLocalIterator():
            if place < t["n"]:
                found.append(t["time"])
                break
            place -= t["n"]
    return found


def shared_cut_split(
    rows: DataFrame, candles: DataFrame, cut: int, horizon: int, *, keys: Sequence[str] = ("symbol", "timeframe"), order: str = "ts"
) -> DataFrame:
    """Add ``split`` for one cut time over all series, with a gap before it.

    'test' from ``cut`` (microseconds) on; 'gap' where one of the next ``horizon`` ``candles`` of the
    series is at the cut or later, so that a label looks into the test period; else 'train'.
    """
    keys = list(keys)
    time = F.unix_micros(order)
    placed = S.positions(candles.select(*keys, order), keys, order)
    series = placed.groupBy(*keys).agg(F.count_if(time < cut).alias("_before"), F.max(time).alias("_last"))
    looking = placed.join(series.where(F.col("_last") >= cut), keys).where(F.col(S.POS) > F.col("_before") - horizon)
    gaps = looking.groupBy(*keys).agg(F.min(time).alias("_gap"))  # one row per series
    split = F.when(time >= cut, "test").when(time >= F.col("_gap"), "gap").otherwise("train")
    return rows.join(gaps, keys, "left").withColumn("split", split).drop("_gap")
