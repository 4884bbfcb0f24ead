"""Row positions and overlapping blocks for long series.

Indicator and label windows count rows within one series, so the natural
plan, ``Window.partitionBy(series)``, sends a whole series to one task.  One
symbol can hold a large share of all rows, so instead:

1. **Positions.**  Rows are counted per (series, time bucket) -- a table about a
   thousand times smaller than the input -- a running sum over it gives each
   bucket's offset, and ``row_number`` within the bucket adds the rest.  Each
   bucket is ranked by its own task.
2. **Blocks.**  Position ``p`` belongs to block ``(p - 1) // B``.  Rows within
   ``back`` rows of the next block, or ``fwd`` rows of the previous one, are
   copied there, so a window that looks ``back`` rows behind or ``fwd`` rows
   ahead sees the same rows it would see over the whole series.  Windows then
   run per (series, block), each block on its own task, and only each row's
   home copy is kept.

Results do not depend on the block size or on input partitioning; tests check
blocked against unblocked results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POS = "_pos"
BLK = "_blk"
HOME = "_home"
COUNT = "_n"

DEFAULT_BLOCK_ROWS = 100_000
DEFAULT_BUCKET_SECONDS = 86_400


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "ts",
    *,
    with_count: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in ``order`` within its series.

    With ``with_count`` also add ``_n``, the series' row count.  ``order``
    must be unique within a series for positions to be deterministic.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    d = df.withColumn("_bkt", bucket)
    counts = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    if with_count:
        counts = counts.withColumn(COUNT, F.sum("_cnt").over(Window.partitionBy(*keys)))
    d = d.join(counts.drop("_cnt"), [*keys, "_bkt"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(order))
    return d.withColumn(POS, F.col("_off") + rank).drop("_bkt", "_off")


def block_size(block_rows: int, back: int, fwd: int) -> int:
    """Block length: at least one more than the overlap in both directions."""
    return max(int(block_rows), back + fwd + 1)


def blocked(
    df: DataFrame,
    keys: Sequence[str],
    *,
    back: int,
    fwd: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    order: str = "ts",
    with_count: bool = False,
) -> DataFrame:
    """Positions plus ``_blk`` and ``_home``, with overlap copies of boundary rows.

    A row appears once with ``_home`` true in its own block, and again with
    ``_home`` false in the next block when within ``back`` rows of its end,
    and in the previous block when within ``fwd`` rows of its start.
    """
    b = block_size(block_rows, back, fwd)
    d = positions(df, keys, order, with_count=with_count)
    idx = F.col(POS) - 1
    home = (idx / F.lit(b)).cast("long")
    within = F.pmod(idx, F.lit(b))
    copies = [F.struct(home.alias("b"), F.lit(True).alias("h"))]
    if back > 0:
        copies.append(F.when(within >= b - back, F.struct((home + 1).alias("b"), F.lit(False).alias("h"))))
    if fwd > 0:
        copies.append(
            F.when((within < fwd) & (home > 0), F.struct((home - 1).alias("b"), F.lit(False).alias("h")))
        )
    placed = F.explode(F.filter(F.array(*copies), lambda x: x.isNotNull())).alias("_copy")
    cols = [c for c in d.columns]
    return d.select(*cols, placed).select(
        *cols, F.col("_copy.b").alias(BLK), F.col("_copy.h").alias(HOME)
    )


def block_window(keys: Sequence[str]) -> WindowSpec:
    """The row-ordered window over one block of one series."""
    return Window.partitionBy(*keys, BLK).orderBy(POS)


def block_start(block_rows_effective: int) -> Column:
    """Position of the first home row of the current block."""
    return F.col(BLK) * F.lit(block_rows_effective) + 1


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row's home copy and drop the layout columns."""
    return df.where(F.col(HOME)).drop(BLK, HOME, POS)


def roll(fn, x: Column | str, n: int, w: WindowSpec) -> Column:
    """An ``n``-row trailing aggregate that is null until the window holds ``n`` values."""
    x = F.col(x) if isinstance(x, str) else x
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))
