"""First-touch barrier labels and the trailing-row trim.

A candle is labelled by which barrier the following closes reach first: up
(1), down (0) or neither (2).  Both labels read the close only and look a
fixed number of rows ahead, so they run as forward row windows in the same
block layout as the indicators, with ``fwd`` rows copied from the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candela.functions.arith import div
from candela.operators import series as S

UP, DOWN, NEITHER = 1, 0, 2


def _first(arr: Column, pred) -> Column:
    """1-based position of the first element meeting ``pred``; 0 when none does."""
    return F.array_position(F.transform(arr, pred), True)


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` (a window) evaluated once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def first_touch_pct(w: WindowSpec, horizon: int, threshold: float) -> Column:
    """Percent-change barriers over rows i..i+H-1, current row included.

    change = (x - c) / c * 100; up at the first change >= t, down at the
    first change <= -t; a tie or no touch is 2.  Tail rows see fewer rows.
    """
    closes = F.collect_list("close").over(w.rowsBetween(0, horizon - 1))
    c = F.col("close")
    t = F.lit(float(threshold))

    def label(closes: Column) -> Column:
        up = _first(closes, lambda x: div(x - c, c) * 100 >= t)
        down = _first(closes, lambda x: div(x - c, c) * 100 <= -t)
        return (
            F.when((up > 0) & ((down == 0) | (up < down)), F.lit(UP))
            .when((down > 0) & ((up == 0) | (down < up)), F.lit(DOWN))
            .otherwise(F.lit(NEITHER))
            .cast("int")
        )

    return _once(closes, label)


def first_touch_level(w: WindowSpec, horizon: int, threshold: float) -> Column:
    """Price-level barriers over rows i+1..i+H.

    Up where x >= c * (1 + t/100), down where x <= c * (1 - t/100).  Up wins
    only when strictly first; a tie goes to down; no touch is 2.
    """
    closes = F.collect_list("close").over(w.rowsBetween(1, horizon))
    c = F.col("close")
    upper = c * (F.lit(1.0) + F.lit(float(threshold)) / 100)
    lower = c * (F.lit(1.0) - F.lit(float(threshold)) / 100)

    def label(closes: Column) -> Column:
        up = _first(closes, lambda x: x >= upper)
        down = _first(closes, lambda x: x <= lower)
        return (
            F.when((up > 0) & ((down == 0) | (up < down)), F.lit(UP))
            .when(down > 0, F.lit(DOWN))
            .otherwise(F.lit(NEITHER))
            .cast("int")
        )

    return _once(closes, label)


def has_rows_ahead(w: WindowSpec, horizon: int) -> Column:
    """True when at least ``horizon`` later rows exist in the series."""
    return F.lead(F.lit(1), horizon).over(w).isNotNull()


def keep_rows_ahead(df: DataFrame, w: WindowSpec, horizon: int) -> DataFrame:
    """Rows with at least ``horizon`` later rows in their series."""
    return df.withColumn("_ahead", has_rows_ahead(w, horizon)).where(F.col("_ahead")).drop("_ahead")


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")


def label_pct(
    candles: DataFrame,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    horizon: int = 30,
    threshold: float = 0.5,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Every candle with ``target`` from :func:`first_touch_pct`; no row removed."""
    _check_horizon(horizon)
    d = S.blocked(candles, keys, back=0, fwd=horizon, block_rows=block_rows)
    w = S.block_window(keys)
    return S.home_rows(d.withColumn("target", first_touch_pct(w, horizon, threshold)))


def label_level(
    candles: DataFrame,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    horizon: int = 30,
    threshold: float = 0.5,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Candles with ``target`` from :func:`first_touch_level`, less each series' last H rows."""
    _check_horizon(horizon)
    d = S.blocked(candles, keys, back=0, fwd=horizon, block_rows=block_rows)
    w = S.block_window(keys)
    d = keep_rows_ahead(d.withColumn("target", first_touch_level(w, horizon, threshold)), w, horizon)
    return S.home_rows(d)


def trim_horizon(
    candles: DataFrame,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    horizon: int = 30,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Drop the last ``horizon`` rows of every series (H >= 1)."""
    _check_horizon(horizon)
    d = S.blocked(candles, keys, back=0, fwd=horizon, block_rows=block_rows)
    return S.home_rows(keep_rows_ahead(d, S.block_window(keys), horizon))


def label_pct_then_trim(
    rows: DataFrame,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    horizon: int = 30,
    threshold: float = 0.5,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Percent-barrier labels over the given rows, then drop each series' last H rows.

    Positions are taken over ``rows`` as given, so rows removed earlier are
    invisible to the look-ahead.
    """
    _check_horizon(horizon)
    d = S.blocked(rows, keys, back=0, fwd=horizon, block_rows=block_rows)
    w = S.block_window(keys)
    d = keep_rows_ahead(d.withColumn("target", first_touch_pct(w, horizon, threshold)), w, horizon)
    return S.home_rows(d)


def level_labels_sweep(
    candles: DataFrame,
    horizons: Sequence[int],
    thresholds: Sequence[float],
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Level-barrier labels for every (horizon, threshold) pair from one forward window.

    The closes of the next ``max(horizons)`` rows are gathered once per row;
    each horizon reads a prefix of that list.  A row gets a label for horizon
    H only when H later rows exist, as :func:`label_level` keeps.  Returns one
    row per candle and pair: keys, ``ts``, ``horizon``, ``threshold``,
    ``target``.
    """
    for h in horizons:
        _check_horizon(h)
    hmax = max(horizons)
    d = S.blocked(candles, keys, back=0, fwd=hmax, block_rows=block_rows)
    w = S.block_window(keys)
    d = S.home_rows(d.withColumn("_ahead", F.collect_list("close").over(w.rowsBetween(1, hmax))))
    c = F.col("close")

    def label(h: int, t: float) -> Column:
        closes = F.slice(F.col("_ahead"), 1, h)
        up = _first(closes, lambda x: x >= c * (F.lit(1.0) + F.lit(float(t)) / 100))
        down = _first(closes, lambda x: x <= c * (F.lit(1.0) - F.lit(float(t)) / 100))
        target = (
            F.when((up > 0) & ((down == 0) | (up < down)), F.lit(UP))
            .when(down > 0, F.lit(DOWN))
            .otherwise(F.lit(NEITHER))
        )
        return F.when(
            F.size("_ahead") >= h,
            F.struct(F.lit(h).alias("horizon"), F.lit(float(t)).alias("threshold"), target.cast("int").alias("target")),
        )

    pairs = F.filter(F.array(*[label(h, t) for h in horizons for t in thresholds]), lambda x: x.isNotNull())
    return d.select(*keys, "ts", F.explode(pairs).alias("l")).select(*keys, "ts", "l.horizon", "l.threshold", "l.target")
