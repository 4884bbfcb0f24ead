"""Technical indicators over candle series, as Spark window expressions.

Every window counts rows, not time, within one series ordered by ``ts``.
Rolling values are null until their window holds all its rows, divisions
follow :func:`candela.functions.div`, and infinities stay values.

Columns are defined in a small catalog: each entry names its stage, the
columns it needs and its expression.  Asking for some columns builds only
those and what they depend on, in stages that share one window spec (one
shuffle, one sort): trailing windows over the candle, expressions over them,
windows over those, and finally the bias-adjusted EMAs, which Spark has no
built-in for and which run in one pandas pass over the closes of each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.udf import UserDefinedFunction

from candela.functions.arith import div
from candela.functions.calendar import calendar_columns, cyclical_columns
from candela.operators import series as S

WINDOW = "window"
EXPR = "expr"
EMA = "ema"
_STAGES = ["w1", "p1", "w2", "p2", EMA, "p3"]


@dataclass(frozen=True)
class Ctx:
    w: WindowSpec
    block_rows: int


@dataclass(frozen=True)
class Col:
    stage: str
    deps: tuple[str, ...]
    build: Callable[[Ctx], Column] | None
    back: int = 0


def c(name: str) -> Column:
    return F.col(name)


def _lag(x: str, k: int) -> Col:
    return Col("w1", (), lambda ctx: F.lag(c(x), k).over(ctx.w), back=k)


def _roll(fn, x: str, n: int, stage: str = "w1", deps: tuple[str, ...] = ()) -> Col:
    return Col(stage, deps, lambda ctx: S.roll(fn, x, n, ctx.w), back=n - 1)


def ema_lookback(span: int, tol: float = 1e-16) -> int:
    """Rows after which an EMA weight falls below ``tol``: older rows cannot change it."""
    r = (span - 1) / (span + 1)
    return int(math.ceil(math.log(tol) / math.log(r)))


EMA_SPANS = (5, 10, 12, 20, 26)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def _catalog(profile: str) -> dict[str, Col]:
    cat: dict[str, Col] = {}
    for k in (1, 3, 5, 10, 15, 30):
        cat[f"_lagc_{k}"] = _lag("close", k)
        cat[f"_lagv_{k}"] = _lag("volume", k)
        cat[f"price_change_{k}"] = Col(
            "p1", (f"_lagc_{k}",), lambda ctx, k=k: div(c("close"), c(f"_lagc_{k}")) - 1
        )
        cat[f"volume_change_{k}"] = Col(
            "p1", (f"_lagv_{k}",), lambda ctx, k=k: div(c("volume"), c(f"_lagv_{k}")) - 1
        )
    cat["volume_change"] = Col("p1", ("_lagv_1",), lambda ctx: div(c("volume"), c("_lagv_1")) - 1)
    for n in (5, 10, 20, 50):
        cat[f"sma_{n}"] = _roll(F.avg, "close", n)
    for n in (10, 20, 30):
        cat[f"volatility_{n}"] = _roll(F.stddev_samp, "close", n)
    for n in (10, 20):
        cat[f"volume_sma_{n}"] = _roll(F.avg, "volume", n)
    vr = "volume_sma_10" if profile == "full" else "volume_sma_20"
    cat["volume_ratio"] = Col("p1", (vr,), lambda ctx: div(c("volume"), c(vr)))

    cat["price_sma_5_ratio"] = Col("p1", ("sma_5",), lambda ctx: div(c("close"), c("sma_5")))
    cat["price_sma_20_ratio"] = Col("p1", ("sma_20",), lambda ctx: div(c("close"), c("sma_20")))
    cat["price_range"] = Col("p1", (), lambda ctx: div(c("high") - c("low"), c("close")))
    cat["bid_ask_spread"] = Col("p1", (), lambda ctx: c("high") - c("low"))
    cat["spread_ratio"] = Col("p1", (), lambda ctx: div(c("high") - c("low"), c("close")))

    # Running close-weighted price: block-local sums of home rows plus the
    # totals of all earlier blocks, which the layout joins in as _carry_*.
    def _running(x: Column) -> Callable[[Ctx], Column]:
        def build(ctx: Ctx) -> Column:
            own = F.when(c(S.POS) >= S.block_start(ctx.block_rows), x).otherwise(F.lit(0.0))
            return F.sum(own).over(ctx.w.rowsBetween(S.Window.unboundedPreceding, 0))

        return build

    cat["_cum_cv"] = Col("w1", ("_carry_cv",), _running(c("close") * c("volume")))
    cat["_cum_v"] = Col("w1", ("_carry_v",), _running(c("volume")))
    cat["_carry_cv"] = Col("layout", (), None)
    cat["_carry_v"] = Col("layout", (), None)
    cat["vwap"] = Col(
        "p1",
        ("_cum_cv", "_cum_v"),
        lambda ctx: div(c("_cum_cv") + c("_carry_cv"), c("_cum_v") + c("_carry_v")),
    )
    cat["price_vwap_ratio"] = Col("p2", ("vwap",), lambda ctx: div(c("close"), c("vwap")))

    # RSI with simple means; the first difference counts as zero.
    cat["_delta"] = Col("p1", ("_lagc_1",), lambda ctx: F.coalesce(c("close") - c("_lagc_1"), F.lit(0.0)))
    cat["_gain"] = Col("p1", ("_delta",), lambda ctx: F.when(c("_delta") > 0, c("_delta")).otherwise(0.0))
    cat["_loss"] = Col("p1", ("_delta",), lambda ctx: F.when(c("_delta") < 0, -c("_delta")).otherwise(0.0))
    for n in (14, 7):
        cat[f"_g{n}"] = _roll(F.avg, "_gain", n, "w2", ("_gain",))
        cat[f"_l{n}"] = _roll(F.avg, "_loss", n, "w2", ("_loss",))
        cat[f"rsi_{n}"] = Col(
            "p2",
            (f"_g{n}", f"_l{n}"),
            lambda ctx, n=n: F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + div(c(f"_g{n}"), c(f"_l{n}"))),
        )
    cat["rsi"] = Col("p2", ("rsi_14",), lambda ctx: c("rsi_14"))

    # Bollinger bands over 20 rows with two sample deviations.
    cat["bb_middle"] = Col("p1", ("sma_20",), lambda ctx: c("sma_20"))
    cat["bb_upper"] = Col("p1", ("sma_20", "volatility_20"), lambda ctx: c("sma_20") + c("volatility_20") * 2)
    cat["bb_lower"] = Col("p1", ("sma_20", "volatility_20"), lambda ctx: c("sma_20") - c("volatility_20") * 2)
    if profile == "full":
        cat["bb_width"] = Col(
            "p2", ("bb_upper", "bb_lower"), lambda ctx: div(c("bb_upper") - c("bb_lower"), c("sma_20"))
        )
        cat["bb_position"] = Col(
            "p2",
            ("bb_width", "bb_upper", "bb_lower"),
            lambda ctx: F.when(
                c("bb_width") > 0.00001, div(c("close") - c("bb_lower"), c("bb_upper") - c("bb_lower"))
            ).otherwise(F.lit(0.5)),
        )
    else:
        cat["bb_width"] = Col("p2", ("bb_upper", "bb_lower"), lambda ctx: c("bb_upper") - c("bb_lower"))
        cat["bb_position"] = Col(
            "p2", ("bb_width", "bb_lower"), lambda ctx: div(c("close") - c("bb_lower"), c("bb_width"))
        )

    # Stochastic, Williams %R, support and resistance share trailing extremes.
    cat["_ll14"] = _roll(F.min, "low", 14)
    cat["_hh14"] = _roll(F.max, "high", 14)
    cat["stoch_k"] = Col(
        "p1", ("_ll14", "_hh14"), lambda ctx: div(c("close") - c("_ll14"), c("_hh14") - c("_ll14")) * 100
    )
    cat["stoch_d"] = _roll(F.avg, "stoch_k", 3, "w2", ("stoch_k",))
    cat["williams_r"] = Col(
        "p1", ("_ll14", "_hh14"), lambda ctx: div(c("_hh14") - c("close"), c("_hh14") - c("_ll14")) * -100
    )
    cat["support_level"] = _roll(F.min, "low", 20)
    cat["resistance_level"] = _roll(F.max, "high", 20)
    cat["support_distance"] = Col(
        "p1", ("support_level",), lambda ctx: div(c("close") - c("support_level"), c("close"))
    )
    cat["resistance_distance"] = Col(
        "p1", ("resistance_level",), lambda ctx: div(c("resistance_level") - c("close"), c("close"))
    )

    # Average true range with a simple mean; the first range is high - low.
    cat["_tr"] = Col(
        "p1",
        ("_lagc_1",),
        lambda ctx: F.greatest(
            c("high") - c("low"), F.abs(c("high") - c("_lagc_1")), F.abs(c("low") - c("_lagc_1"))
        ),
    )
    cat["atr"] = _roll(F.avg, "_tr", 14, "w2", ("_tr",))

    # Money flow index: typical-price flow summed by direction of change.
    tp = (c("high") + c("low") + c("close")) / 3
    cat["_lag_tp"] = Col("w1", (), lambda ctx: F.lag(tp, 1).over(ctx.w), back=1)
    cat["_pflow"] = Col("p1", ("_lag_tp",), lambda ctx: F.when(tp > c("_lag_tp"), tp * c("volume")).otherwise(0.0))
    cat["_nflow"] = Col("p1", ("_lag_tp",), lambda ctx: F.when(tp < c("_lag_tp"), tp * c("volume")).otherwise(0.0))
    cat["_p14"] = _roll(F.sum, "_pflow", 14, "w2", ("_pflow",))
    cat["_n14"] = _roll(F.sum, "_nflow", 14, "w2", ("_nflow",))
    cat["mfi"] = Col(
        "p2",
        ("_p14", "_n14"),
        lambda ctx: F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + div(c("_p14"), c("_n14"))),
    )

    cal = calendar_columns(c("ts"))
    for name, expr in cal.items():
        cat[name] = Col("p1", (), lambda ctx, e=expr: e)
    cyc = cyclical_columns(c("hour"), c("day_of_week"))
    for name, expr in cyc.items():
        cat[name] = Col("p2", ("hour", "day_of_week"), lambda ctx, e=expr: e)

    # Bias-adjusted EMAs and MACD come from one pandas pass over the closes.
    for s in EMA_SPANS:
        cat[f"ema_{s}"] = Col(EMA, (), None, back=ema_lookback(s))
    macd_back = ema_lookback(MACD_SLOW) + ema_lookback(MACD_SIGNAL)
    for name in ("macd", "macd_signal", "macd_histogram"):
        cat[name] = Col(EMA, (), None, back=macd_back)
    cat["price_ema_10_ratio"] = Col("p3", ("ema_10",), lambda ctx: div(c("close"), c("ema_10")))
    return cat


FULL_FEATURES = [
    "price_change_1", "price_change_5", "price_change_15", "price_change_30",
    "sma_5", "sma_10", "sma_20", "sma_50", "ema_5", "ema_10", "ema_20",
    "price_sma_5_ratio", "price_sma_20_ratio", "price_ema_10_ratio",
    "volatility_10", "volatility_20", "price_range",
    "volume_sma_10", "volume_ratio", "volume_change", "vwap", "price_vwap_ratio",
    "rsi_14", "rsi_7", "macd", "macd_signal", "macd_histogram",
    "bb_upper", "bb_lower", "bb_width", "bb_position",
    "stoch_k", "stoch_d", "williams_r", "atr", "mfi",
    "hour", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "support_level", "resistance_level", "support_distance", "resistance_distance",
    "bid_ask_spread", "spread_ratio",
]

COMPACT_FEATURES = [
    "sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26",
    "macd", "macd_signal", "macd_histogram", "rsi",
    "bb_upper", "bb_lower", "bb_middle", "bb_width", "bb_position",
    "volume_sma_20", "volume_ratio",
    "price_change_1", "volume_change_1", "price_change_3", "volume_change_3",
    "price_change_5", "volume_change_5", "price_change_10", "volume_change_10",
    "volatility_10", "volatility_30",
]

PRICES = ["open", "high", "low", "close", "volume"]
PROFILES = {"full": FULL_FEATURES, "compact": COMPACT_FEATURES}


def model_inputs(profile: str) -> list[str]:
    """The model's input columns in training order: prices, then the profile's features."""
    return PRICES + list(PROFILES[profile])


def _resolve(cat: dict[str, Col], names: Iterable[str]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        if n not in cat:
            raise KeyError(f"unknown indicator column: {n}")
        for d in cat[n].deps:
            visit(d)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def _averages(spans: Sequence[int], macd: bool) -> UserDefinedFunction:
    """A function of (block id, close) giving the block's EMAs and MACD values.

    Python receives these two columns only; all others wait in the JVM.  Rows must arrive grouped by
    block and in time order, so the function counts as non-deterministic: Spark then neither drops the
    sort below it nor filters rows ahead of it.  It closes over plain values only, so tasks can run it
    without importing this package.
    """
    fast, slow, sig = MACD_FAST, MACD_SLOW, MACD_SIGNAL
    spans = tuple(spans)
    needed = tuple(sorted(set(spans) | ({fast, slow} if macd else set())))
    names = [f"ema_{s}" for s in spans] + (["macd", "macd_signal", "macd_histogram"] if macd else [])

    def one_block(close: pd.Series) -> pd.DataFrame:
        emas = {s: close.ewm(span=s, adjust=True).mean() for s in needed}
        found = {f"ema_{s}": emas[s] for s in spans}
        if macd:
            line = emas[fast] - emas[slow]
            signal = line.ewm(span=sig, adjust=True).mean()
            found |= {"macd": line, "macd_signal": signal, "macd_histogram": line - signal}
        return pd.DataFrame(found)

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        block, parts = None, []
        for ids, closes in batches:
            closes = closes.astype("float64")
            edges = [0, *(np.flatnonzero(ids.to_numpy()[1:] != ids.to_numpy()[:-1]) + 1).tolist(), len(ids)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if parts and ids.iloc[a] != block:
                    yield one_block(pd.concat(parts, ignore_index=True))
                    parts = []
                block = ids.iloc[a]
                parts.append(closes.iloc[a:b])
        if parts:
            yield one_block(pd.concat(parts, ignore_index=True))

    schema = StructType([StructField(n, DoubleType(), True) for n in names])
    return F.pandas_udf(run, schema).asNondeterministic()


def with_indicators(
    candles: DataFrame,
    names: Sequence[str],
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    profile: str = "full",
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    fwd: int = 0,
    extra: Callable[[DataFrame, Ctx], DataFrame] | None = None,
) -> DataFrame:
    """Add the indicator columns ``names`` to every candle, same rows.

    ``profile`` picks the definitions where the two feature sets differ
    (``volume_ratio``, ``bb_width``, ``bb_position``).  ``extra`` may add
    forward-looking columns (labels) in the same block pass, reading the
    close only; ``fwd`` is how many rows ahead they read.
    """
    keys = list(keys)
    cat = _catalog(profile)
    order = _resolve(cat, names)
    back = max([cat[n].back for n in order] + [0])
    b = S.block_size(block_rows, back, fwd)
    df = S.blocked(candles, keys, back=back, fwd=fwd, block_rows=block_rows)
    ctx = Ctx(w=S.block_window(keys), block_rows=b)
    if any(cat[n].stage == EMA for n in order):
        df = df.repartition(*keys, S.BLK)  # the shuffle that the windows need as well

    if "_carry_cv" in order:
        own = df.where(c(S.HOME))
        totals = own.groupBy(*keys, S.BLK).agg(
            F.sum(c("close") * c("volume")).alias("_blk_cv"), F.sum("volume").alias("_blk_v")
        )
        before = S.Window.partitionBy(*keys).orderBy(S.BLK).rowsBetween(S.Window.unboundedPreceding, -1)
        carry = totals.select(
            *keys,
            S.BLK,
            F.coalesce(F.sum("_blk_cv").over(before), F.lit(0.0)).alias("_carry_cv"),
            F.coalesce(F.sum("_blk_v").over(before), F.lit(0.0)).alias("_carry_v"),
        )
        df = df.join(carry, [*keys, S.BLK])

    for stage in _STAGES:
        if stage == EMA and extra is not None:
            # Forward windows (labels) share the block layout and sort.
            df = extra(df, ctx)
            extra = None
        todo = [n for n in order if cat[n].stage == stage]
        if not todo:
            continue
        if stage == EMA:
            spans = sorted({int(n.split("_")[1]) for n in todo if n.startswith("ema_")})
            macd = any(n.startswith("macd") for n in todo)
            found = _averages(spans, macd)(F.xxhash64(*keys, S.BLK), c("close"))
            ordered = df.sortWithinPartitions(*keys, S.BLK, S.POS)  # free after a window of this order
            df = ordered.withColumn("_averages", found).select("*", "_averages.*").drop("_averages")
        else:
            depth: dict[str, int] = {}
            for n in todo:
                depth[n] = 1 + max([depth[d] for d in cat[n].deps if d in depth] + [-1])
            for level in sorted(set(depth.values())):
                df = df.withColumns({n: cat[n].build(ctx) for n in todo if depth[n] == level})
    if extra is not None:
        df = extra(df, ctx)
    return df


def indicator_table(
    candles: DataFrame,
    names: Sequence[str],
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    profile: str = "full",
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Series keys, ``ts``, the ``keep`` columns and the indicator columns, one row per candle."""
    cat = _catalog(profile)
    order = _resolve(cat, names)
    if all(cat[n].stage in ("p1", "p2", "p3") for n in order):  # each row by itself: no order, no shuffle
        df = candles
        for n in order:
            df = df.withColumn(n, cat[n].build(None))
    else:
        df = S.home_rows(with_indicators(candles, names, keys=keys, profile=profile, block_rows=block_rows))
    return df.select(*keys, "ts", *keep, *names)


def features(
    candles: DataFrame,
    profile: str,
    *,
    keys: Sequence[str] = ("symbol", "timeframe"),
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The candles with the profile's feature columns, in model order."""
    return indicator_table(
        candles, PROFILES[profile], keys=keys, profile=profile, block_rows=block_rows, keep=PRICES
    )
