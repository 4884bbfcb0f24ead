"""Indicator jobs: one job per indicator family, the two feature sets, and the hot pair.

Each job returns the series key, ``ts`` and the family's columns for every
candle of ``candle_pages``; windows count rows within one (symbol, timeframe)
series in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.operators import labels as L
from candela.operators import series as S
from candela.plans.candles import CLEAN_CANDLES_SQL, candles
from candela.sources.tables import read_table


def _family(spark: SparkSession, tables_dir: str, names: list[str], profile: str = "full") -> DataFrame:
    return I.indicator_table(candles(spark, tables_dir), names, profile=profile)


def pct_change(spark, tables_dir):
    """Fractional change of close over 1, 5, 15 and 30 rows and of volume over 1 row."""
    return _family(spark, tables_dir, ["price_change_1", "price_change_5", "price_change_15", "price_change_30", "volume_change"])


def sma(spark, tables_dir):
    """Simple moving averages of close over 5, 10, 20 and 50 rows."""
    return _family(spark, tables_dir, ["sma_5", "sma_10", "sma_20", "sma_50"])


def ema(spark, tables_dir):
    """Bias-adjusted EMAs of close over the whole history, spans 5, 10 and 20."""
    return _family(spark, tables_dir, ["ema_5", "ema_10", "ema_20"])


def price_ma_ratios(spark, tables_dir):
    """Close over its 5- and 20-row means and its 10-span EMA."""
    return _family(spark, tables_dir, ["price_sma_5_ratio", "price_sma_20_ratio", "price_ema_10_ratio"])


def volatility(spark, tables_dir):
    """Rolling sample deviation of close over 10 and 20 rows."""
    return _family(spark, tables_dir, ["volatility_10", "volatility_20"])


def volume_ratio(spark, tables_dir):
    """Volume over its 10-row mean."""
    return _family(spark, tables_dir, ["volume_sma_10", "volume_ratio"])


def vwap(spark, tables_dir):
    """Running close-weighted average price since the series start, and close over it."""
    return _family(spark, tables_dir, ["vwap", "price_vwap_ratio"])


def rsi(spark, tables_dir):
    """Relative strength index with simple means, periods 14 and 7."""
    return _family(spark, tables_dir, ["rsi_14", "rsi_7"])


def macd(spark, tables_dir):
    """MACD line, signal and histogram from bias-adjusted EMAs 12, 26 and 9."""
    return _family(spark, tables_dir, ["macd", "macd_signal", "macd_histogram"])


def bollinger(spark, tables_dir):
    """20-row mean plus and minus two sample deviations."""
    return _family(spark, tables_dir, ["bb_upper", "bb_lower", "bb_middle"])


def bollinger_position(spark, tables_dir):
    """Band width over the middle band and the close's place in the band (narrow-band guard)."""
    return _family(spark, tables_dir, ["bb_width", "bb_position"])


def stochastic(spark, tables_dir):
    """%K over 14 rows and %D, its 3-row mean."""
    return _family(spark, tables_dir, ["stoch_k", "stoch_d"])


def williams_r(spark, tables_dir):
    """Williams %R over 14 rows."""
    return _family(spark, tables_dir, ["williams_r"])


def atr(spark, tables_dir):
    """Average true range over 14 rows, simple mean."""
    return _family(spark, tables_dir, ["atr"])


def mfi(spark, tables_dir):
    """Money flow index over 14 rows."""
    return _family(spark, tables_dir, ["mfi"])


def support_resistance(spark, tables_dir):
    """20-row lowest low and highest high and the close's relative distance to each."""
    return _family(
        spark, tables_dir, ["support_level", "resistance_level", "support_distance", "resistance_distance"]
    )


def price_range(spark, tables_dir):
    """High-low range over close."""
    return _family(spark, tables_dir, ["price_range"])


def spread_proxy(spark, tables_dir):
    """Bar range as a spread proxy, absolute and over close."""
    return _family(spark, tables_dir, ["bid_ask_spread", "spread_ratio"])


def calendar_features(spark, tables_dir):
    """Hour, weekday (Monday 0) and weekend flag."""
    return _family(spark, tables_dir, ["hour", "day_of_week", "is_weekend"])


def cyclical_features(spark, tables_dir):
    """Sine and cosine of hour of day and day of week."""
    return _family(spark, tables_dir, ["hour_sin", "hour_cos", "dow_sin", "dow_cos"])


def features_full(spark, tables_dir):
    """Every candle with the 49 full-profile features."""
    return I.features(candles(spark, tables_dir), "full")


def features_compact(spark, tables_dir):
    """Every candle with the 27 compact-profile features."""
    return I.features(candles(spark, tables_dir), "compact")


def hot_pair_features(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = "ZEP/USDQ",
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Full-profile features on the one-minute bars of one heavily traded pair.

    The symbol filter reaches the trades scan; the series is then spread over
    blocks like any other, so its length does not put it on one task.
    """
    trades = read_table(spark, tables_dir, "trades").where(F.col("symbol") == symbol)
    bars = B.bars_from_trades(trades, "1 minute").drop("trades")
    return I.features(bars, "full", keys=("symbol",), block_rows=block_rows)


def rsi_bands(candles_df: DataFrame, *, horizon: int = 30, threshold: float = 0.5) -> DataFrame:
    """Counts per series, RSI band and level label.

    RSI and the label come from one block pass; the band is 'low' below 30,
    'high' above 70, else 'mid'.  Rows without RSI are left out.
    """

    def label(df, ctx):
        return L.keep_rows_ahead(
            df.withColumn("target", L.first_touch_level(ctx.w, horizon, threshold)), ctx.w, horizon
        )

    d = I.with_indicators(candles_df, ["rsi_14"], fwd=horizon, extra=label)
    rows = S.home_rows(d).where(F.col("rsi_14").isNotNull())
    band = F.when(F.col("rsi_14") < 30, "low").when(F.col("rsi_14") > 70, "high").otherwise("mid")
    return (
        rows.withColumn("band", band)
        .groupBy("symbol", "timeframe", "band", "target")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rsi_band_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, how often price rises first when 14-row RSI is low, mid or high."""
    return rsi_bands(candles(spark, tables_dir))


# Oracle SQL (DuckDB) over the tables registered as views under their names.

# Simple moving averages of close, null until the window is full.
SMA_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts,
       CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
       CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM candles
WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts),
       w5 AS (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (s ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (s ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

# Counts per series, 14-row RSI band and level-barrier label (t = 0.5, H = 30).
RSI_BAND_OUTCOMES_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
moves AS (
    SELECT *, coalesce(close - lag(close) OVER s, 0) AS delta
    FROM candles
    WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
),
rolled AS (
    SELECT symbol, timeframe, close,
           count(delta) OVER w14 AS n14,
           avg(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w14 AS gain,
           avg(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w14 AS loss,
           list(close) OVER ahead AS closes
    FROM moves
    WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts),
           w14 AS (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           ahead AS (s ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
),
scored AS (
    SELECT symbol, timeframe, len(closes) AS n_ahead,
           CASE WHEN n14 < 14 THEN NULL
                WHEN gain = 0 AND loss = 0 THEN NULL
                WHEN loss = 0 THEN 100.0
                ELSE 100.0 - 100.0 / (1.0 + gain / loss) END AS rsi,
           coalesce(list_position(list_transform(closes, lambda x: x >= close * (1.0 + 0.5::DOUBLE / 100)), true), 0) AS up,
           coalesce(list_position(list_transform(closes, lambda x: x <= close * (1.0 - 0.5::DOUBLE / 100)), true), 0) AS down
    FROM rolled
)
SELECT symbol, timeframe,
       CASE WHEN rsi < 30 THEN 'low' WHEN rsi > 70 THEN 'high' ELSE 'mid' END AS band,
       CAST(CASE WHEN up > 0 AND (down = 0 OR up < down) THEN 1 WHEN down > 0 THEN 0 ELSE 2 END AS INTEGER) AS target,
       CAST(count(*) AS BIGINT) AS rows
FROM scored
WHERE n_ahead = 30 AND rsi IS NOT NULL
GROUP BY ALL
"""


def _div_sql(a: str, b: str) -> str:
    """``a / b`` in SQL, with 0 / 0 null and any other a / 0 a signed infinity."""
    return (
        f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-Infinity'::DOUBLE END"
    )


# Bar range relative to the close.
PRICE_RANGE_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts, {_div_sql("high - low", "close")} AS price_range
FROM candles
"""

# Bar range as a spread proxy, absolute and relative to the close.
SPREAD_PROXY_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts, high - low AS bid_ask_spread, {_div_sql("high - low", "close")} AS spread_ratio
FROM candles
"""

# Hour, weekday with Monday 0, and weekend flag.
CALENDAR_FEATURES_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM candles
"""

# Sample standard deviation of the close over 10 and 20 rows, null until the window is full.
VOLATILITY_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL})
SELECT symbol, timeframe, ts,
       CASE WHEN count(close) OVER w10 = 10 THEN stddev_samp(close) OVER w10 END AS volatility_10,
       CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS volatility_20
FROM candles
WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts),
       w10 AS (s ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Twenty-row lowest low and highest high and the close's distance to each.
SUPPORT_RESISTANCE_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
levels AS (
    SELECT symbol, timeframe, ts, close,
           CASE WHEN count(low) OVER w20 = 20 THEN min(low) OVER w20 END AS support_level,
           CASE WHEN count(high) OVER w20 = 20 THEN max(high) OVER w20 END AS resistance_level
    FROM candles
    WINDOW w20 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts, support_level, resistance_level,
       {_div_sql("close - support_level", "close")} AS support_distance,
       {_div_sql("resistance_level - close", "close")} AS resistance_distance
FROM levels
"""

# Fractional change of close over 1, 5, 15 and 30 rows and of volume over 1 row.
PCT_CHANGE_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
lagged AS (
    SELECT *, lag(close, 1) OVER s AS c1, lag(close, 5) OVER s AS c5, lag(close, 15) OVER s AS c15,
           lag(close, 30) OVER s AS c30, lag(volume, 1) OVER s AS v1
    FROM candles
    WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts,
       {_div_sql("close", "c1")} - 1 AS price_change_1,
       {_div_sql("close", "c5")} - 1 AS price_change_5,
       {_div_sql("close", "c15")} - 1 AS price_change_15,
       {_div_sql("close", "c30")} - 1 AS price_change_30,
       {_div_sql("volume", "v1")} - 1 AS volume_change
FROM lagged
"""

# Ten-row mean volume and the volume relative to it.
VOLUME_RATIO_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
means AS (
    SELECT *, CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_sma_10
    FROM candles
    WINDOW w10 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts, volume_sma_10, {_div_sql("volume", "volume_sma_10")} AS volume_ratio
FROM means
"""

# RSI over 14 and 7 rows with simple means of gains and losses; the first change counts as 0.
RSI_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
moves AS (
    SELECT *, coalesce(close - lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts), 0) AS delta
    FROM candles
),
means AS (
    SELECT symbol, timeframe, ts,
           count(delta) OVER w14 AS n14,
           avg(greatest(delta, 0)) OVER w14 AS g14, avg(greatest(-delta, 0)) OVER w14 AS l14,
           count(delta) OVER w7 AS n7,
           avg(greatest(delta, 0)) OVER w7 AS g7, avg(greatest(-delta, 0)) OVER w7 AS l7
    FROM moves
    WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts),
           w14 AS (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w7 AS (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts,
       CASE WHEN n14 = 14 THEN 100.0 - 100.0 / (1.0 + ({_div_sql("g14", "l14")})) END AS rsi_14,
       CASE WHEN n7 = 7 THEN 100.0 - 100.0 / (1.0 + ({_div_sql("g7", "l7")})) END AS rsi_7
FROM means
"""

# Average true range over 14 rows; the first true range is high - low.
ATR_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
ranges AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS prev
    FROM candles
),
tr AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN prev IS NULL THEN high - low
                ELSE greatest(high - low, abs(high - prev), abs(low - prev)) END AS true_range
    FROM ranges
)
SELECT symbol, timeframe, ts,
       CASE WHEN count(true_range) OVER w14 = 14 THEN avg(true_range) OVER w14 END AS atr
FROM tr
WINDOW w14 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

# Stochastic %K over 14 rows and %D, its 3-row mean.
STOCHASTIC_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
extremes AS (
    SELECT *,
           CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END AS ll,
           CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END AS hh
    FROM candles
    WINDOW w14 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (
    SELECT symbol, timeframe, ts, ({_div_sql("close - ll", "hh - ll")}) * 100 AS stoch_k FROM extremes
)
SELECT symbol, timeframe, ts, stoch_k,
       CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
FROM k
WINDOW w3 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# Williams %R over 14 rows.
WILLIAMS_R_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
extremes AS (
    SELECT *,
           CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END AS ll,
           CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END AS hh
    FROM candles
    WINDOW w14 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts, ({_div_sql("hh - close", "hh - ll")}) * -100 AS williams_r FROM extremes
"""

# Running close-weighted average price since the series start, and the close over it.
VWAP_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
running AS (
    SELECT *, sum(close * volume) OVER s AS cv, sum(volume) OVER s AS v
    FROM candles
    WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
w AS (SELECT symbol, timeframe, ts, close, {_div_sql("cv", "v")} AS vwap FROM running)
SELECT symbol, timeframe, ts, vwap, {_div_sql("close", "vwap")} AS price_vwap_ratio FROM w
"""

# Bollinger bands: the 20-row mean plus and minus two sample deviations.
BOLLINGER_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
stats AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS m,
           CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd
    FROM candles
    WINDOW w20 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts, m + sd * 2 AS bb_upper, m - sd * 2 AS bb_lower, m AS bb_middle FROM stats
"""

# Money flow index over 14 rows from typical-price flows split by direction of change.
MFI_SQL = f"""
WITH candles AS ({CLEAN_CANDLES_SQL}),
typical AS (
    SELECT *, (high + low + close) / 3 AS tp FROM candles
),
flows AS (
    SELECT *, lag(tp) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS prev_tp FROM typical
),
signed AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN tp > prev_tp THEN tp * volume ELSE 0.0 END AS up_flow,
           CASE WHEN tp < prev_tp THEN tp * volume ELSE 0.0 END AS down_flow
    FROM flows
),
sums AS (
    SELECT symbol, timeframe, ts, count(up_flow) OVER w14 AS n,
           sum(up_flow) OVER w14 AS p, sum(down_flow) OVER w14 AS q
    FROM signed
    WINDOW w14 AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, timeframe, ts,
       CASE WHEN n = 14 THEN 100.0 - 100.0 / (1.0 + ({_div_sql("p", "q")})) END AS mfi
FROM sums
"""
