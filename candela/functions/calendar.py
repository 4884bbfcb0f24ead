"""Calendar and cyclical encodings of the candle time (UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour 0-23, day_of_week with Monday 0, and a weekend flag."""
    dow = F.weekday(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def cyclical_columns(hour: Column, day_of_week: Column) -> dict[str, Column]:
    """Sine and cosine of the hour on a 24-hour circle and the weekday on a 7-day one."""
    h = F.lit(2 * math.pi) * hour / F.lit(24.0)
    d = F.lit(2 * math.pi) * day_of_week / F.lit(7.0)
    return {"hour_sin": F.sin(h), "hour_cos": F.cos(h), "dow_sin": F.sin(d), "dow_cos": F.cos(d)}
