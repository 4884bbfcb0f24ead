"""Joins against small lookup tables.

A lookup side is broadcast only after its size is checked: below the limit
every task gets a copy and the large side is not shuffled; above it the
planner picks a shuffle join, so a lookup table that grew never overloads
the driver or the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(lookup: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``limit`` rows."""
    n = lookup.limit(limit + 1).count()
    return F.broadcast(lookup) if n <= limit else lookup
