"""Division and infinity handling that match the feature definitions.

Features divide by data (volumes, ranges, averages) that can be zero.  The
definitions want ``a / 0`` to be a signed infinity and ``0 / 0`` to be missing,
while Spark's ANSI mode raises on any division by zero and ``try_divide`` loses
the infinity.  ``div`` spells the rule out so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def INF() -> Column:
    return F.lit(float("inf"))


def NEG_INF() -> Column:
    return F.lit(float("-inf"))


def div(a: Column, b: Column) -> Column:
    """``a / b``; ``0 / 0`` is null and any other ``a / 0`` is signed infinity."""
    on_zero = F.when(a > 0, INF()).when(a < 0, NEG_INF())
    return F.when(b != 0, a / b).when(b == 0, on_zero).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN sorts above every number in Spark, so it is turned into null on input."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_infinite(c: Column) -> Column:
    return F.coalesce(F.abs(c) == INF(), F.lit(False))
