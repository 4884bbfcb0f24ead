"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def fold(key: str, folds: int):
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def per_class_sample(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, chosen by a hash of the key; all rows of smaller classes.

    The counts read only the label column. The expected number of rows is bounded by
    ``size`` times the number of labels, whatever the size of the table.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(min(1.0, size / n)))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < rates[F.col(label)])
