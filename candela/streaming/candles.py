"""Candle pages that arrive on a stream, merged into the stored candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candela.sources.ranged_table import RangedCandles


def merge_pages(pages: DataFrame, table: RangedCandles, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch under its number, so that one that is delivered again changes nothing.

    Fetch runs may span batches and interleave.  The table ranks a run by its earliest row so far, so
    the first row of a run has to arrive before the others, as it does in order of ``fetched_at``.
    """

    def merge(batch: DataFrame, number: int) -> None:
        table.merge(batch, f"batch-{number}")

    w = pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
