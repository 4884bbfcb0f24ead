"""Removal of lines that many documents share: menus, notices, signatures.

How many documents hold a line is kept in sorted runs of line digests. Each new batch of documents
leaves out the lines that a run already knows as common (a merge join, as runs are stored in buckets
and in order) and adds its own run. Runs form levels: as soon as ``fan_out`` runs of a level are
complete, one merge makes them a run of the next. A store of many batches thus has few runs, and
each count is rewritten once a level.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.arrow_text import text_slices


def line_digest(line: bytes) -> bytes:
    """Equal for lines that differ only in ASCII white space at their ends or in the case of A-Z."""
    key = line.strip().lower()
    return hashlib.blake2b(key, digest_size=16).digest() if key else b""


def line_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc, line``: the digest of each distinct line of each row that holds more than white space."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                raw = data.tobytes()
                found = [set(map(line_digest, raw[i:j].split(b"\n"))) - {b""} for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
                rows = np.repeat(np.arange(len(found)), list(map(len, found)))
                lines = pa.array([line for lines in found for line in lines], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(rows)), lines], names=["doc", "line"])

    return docs.select(row_name(key, text).alias("doc"), F.col(text).alias("text")).mapInArrow(run, "doc string, line binary")


def row_name(key: str, text: str):
    """The row's id, or a digest of its text where it has none."""
    return F.coalesce(F.col(key).cast("string"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


class LineRuns:
    """Numbers of documents by line digest, in a folder that takes in one batch at a time.

    A line counts as common in ``min_docs`` documents. The same folder has to be opened with the
    same ``buckets``. A batch that broke off leaves no trace and can be added again.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, buckets: int, fan_out: int = 4):
        self.spark, self.folder, self.min_docs, self.buckets, self.fan_out = spark, folder, min_docs, buckets, fan_out
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
        done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = [status.getPath().getParent().getName() for status in done]
        self.stored = {tuple(map(int, name.split("-")[:2])): name for name in names}  # by first and last batch

    @property
    def batches(self) -> int:
        """The number of batches taken in."""
        return max((last for _, last in self.stored), default=0)

    def spans(self, batches: int) -> list[tuple[int, int]]:
        """The batches that each run covers after so many of them: the largest levels first."""
        sizes, size = [], 1
        while size * self.fan_out <= batches:
            size *= self.fan_out
        while size:
            sizes += [size] * (batches // size)
            batches, size = batches % size, size // self.fan_out
        ends = list(accumulate(sizes))
        return [(end - size, end) for end, size in zip(ends, sizes)]

    def _table(self, name: str) -> str:
        """The name under which a run is known to the session as a bucketed, sorted table."""
        table = "line_run_" + hashlib.sha1(f"{self.folder}/{name}".encode()).hexdigest()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (line BINARY, docs BIGINT) USING parquet "
            f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{name}'"
        )
        return table

    def _run(self, span: tuple[int, int]) -> DataFrame:
        return self.spark.table(self._table(self.stored[span]))

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of new documents, one row for each document that holds a line."""
        now = self.batches + 1
        new = lines.groupBy("line").agg(F.count("*").alias("docs"))
        last = self.spans(now)[-1]
        for span in self.spans(now - 1):
            run = self._run(span)
            if span[0] >= last[0]:  # this level is complete: the run goes into the new one
                new = _merge(new, run)
            else:
                new = new.join(run.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        name = f"{last[0]}-{last[1]}-{uuid.uuid4().hex[:8]}"
        new.repartition(self.buckets, "line").write.insertInto(self._table(name))
        self.stored[last] = name

    def common(self) -> DataFrame:
        """The digests of all common lines."""
        runs = [self._run(span) for span in self.spans(self.batches)]
        if not runs:
            return self.spark.createDataFrame([], "line binary")
        return reduce(_merge, runs).where(F.col("docs") >= self.min_docs).select("line")


def _merge(one: DataFrame, other: DataFrame) -> DataFrame:
    """One run of two; a join, as that reads stored runs in their buckets and order."""
    added = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
    return one.join(other.withColumnRenamed("docs", "more"), "line", "full").select("line", added.alias("docs"))


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, common in zip(texts, dropped):
        lines = (text or "").split("\n")
        if common is None:
            rows.append((text or "", len(lines), 0))
        else:
            common = set(common)
            kept = [line for line in lines if line_digest(line.encode()) not in common]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])


def remove_common_lines(docs: DataFrame, work_dir: str, min_docs: int = 10, batches: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept, n_lines, n_dropped``: the text without the lines that ``min_docs`` rows hold.

    Lines end at a line feed. They are the same if they differ only in ASCII white space at their
    ends or in the case of A-Z; lines of white space alone always stay. A common line goes from every
    row. A null text is one empty line. Each row counts as a document, also if rows or ids repeat or
    an id is null. The rows are taken in as ``batches`` batches, so that no merge sorts them all.
    ``work_dir`` has to be new; columns of ``docs`` with the names of the added ones are replaced.
    """
    spark = docs.sparkSession
    line_digests(docs, key, text).write.parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    runs = LineRuns(spark, f"{work_dir}/runs", min_docs, int(spark.conf.get("spark.sql.shuffle.partitions")), fan_out=2)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.hash("doc"), F.lit(batches)) == batch))
    runs.common().write.parquet(f"{work_dir}/common")  # of known size, so that the join can split a line of many rows
    dropped = lines.join(spark.read.parquet(f"{work_dir}/common"), "line").groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_name(key, text).alias("doc"))
    without = F.pandas_udf(_without, "kept string, n_lines long, n_dropped long")
    found = rows.join(dropped, "doc", "left").select("row", without(F.col("row")[text], "dropped").alias("found"))
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")), "found.*")
