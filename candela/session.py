"""Session settings and the shared working folder.

Jobs write their tables, caches, model bundles and stream checkpoints under one
shared folder: the cluster's ``spark.checkpoint.dir`` when it is set.  Only
when it is unset (local runs, tests) a folder under the SQL warehouse is used
and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Put the session on UTC; all candle and log times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/candela-work"
        sc.setCheckpointDir(root + "/checkpoints")
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(spark: SparkSession, path: str, follow_changes: bool) -> str:
    """Short stable name for an input location, so outputs of different inputs never mix.

    With ``follow_changes`` the name also stands for the files found there now (names, sizes and
    modification times), so what was derived from replaced files is not found again.
    """
    state = [path.rstrip("/")]
    if follow_changes:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
        state += sorted(found)
    return hashlib.sha1("\n".join(state).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, tables_dir: str, *, fresh: bool = True, follow_changes: bool = True) -> str:
    """Folder for one job's outputs over one input.

    ``fresh`` gives a new folder per run, so a run never overwrites or removes
    what another run wrote; ``fresh=False`` gives the stable folder used for
    state that must survive restarts (caches, merge logs, stream checkpoints).
    Stable folders are keyed by the library version and the input's current
    files as well, so nothing derived by an older version or from replaced
    tables is read again.  ``follow_changes=False`` keeps the folder while the
    input grows, for tables that take in new rows by themselves.
    """
    from candela import __version__

    base = f"{shared_root(spark)}/candela/{job}/{input_tag(spark, tables_dir, follow_changes and not fresh)}-v{__version__}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
