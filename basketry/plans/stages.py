"""Materialised stage outputs shared by the queries of one session.

Long chains (raw -> cleaned -> panel -> features -> forecasts) are cut at
stage boundaries: a stage's DataFrame is written once as Parquet into the
session's shared work folder (``spark.checkpoint.dir``) and every later query
reads it back.  This bounds plan size and planning time, lets a lost executor
recompute from the last written stage instead of from the raw exports, and
avoids recomputing the same cleaning for every mart.

A stage belongs to one state of the source folder: when files are added or
replaced, the next query builds its stages anew.  Parameters that change a stage
are part of its name.  A new application recomputes all stages.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.session import new_run_id, work_root
from basketry.sources.raw import SOURCE_SCHEMAS

_LOCK = threading.RLock()
_WRITING: dict[tuple, threading.RLock] = {}
_PATHS: dict[tuple, str] = {}


def _slug(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """The source folder with each table's change time, size and number of files.

    Adding, replacing or removing files changes it.  It costs a few calls to the
    file system that holds the folder and reads no data.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for name in sorted(SOURCE_SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(root, f"{name}.parquet")
        if files.exists(path):
            held = files.getContentSummary(path)
            tables.append((name, files.getFileStatus(path).getModificationTime(), held.getLength(), held.getFileCount()))
    return spark.sparkContext.applicationId, source_dir.rstrip("/"), tuple(tables)


def materialized(spark: SparkSession, source_dir: str, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read stage ``stage`` of ``source_dir``, writing it first if there is none for the folder's present state."""
    key = (source_state(spark, source_dir), stage)
    with _LOCK:
        own = _WRITING.setdefault(key, threading.RLock())
    with own:  # other stages may be written meanwhile
        if key not in _PATHS:
            path = f"{work_root(spark)}/stages/{_slug(source_dir)}/{stage}/{new_run_id()}"
            build().write.mode("errorifexists").option("compression", "zstd").parquet(path)
            _PATHS[key] = path
    return spark.read.parquet(_PATHS[key])
