"""Shared settings: run date, load time, and where reliable scratch data goes."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Run date used for "future", age and tenure unless a caller passes another.
RUN_DATE = _dt.date(2025, 1, 1)

# Load time stamped on written rows unless a caller passes another.  A fixed
# default keeps reruns byte-identical; jobs take the real clock as an argument.
DEFAULT_LOAD_TIME = _dt.datetime(2025, 1, 1, 2, 0, 0)

# Folders that scratch_path has named in this process.
_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the SparkContext).  Only a local session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a shared folder"
        )
    path = tempfile.mkdtemp(prefix="scrubline-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _made.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder named by ``scratch_path`` in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} is not a scratch folder of this run")
    _made.remove(path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, cut from its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_columns(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` computed once and kept as a Parquet table, and its scratch folder.

    Wide rows take a fraction of the space they need with ``stored``, which does not compress them, and
    later steps read only their own columns.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path
