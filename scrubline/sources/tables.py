"""Reading the staff tables from a folder of Parquet files, and writing tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work at least ``min_partitions`` tasks (default: the cluster's cores).

    A large table already scans as many splits as it has row groups and is
    returned as it is.  A table stored in fewer row groups than there are cores
    would keep its parsing and rule checks on a few cores, so it is
    hash-partitioned on ``key`` (a unique column: deterministic, no sort).  The
    exchange sits above the scan, so each branch still reads only its columns
    and filters still reach the Parquet reader.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, F.col(key))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other fault, such as a damaged file or a missing right, stays an error: state
    that cannot be read must never pass for empty state.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def staff_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export rows: landing columns plus the 15 text record fields (spread on ``rec_id``)."""
    return spread(read_table(spark, folder, "staff_raw"), "rec_id")


def staff_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean staff table left by earlier loads."""
    return read_table(spark, folder, "staff_table")


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of rows rejected by earlier loads."""
    return read_table(spark, folder, "reject_log")


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV export files, one row per file (spread on ``file_id``)."""
    return spread(read_table(spark, folder, "extract_files"), "file_id")


# Options for a headed CSV export read as text: names from the header, no type
# inference, quoted fields may hold commas, line breaks and doubled quotes.
RAW_CSV_OPTIONS = {"header": "true", "inferSchema": "false", "escape": '"', "mode": "PERMISSIVE"}


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV export files as all-text columns.

    ``multi_line`` allows line breaks inside quoted fields; it reads each file
    as one split, so with few large files turn it off when no field spans
    lines.  Short rows are padded with NULL and surplus fields dropped.
    """
    return spark.read.options(**RAW_CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def with_arrival_order(df: DataFrame, name: str = "_seq") -> DataFrame:
    """Add an arrival ordinal for rows that carry none: file, then position in the file.

    The file path and block offset come from the scan's metadata column and the
    position from ``monotonically_increasing_id`` at the scan, so the order is
    fixed once, before any shuffle.
    """
    meta = F.col("_metadata")
    return df.withColumn(
        name,
        F.struct(
            meta["file_path"].alias("file"),
            meta["file_block_start"].alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )
