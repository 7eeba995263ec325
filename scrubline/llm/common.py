"""Helpers shared by the corpus operators.

Operators that return whole documents reserve column names starting with ``__``;
all other extra columns of the input pass through.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def returning_memory(compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``compute``, which at its end gives the memory that Arrow no longer uses back to the system.

    Spark keeps Python workers for later tasks.  What one took for its largest texts
    would otherwise stay beside the executor's own memory during all later steps.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        pa.default_memory_pool().release_unused()

    return run


def join_rows(docs: DataFrame, table: DataFrame, keys: dict[str, str], how: str = "left") -> DataFrame:
    """Join on ``keys``, {column of docs: column of table}, where NULL equals NULL."""
    condition = F.lit(True)
    for ours, theirs in keys.items():
        condition = condition & F.col(ours).eqNullSafe(F.col(theirs))
    joined = docs.join(table, condition, how)
    return joined if how == "left_semi" else joined.drop(*keys.values())


def word_count(text: str = "text"):
    """The number of runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
