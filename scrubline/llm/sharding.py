"""Sharding along a Hilbert curve over several metadata columns.

Each column is quantised into cells of about equal numbers of rows.  The Hilbert curve
visits the grid so that neighbours on the curve are neighbours in every dimension.
Rows are sorted by their place on it and cut into runs of equal length.  Each shard
then covers a small range of every column, so readers that filter on any of them
skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import read_table
from scrubline.operators.joins import look_up
from scrubline.operators.ordinals import sequence_number

SHARDS = 16
# Bits per dimension: 2^4 cells each.
BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid points, one row per dimension.

    From the highest bit down, each level's sub-cube is turned into the curve's standard
    position, which leaves the Gray code of the place; the code is then decoded.
    """
    x = cells.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    code = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            code = code << 1 | row >> level & 1
    shift = 1
    while shift < bits * len(x):
        code ^= code >> shift
        shift *= 2
    return code


def _numbered(df: DataFrame, column: str) -> DataFrame:
    """Add ``__<column>``: the place of each text among all different ones, so that no two share a number."""
    values = sequence_number(df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct(), ["value"], "place")
    # one text may stand in a large share of the rows
    found = look_up(df.withColumn("value", F.col(column)), values, ["value"], F.monotonically_increasing_id())
    return found.withColumn(f"__{column}", F.col("place").cast("double")).drop("value", "place")


def _cell(column: str, cuts: list[float]) -> Column:
    """The number of cuts below the value; NULL lies in cell 0."""
    above = [F.when(F.col(column) > c, 1).otherwise(0) for c in sorted(set(cuts))]
    return sum(above, F.lit(0))


def along_curve(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``, each row's place on the Hilbert curve over ``dimensions`` (numbers or texts)."""
    grid = df
    for d in dimensions:
        grid = _numbered(grid, d) if dict(df.dtypes)[d] == "string" else grid.withColumn(f"__{d}", F.col(d).cast("double"))
    grid = stored(grid)
    names = [f"__{d}" for d in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = grid.approxQuantile(names, steps, 0.25 / (1 << bits))

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in cells]), bits))

    return grid.withColumn("curve", place(*(_cell(n, c) for n, c in zip(names, cuts)))).drop(*names)


def _placed(docs: DataFrame, shards: int, *carried: Column) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the ``carried`` columns of each row, with its ``shard`` and ``slot``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *carried)
    ordered = sequence_number(along_curve(rows, ["source", "lang", "size"]), ["curve", "text_crc32", "doc_id"], "at", 0)
    total = ordered.count()
    # run s begins at the first place whose share of the total reaches s of the shards
    shard = F.expr(f"at * {shards} div {max(total, 1)}").cast("int")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("at") - start)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row: shards differ by one row at most.

    ``size`` is the text's UTF-8 bytes plus 1, and NULL has none.  Equal texts lie side by side
    where their metadata is equal.  Repeated rows get slots of their own.
    """
    return _placed(docs, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet with one folder per shard, in slot order within each file.

    The folders are named by ``shard``, or ``shard_`` if the documents have such a column.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    rows = _placed(docs, shards, F.struct(*docs.columns).alias("row")).sortWithinPartitions("shard", "slot")
    rows.select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, with the law that the shard sizes keep."""
    placed = assign_shards(read_table(spark, folder))
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
