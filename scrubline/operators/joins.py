"""Joins that hold when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts into which the rows of one key are dealt when they meet that key's single row.
SALTS = 32


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """Join ``rows`` to the single row that ``table`` has for each combination of ``keys``.

    A key may hold a large share of ``rows``.  They are dealt over SALTS parts by
    ``spread``, any column that differs within a key, and the table is repeated for
    each part.  The parts come from a join, because Spark counts its copies when it decides
    whether the table is small enough to broadcast; it takes exploded rows for one.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    parts = rows.sparkSession.range(SALTS).select(F.col("id").cast("int").alias("_salt"))
    return salted.join(table.crossJoin(F.broadcast(parts)), [*keys, "_salt"], how).drop("_salt")


def join_many(rows: DataFrame, table: DataFrame, keys: str | list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``table`` that may have as many keys as they have.

    Spark judges a table by the compressed size of its files and may take one with millions of keys
    for small.  It would then pass through the driver, so both sides are always shuffled and sorted.  A
    frequent key is read past its single row of the table, and Spark splits its partition if it is large.
    """
    return rows.join(table.hint("merge"), keys, how)
