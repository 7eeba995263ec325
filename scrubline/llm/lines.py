"""Removing lines that many documents share.

Each text is split into lines, and lines that are long enough are hashed after
trimming and lower-casing.  The hashes are exploded and counted once per document.
Lines over the threshold are dropped everywhere but in one document, and the others are
joined again in their old order.  Only hashes and positions are shuffled by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import join_rows, lower_ascii, read_table
from scrubline.operators.joins import look_up

MIN_CHARS, MIN_DOCS = 40, 5
BLANKS = " \t\n\x0b\f\r"


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and ``__n_lines`` and ``__n_dropped`` added.

    A line of at least ``min_chars`` code points found in at least ``min_docs`` documents
    stays only in the document with the largest doc_id that holds it.  A NULL or empty
    text is one empty line.  Rows with the same doc_id count as one document, and rows
    without one never keep a line that a document with one holds.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    exploded = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(lines).alias("at", "line"))
    long = exploded.where(F.char_length("line") >= min_chars).withColumn("line", key)
    hashed = stored(long.where(F.char_length("line") >= min_chars)
                    .select("doc_id", "row", "at", F.unhex(F.md5("line")).alias("hash")))
    once = hashed.select("hash", "doc_id").distinct()
    shared = once.groupBy("hash").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    found = look_up(hashed, shared.where(F.col("docs") >= min_docs), ["hash"], F.struct("doc_id", "at"), "inner")
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(
        F.col("doc_id").alias("__id"), F.col("row").alias("__row_")).agg(F.collect_set("at").alias("__drop"))
    marked = join_rows(docs.withColumn("__row", F.xxhash64("text")), dropped, {"doc_id": "__id", "__row": "__row_"})
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__drop"))
    rest = F.array_join(F.transform(positions, lambda i: F.get("__lines", i)), "\n")
    return marked.withColumn("__lines", lines).withColumns({
        "text": F.when(F.col("__drop").isNull(), F.col("text")).otherwise(rest),
        "__n_lines": F.size(lines).cast("long"),
        "__n_dropped": F.coalesce(F.size("__drop"), F.lit(0)).cast("long"),
    }).drop("__lines", "__drop", "__row")


def shared_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, by its checksum."""
    left = drop_shared_lines(read_table(spark, folder))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return left.select("doc_id", F.col("__n_lines").alias("n_lines"), F.col("__n_dropped").alias("n_dropped"), digest)
