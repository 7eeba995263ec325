"""Exact duplicates by merging sorted runs of text digests along a tree.

Rows are dealt into lanes, and each lane makes one sorted run of the texts it holds: per
text its digest, its count and the identifier that stays.  Then the lanes exchange runs in
rounds.  In each round every lane sends its entries to the lanes that differ from it in one
digit, by that digit of the text's own lane, and merges the sorted runs that it receives.
After the last round all entries of a text have met.  No lane ever receives more than one
entry of a text from another, however many copies there are.  The result goes back to the
rows through the lanes' own entries.  Texts are read once; only digests and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import read_table

# Lanes that exchange runs with each other in one round, and the least number of rounds.
FAN_IN, ROUNDS = 8, 2
# The length and a second hash verify that equal digests are equal texts.
TEXT_KEY = ["digest", "size", "check"]


def _merged(runs: DataFrame, lanes: int, choose) -> DataFrame:
    """Bring entries to their lanes, each of them one partition, and merge them there into one sorted run."""
    there = runs.repartitionById(lanes, F.col("lane")).sortWithinPartitions("lane", *TEXT_KEY)
    # Spark aggregates structs in sorted order, so the runs stay sorted.
    return there.groupBy("lane", *TEXT_KEY).agg(F.sum("n").alias("n"), choose("keep").alias("keep"))


def _rounds(spark: SparkSession) -> int:
    """Enough rounds for at least as many lanes as the session's shuffles have partitions."""
    rounds = ROUNDS
    while FAN_IN**rounds < int(spark.conf.get("spark.sql.shuffle.partitions")):
        rounds += 1
    return rounds


def exact_duplicates(docs: DataFrame, keep: str = "smallest", text: Column | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    ``keep`` names the row of each group of equal texts that stays: that with the
    ``smallest`` or the ``largest`` doc_id.  A NULL text counts as empty.  Rows that
    repeat the staying doc_id are all kept; rows without a doc_id stay only if no row
    of their group has one.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rounds = _rounds(docs.sparkSession)
    lanes = FAN_IN**rounds
    whole = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = stored(docs.select("doc_id", whole.alias("_t")).select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int").alias("lane"),
        F.unhex(F.sha2("_t", 256)).alias("digest"),
        F.octet_length("_t").alias("size"),
        F.xxhash64("_t").alias("check"),
    ))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))
    leaves = runs = _merged(rows.withColumns({"n": F.lit(1), "keep": known}), lanes, choose)
    for weight in (FAN_IN**r for r in range(rounds)):
        digit = lambda lane: F.pmod(F.floor(lane / weight), F.lit(FAN_IN)) * weight
        moved = F.col("lane") - digit(F.col("lane")) + digit(F.pmod("check", F.lit(lanes)))
        runs = _merged(runs.withColumn("lane", moved.cast("int")), lanes, choose)
    final = runs.select(*TEXT_KEY, F.col("n").alias("group_size"), F.col("keep.doc_id").alias("keep_id"))
    per_lane = leaves.select("lane", *TEXT_KEY).join(final, TEXT_KEY)
    return rows.join(per_lane, ["lane", *TEXT_KEY]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_table(spark, folder), keep="largest")
