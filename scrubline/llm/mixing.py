"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  The expected copies of its documents
are the target over the source's size.  The documents of a source are put in order of
length and their expected copies summed up, starting from one random offset.  A document
is emitted once for each whole number that the sum crosses at it.  Since long and
short documents alternate evenly with the crossings, the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.common import join_rows, read_table, word_count
from scrubline.operators.joins import look_up
from scrubline.operators.ordinals import sequence_number

MAX_COPIES, SEED = 3, 20_240_607


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its size in ``source_size``.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, ... and share the total
    size by weight.  No target exceeds ``max_copies`` times its source's size.  What that
    cuts off is shared among the others by weight until it fits.  Sources that
    reach their limit are those with the smallest limit per weight, so one pass in that order
    finds the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "limit", F.col("source_size") * max_copies)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    # the level if all sources before this one are at their limits
    share = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum(
        "weight").over(later)
    # that level rises until the first source that stays below its limit, and falls after it
    levels = weighed.withColumn("share", share).withColumn("level", F.max("share").over(Window.partitionBy()))
    return levels.withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))).select(
        "source", "source_size", "target")


def sample_copies(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for each different row of these.

    The same rows and seed give the same copies, however the rows are partitioned.
    Repeated rows are drawn together.  A text without words, or NULL, has size 0.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, max_copies).withColumnRenamed("source", "name")
    ranked = sequence_number(sized.distinct(), ["source", "size", "doc_id"], "at")
    first = ranked.groupBy(F.col("source").alias("name")).agg(F.min("at").alias("first"))
    plan = join_rows(targets.withColumnRenamed("name", "source"), first, {"source": "name"}).withColumnRenamed("source", "name")
    # multiples of 2^-16 keep the running sums of whole copies exact
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 16)) / float(1 << 16)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda place: F.floor(F.col("offset") + F.col("rate") * place)
    # a source may hold a large share of the documents; as a JSON text NULL is a key like any other
    keyed = plan.select(F.to_json(F.struct("name")).alias("key"), "source_size", "target", "first")
    placed = look_up(ranked.withColumn("key", F.to_json(F.struct(F.col("source").alias("name")))), keyed, ["key"], F.col("doc_id"))
    placed = placed.withColumns({"offset": offset, "rate": rate})
    copies = crossed(F.col("at") - F.col("first") + 1) - crossed(F.col("at") - F.col("first"))
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, possibly never."""
    drawn = sample_copies(docs, max_copies, seed).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size_"),
        F.col("copies").alias("__copies"))
    keys = {"doc_id": "__id", "source": "__source", "__size": "__size_"}
    taken = join_rows(docs.withColumn("__size", word_count()), drawn, keys, "inner")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def taken_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words that the mix takes from each row, repeated rows included."""
    drawn = sample_copies(docs).select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"),
        "source_size", "target", "copies")
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    rows = join_rows(sized, drawn, {"doc_id": "__id", "source": "__source", "size": "__size"}, "inner")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    return taken_words(read_table(spark, folder))
