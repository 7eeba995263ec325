"""Token counts through a cache that is keyed by digests.

The cache is a Parquet table of (tokenizer, digest, n_tokens).  A corpus is joined to it by
the digests of its texts and of the tokenizer's vocabulary.  Only texts without an
entry are encoded, each different one once, and their counts are appended.  Later runs over a
grown corpus then encode the new texts alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import scratch_path
from scrubline.llm.common import read_table, returning_memory
from scrubline.llm.tokens import token_counts, tokenizer_file
from scrubline.operators.joins import look_up

LIMIT = 1024
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cached counts; a path that does not exist yet is an empty cache, any other fault an error."""
    try:
        found = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE_SCHEMA)
    # two runs may have appended the same text
    return found.groupBy("tokenizer", "digest").agg(F.first("n_tokens").alias("n_tokens"))


def _with_digest(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def cached_token_counts(docs: DataFrame, vocabulary: str, cache: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row, reading and filling the cache at ``cache``.

    A NULL text counts as empty.  ``vocabulary`` is the text of a byte-level vocabulary file.
    """
    spark, version = docs.sparkSession, hashlib.sha256(vocabulary.encode()).hexdigest()
    rows = _with_digest(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["digest"], pa.array(token_counts(batch["text"], vocabulary))],
                                  names=["digest", "n_tokens"])

    known = read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    # the copies of a text are counted by digest; only one of them carries its text to the encoder
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).join(known, "digest", "left_anti")
    first = first.withColumnRenamed("digest", "missing").hint("shuffle_hash")
    misses = rows.join(first, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("missing")), "left_semi")
    counted = misses.select("digest", "text").mapInArrow(returning_memory(encode), "digest binary, n_tokens long")
    counted = counted.dropDuplicates(["digest"])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    sized = rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return look_up(sized, counts, ["digest"], F.col("doc_id")).select("doc_id", "n_bytes", "n_tokens")


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed the context length; starts a cache of its own."""
    counts = cached_token_counts(read_table(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                 scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
