"""From raw documents to packed training sequences, stage by stage.

Bad documents go first, so that they neither shape the later counts nor cost time.  Lines
shared by many documents are removed next, then all but one of each group of near-duplicates.
What is left is mixed to the sources' target weights and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import scratch_path
from scrubline.llm.common import read_table
from scrubline.llm.lines import drop_shared_lines
from scrubline.llm.mixing import mix_sources
from scrubline.llm.packing import packed_documents
from scrubline.llm.quality import keep_good_documents
from scrubline.llm.simhash import drop_near_duplicates
from scrubline.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    left = drop_shared_lines(docs)
    return left.withColumn("n_chars", F.when(F.col("__n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target size."""
    return mix_sources(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing what each one returns."""
    docs = read_table(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
