"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each set when it is set in over half of the hashes of
the document's word shingles.  Two documents are linked when their fingerprints
differ in few bits.  Equal fingerprints are merged first, so copies cost nothing.

For every distinct fingerprint the distances to a set of fixed reference
fingerprints (pivots) are computed once.  By the triangle inequality no distance of
two linked fingerprints to the same pivot differs by more than the allowed bits.
The table therefore discards nearly all pairs, and only survivors are compared with each
other.  Pairs are only looked at within buckets of fingerprints that agree on two
of several bit blocks, which linked ones always do.  In a crowded bucket pairs
would grow with the square of its size; its members are linked through the
fingerprints halfway between them instead, which finds the same links.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import join_rows, read_table, returning_memory
from scrubline.llm.tokens import slices
from scrubline.operators.clusters import connected_components
from scrubline.operators.joins import join_many

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
PIVOTS = [random.Random(7 * i + 1).getrandbits(64) - (1 << 63) for i in range(24)]
# Buckets with more fingerprints than this are linked through halfway fingerprints.
CROWDED = 64


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 4096):
        part = hashes[start : start + 255 * 4096]
        padded = np.zeros(-(-len(part) // 255) * 255, np.uint64)
        padded[: len(part)] = part
        # byte k of each sum counts bit 8 k + shift of 255 hashes, which cannot overflow
        for shift in range(8):
            ones = (padded >> np.uint64(shift)) & np.uint64(0x0101010101010101)
            lanes = ones.reshape(-1, 255).sum(axis=1, dtype=np.uint64).astype("<u8").view(np.uint8)
            counts[shift::8] += lanes.reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def _fingerprint(words: bytes, width: int) -> int:
    """The signed fingerprint of single-spaced lower-case ``words``."""
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(words[a:b], SEED) for a, b in zip(starts, ends[width - 1 :] or ends[-1:])]
    print_ = _majority(np.array(hashes, np.uint64))
    return print_ - (1 << 64) if print_ >> 63 else print_


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)``: the fingerprint of each text; 0 for texts without words and NULL."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch["text"].fill_null("")):
                words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
                spaced = pc.cast(pc.binary_join(words, " "), pa.binary())
                found += [_fingerprint(t, width) for t in spaced.to_numpy(zero_copy_only=False).tolist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "print"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(returning_memory(compute), "doc_id long, print long")


def _differing(a: Column, b: Column | int) -> Column:
    return F.bit_count(a.bitwiseXOR(F.lit(b) if isinstance(b, int) else b))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_keys(bits: int) -> Column:
    """Keys of which fingerprints differing in at most ``bits`` bits share one: each pair of blocks."""
    edges = [round(64 * i / (bits + 2)) for i in range(bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    return F.array(*(F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)))


def _links_by_pivots(members: DataFrame, bits: int) -> DataFrame:
    """Verified links within small buckets; the pivot table discards most pairs first."""
    table = [f"p{i}" for i in range(len(PIVOTS))]
    left = members.select("band", "key", F.col("print").alias("src"), *table)
    right = members.select("band", "key", F.col("print").alias("dst"), *(F.col(c).alias(f"{c}_") for c in table))
    near = F.expr("src < dst")
    for c in table:
        near = near & (F.abs(F.col(c) - F.col(f"{c}_")) <= bits)
    near = near & (_differing(F.col("src"), F.col("dst")) <= bits)
    pairs = left.join(right.withColumnsRenamed({"band": "band_", "key": "key_"}),
                      F.expr("band = band_ AND key = key_") & near)
    return pairs.select("src", "dst")


def _links_by_halfway(prints: DataFrame, bits: int) -> DataFrame:
    """Links of each fingerprint to one of those around a common halfway fingerprint.

    Fingerprints differing in at most ``bits`` bits have one within half the bits
    of both.  Few fingerprints lie so close to any single one.
    """
    around = prints.select("print", F.col("print").alias("half"), F.lit(64).alias("last"), F.lit(0).alias("flips"))
    for step in range((bits + 1) // 2):
        # flip one more bit below the last one flipped, or none (64)
        around = around.select("*", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"))
        if step:
            around = around.where("bit = 64 OR (last < 64 AND bit < last)")
        around = around.selectExpr("print", "if(bit < 64, half ^ shiftleft(1L, bit), half) AS half", "bit AS last",
                                   "flips + int(bit < 64) AS flips")
    groups = around.groupBy("half").agg(
        F.min(F.when(F.col("flips") <= bits // 2, F.col("print"))).alias("src"), F.collect_set("print").alias("_all"))
    return groups.where("src IS NOT NULL AND size(_all) > 1").select("src", F.explode("_all").alias("dst"))


def linked_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to rows of (doc_id, print): the smallest doc_id linked through chains.

    Rows without a doc_id join groups but never name one, unless a group has no other.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("_first")))
    table = distinct.select("print", *(_differing(F.col("print"), p).cast("tinyint").alias(f"p{i}")
                                       for i, p in enumerate(PIVOTS)))
    keyed = table.select("*", F.inline(_bucket_keys(bits)))
    sizes = keyed.groupBy("band", "key").agg(F.count("*").alias("_n")).where("_n > 1")
    members = stored(join_many(keyed, sizes, ["band", "key"], "inner"))
    crowded = members.where(F.col("_n") > CROWDED).select("print").distinct()
    links = _links_by_pivots(members.where(F.col("_n") <= CROWDED), bits).unionByName(_links_by_halfway(crowded, bits))
    labels = connected_components(links)
    grouped = join_many(distinct, labels.withColumnRenamed("v", "print"), "print")
    grouped = grouped.withColumn("label", F.coalesce("label", "print"))
    smallest = grouped.groupBy("label").agg(F.min("_first").alias("component_id"))
    named = join_many(grouped, smallest, "label").select("print", "component_id")
    return join_many(prints, named, "print")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row: its group is named by the smallest doc_id in it.

    NULL and blank texts have fingerprint zero and are linked like any other.
    Repeated rows are repeated in the result.
    """
    groups = linked_groups(stored(fingerprints(docs, width)), bits)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but one of each group: the one with the smallest doc_id stays.

    Rows that share a doc_id share its fate; a row without one stays if its whole group has none.
    """
    groups = near_duplicates(docs, width, bits)
    staying = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id")).distinct()
    return join_rows(docs, staying, {"doc_id": "__id"}, "left_semi")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder))
