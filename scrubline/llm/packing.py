"""Packing tokenized documents into training sequences of a fixed length.

Only the lengths matter, and there are at most ``capacity`` different ones.  So the
plan is made for the length histogram: how often each combination of lengths (a
configuration) fills a sequence.  The configuration linear program is solved by
multiplicative weights.  Lengths that are poorly covered so far gain weight, and a
knapsack dynamic program finds the heaviest configuration that fits.  The
solution is rounded down to whole sequences, and what is left over goes into
further sequences by best fit.  The plan's size depends on the capacity alone.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import read_table, returning_memory
from scrubline.llm.tokens import token_ids, tokenizer_file

CAPACITY = 4096
END_OF_TEXT = 1
# Rounds of the weight updates, and lengths that one round's knapsack may choose from.
ROUNDS, PRICED = 600, 48


def _knapsack(lengths: np.ndarray, values: np.ndarray, limits: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable choice of items within ``capacity``: {item: copies}, each at most twice."""
    best, taken = np.zeros(capacity + 1), []
    for item in np.repeat(np.arange(len(lengths)), np.minimum(limits, 2)):
        n = lengths[item]
        more = np.full(capacity + 1, -1.0)
        more[n:] = best[: capacity + 1 - n] + values[item]
        taken.append((item, more > best))
        best = np.maximum(best, more)
    room, chosen = int(best.argmax()), {}
    for item, takes in reversed(taken):
        if takes[room]:
            chosen[int(item)] = chosen.get(int(item), 0) + 1
            room -= int(lengths[item])
    return chosen


def _configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], float]]:
    """Configurations with their share in a fractional solution of the linear program."""
    covered, order = np.zeros(len(lengths)), np.random.default_rng(0)
    for _ in range(ROUNDS):
        weights = lengths * np.exp(-4 * covered / counts)
        # price the heaviest lengths, with a few of all sizes to fill the gaps
        pool = np.argsort(-weights / lengths + 1e-9 * order.random(len(lengths)), kind="stable")[:PRICED]
        priced = np.unique(np.concatenate([pool, order.integers(0, len(lengths), PRICED // 3)]))
        chosen = {int(priced[i]): n for i, n in _knapsack(lengths[priced], weights[priced], counts[priced], capacity).items()}
        items, copies = np.array(list(chosen)), np.array(list(chosen.values()))
        step = float((counts[items] / copies).min()) / 4
        covered[items] += step * copies
        yield chosen, step


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fill sequence after sequence with the longest piece that fits; equal ones at once."""
    while left.any():
        room, chosen = capacity, {}
        fits = np.flatnonzero(left)
        while len(fits):
            item = int(fits[-1])
            chosen[item] = min(int(left[item]), room // int(lengths[item]))
            room -= chosen[item] * int(lengths[item])
            fits = fits[(lengths[fits] <= room) & (fits != item)]
        times = min(int(left[i]) // n for i, n in chosen.items())
        for i, n in chosen.items():
            left[i] -= times * n
        yield chosen, times


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for ``counts`` pieces of each of the ascending ``lengths``.

    A row serves the pieces of one length numbered from ``first`` on: ``copies`` of
    them in each sequence from ``sequence`` on, the first at ``offset``.
    """
    left, used, sequence, rows = counts.astype(np.int64), np.zeros(len(lengths), np.int64), 0, []

    def place(chosen: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for i, n in chosen.items():
            rows.append((int(lengths[i]), int(used[i]), n, sequence, offset))
            used[i] += times * n
            offset += n * int(lengths[i])
        sequence += times

    shares: dict[tuple, float] = {}
    if (counts > 1).any():
        for chosen, share in _configurations(lengths, counts, capacity):
            key = tuple(sorted(chosen.items()))
            shares[key] = shares.get(key, 0.0) + share
    for key, share in sorted(shares.items(), key=lambda x: -x[1]):
        filled = sum(int(lengths[i]) * n for i, n in key)
        times = min([int(share), *(int(left[i]) // n for i, n in key)])
        if times and filled == capacity:
            for i, n in key:
                left[i] -= times * n
            place(dict(key), times)
    for chosen, times in _best_fit(lengths, left, capacity):
        place(chosen, times)
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a length from 1 to ``capacity``.

    Rows of one sequence lie side by side from offset 0 on and never exceed the
    capacity.  All other columns pass through.  Repeated rows get places of their own.
    """
    rows = stored(pieces.withColumns({"_lane": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    # a piece's number among those of its length: its number in its partition, after all earlier partitions
    per_lane = rows.groupBy("_lane", length).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(length).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    before = per_lane.select("_lane", length, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    histogram = per_lane.groupBy(length).agg(F.sum("_n").alias("n")).orderBy(length).toPandas()
    plan = plan_sequences(histogram[length].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), capacity)
    span = np.int64(1) << 48
    starts = (plan["length"] * span + plan["first"]).to_numpy()
    firsts, copies, sequences, offsets = (plan[c].to_numpy() for c in ("first", "copies", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (size * span + number).to_numpy(), side="right") - 1
        rank = number.to_numpy() - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + rank // copies[at],
                             "offset": offsets[at] + rank % copies[at] * size.to_numpy()})

    in_lane = F.row_number().over(Window.partitionBy("_lane", length).orderBy("_row")) - 1
    numbered = rows.withColumn("_number", in_lane).join(before, ["_lane", length])
    placed = numbered.withColumn("_place", place(F.col(length).cast("long"), F.col("_number") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens and an end mark, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ``tokens`` (packed little-endian 32-bit
    ids).  An empty or NULL text is its end mark alone.  Repeated rows are repeated.
    """
    end, step = END_OF_TEXT.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], vocabulary)):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    rows.append((doc_id, k, at // 4, min(step, len(ids) - at) // 4, ids[at : at + step]))
                size += len(ids)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        returning_memory(cut), "doc_id long, piece int, start long, length long, tokens binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "tokens": pa.binary()}
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = tokenized_pieces(docs, vocabulary, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity=capacity)


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    return packed_documents(read_table(spark, folder), tokenizer_file("word_bpe_49k.json"))
