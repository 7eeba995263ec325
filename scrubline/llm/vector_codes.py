"""Compressing vectors to short codes by product quantization.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in a small codebook.  The codebooks are learned from all vectors by rounds of
assigning and averaging, in whole numbers, so that every run gives the same result.

Most parts keep their entry from one round to the next.  Each part remembers a lower
bound of its distance to all other entries, and the round in which that was measured.
The codebooks of all rounds are kept.  The bound shrinks by how far the entries lie from
where they were in that round: the length of the summed moves, which is less than the sum of their
lengths when entries wander back and forth.  Only parts that are not nearer to their own entry than this
bound are compared with all entries again.

The codebooks have a fixed, small size and travel with each round's tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import drop_scratch, scratch_path
from scrubline.llm.common import read_table
from scrubline.operators.joins import look_up

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Components beyond this could make sums of squares overflow.
LARGEST = 1 << 27
# Bounds are kept as rounded numbers; this much is taken off so that they never claim too much.
SLACK = 1e-6

# A stored round has a row per vector and, in the last three columns, each task's totals per entry.
STATE = ("vec_id long, label int, whole array<int>, code array<int>, bound array<float>, stamp array<int>, error long, "
         "entry int, total array<long>, members long")
ROWS = pa.schema({
    "vec_id": pa.int64(), "label": pa.int32(), "whole": pa.list_(pa.int32()), "code": pa.list_(pa.int32()),
    "bound": pa.list_(pa.float32()), "stamp": pa.list_(pa.int32()), "error": pa.int64(),
    "entry": pa.int32(), "total": pa.list_(pa.int64()), "members": pa.int64()})


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, whole)`` with each component times ``scale`` rounded down.

    Vectors that are NULL or hold a NULL or a non-finite component are left out.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & ~broken)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    checked = F.when(F.forall(whole, lambda x: F.abs(x) <= LARGEST), whole).otherwise(
        F.raise_error(F.lit("a vector has a component too large to compress")))
    return kept.select("vec_id", F.col("label").cast("int"), checked.cast("array<int>").alias("whole"))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _moved(history: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: the furthest that any other entry now lies from where it was in that round."""
    net = np.sqrt(((history[-1] - np.stack(history)) ** 2).sum(axis=3, dtype=np.float64))
    if net.shape[2] == 1:
        return np.zeros_like(net)
    order = np.sort(net, axis=2)
    return np.where(net == order[:, :, -1:], order[:, :, -2:-1], order[:, :, -1:])


def assign(whole: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """Move each part to its nearest entry, updating ``code``, ``bound`` and ``stamp``; returns the squared distances.

    ``history`` has the codebooks (part, entry, position) of all rounds, the current ones last.
    """
    books, moved, rounds = history[-1], _moved(history), len(history) - 1
    parts = whole.reshape(len(whole), len(books), -1)
    errors = np.zeros(code.shape, np.int64)
    for p, book in enumerate(books):
        part = parts[:, p].astype(np.int64)
        own = ((part - book[code[:, p]]) ** 2).sum(axis=1)
        others = bound[:, p] - moved[stamp[:, p], p, code[:, p]]
        again = np.flatnonzero(np.sqrt(own) * (1 + SLACK) >= others)
        if len(again):
            apart = np.stack([((part[again] - entry) ** 2).sum(axis=1) for entry in book], axis=1)
            nearest = apart.argmin(axis=1)
            own[again] = apart[np.arange(len(again)), nearest]
            apart[np.arange(len(again)), nearest] = np.iinfo(np.int64).max
            code[again, p], stamp[again, p] = nearest, rounds
            bound[again, p] = np.sqrt(apart.min(axis=1)) * (1 - SLACK)
        errors[:, p] = own
    return errors


def _batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows with these columns, and NULL in all others."""
    return pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in ROWS], schema=ROWS)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _round(rows: DataFrame, history: list[np.ndarray], folder: str) -> DataFrame:
    """Assign all parts once; the new state and each task's totals per entry are stored in ``folder``."""
    parts, entries, width = history[-1].shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            n = batch.num_rows
            whole = _matrix(batch["whole"], parts * width, np.int32)
            if "code" in batch.schema.names:
                code, stamp = _matrix(batch["code"], parts, np.int32), _matrix(batch["stamp"], parts, np.int32)
                bound = _matrix(batch["bound"], parts, np.float32)
            else:
                code, stamp, bound = np.zeros((n, parts), np.int32), np.zeros((n, parts), np.int32), np.full((n, parts), -1, np.float32)
            errors = assign(whole, code, bound, stamp, history)
            for p in range(parts):
                members[p] += np.bincount(code[:, p], minlength=entries)
                for i in range(width):  # sums of one batch are far below 2^53, so they are exact
                    totals[p, :, i] += np.bincount(code[:, p], whole[:, p * width + i], entries).astype(np.int64)
            yield _batch(n, vec_id=batch["vec_id"], label=batch["label"], whole=_lists(whole), code=_lists(code),
                         bound=_lists(bound), stamp=_lists(stamp), error=pa.array(errors.sum(axis=1)))
        used = np.flatnonzero(members)
        yield _batch(len(used), entry=pa.array(used, pa.int32()), total=_lists(totals.reshape(-1, width)[used]),
                     members=pa.array(members.ravel()[used]))

    rows.mapInArrow(step, STATE).write.parquet(folder)
    return rows.sparkSession.read.schema(STATE).parquet(folder)


def _next_codebooks(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The mean of each entry's parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape
    totals = state.where("entry IS NOT NULL").groupBy("entry").agg(
        F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"), F.sum("members").alias("members"))
    new = books.reshape(parts * entries, width).copy()
    for row in totals.collect():  # one row per entry of the codebooks at most
        new[row["entry"]] = np.array(row["total"], np.int64) // row["members"]
    return new.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, label, embedding) and their codebooks, as (part, entry, position).

    The first table has ``vec_id``, ``label``, ``code`` (an entry per part) and ``error``, the squared
    distance to the vector that the code stands for.  The codebooks start from the vectors with the
    smallest ids; with fewer vectors than ``entries`` they are smaller.  Ties go to the smaller
    entry.  Repeated rows count each time.  All vectors must have the same length, a multiple
    of ``parts``.
    """
    spark, kept = vectors.sparkSession, whole_numbers(vectors)
    first = np.array([r["whole"] for r in kept.orderBy("vec_id", "whole").limit(entries).collect()], np.int64)
    if not first.size:
        none = kept.select("vec_id", "label", F.col("whole").alias("code"), F.lit(0).cast("long").alias("error"))
        return none.where("false"), np.zeros((parts, 0, 0), np.int64)
    length = first.shape[1]
    if length % parts:
        raise ValueError(f"vectors of length {length} do not fall into {parts} equal parts")
    fits = F.when(F.size("whole") == length, F.col("whole")).otherwise(F.raise_error(F.lit("the vectors differ in length")))
    rows, old = kept.withColumn("whole", fits), None
    history = [first.reshape(len(first), parts, -1).transpose(1, 0, 2)]
    for at in range(rounds + 1):
        folder = scratch_path(spark, "vector-codes")
        state = _round(rows, history, folder)
        if at < rounds:
            history.append(_next_codebooks(state, history[-1]))
        if old:
            drop_scratch(spark, old)  # the state before this round, which nothing reads any more
        rows, old = state.where("entry IS NULL").select("vec_id", "label", "whole", "code", "bound", "stamp"), folder
    return state.where("entry IS NULL").select("vec_id", "label", "code", "error"), history[-1]


def restore(codes: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """Add ``embedding``, the vector that each ``code`` stands for."""

    @F.arrow_udf("array<float>")
    def decoded(code: pa.Array) -> pa.Array:
        taken = books[np.arange(len(books)), _matrix(code, len(books), np.int64)].reshape(len(code), -1)
        return pa.array(((taken + 0.5) / scale).astype(np.float32).tolist(), pa.list_(pa.float32()))

    return codes.withColumn("embedding", decoded("code"))


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, the error of its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, folder, "embeddings"))
    keyed = codes.withColumn("key", F.coalesce(F.col("label").cast("string"), F.lit("-")))
    # one label may hold a large share of the vectors
    found = look_up(keyed, keyed.groupBy("key").agg(F.sum("error").alias("label_error")), ["key"], F.col("vec_id"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    return found.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
