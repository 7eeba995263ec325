"""Quality rules: word statistics, and robust outliers among documents of one language and source.

Simple limits on length and repetition come first.  For the rest, each document's
statistics are turned into a vector of smoothed shares.  For every language and source,
the minimum covariance determinant estimate gives the centre and scatter of
the bulk of the documents.  Documents far from it by Mahalanobis distance are
rejected.

The estimate is found by concentration steps over all documents: take the
half that lies nearest to the current centre, estimate anew, and repeat.  With
half, junk does not enter the estimate as long as it is the smaller part of its group.  Each step is one aggregation per group and distance bin, so a group may
have any size.  Two starts are followed, and the one with the smaller determinant
wins.  Small groups lean on the estimate over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.llm.common import join_rows, read_table, returning_memory
from scrubline.llm.tokens import slices
from scrubline.operators.joins import look_up

MIN_WORDS, MAX_REPEATED, WINDOW = 20, 0.3, 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_upper", "n_marks"]
FEATURES = ["length", "symbols", "upper", "marks", "repeats", "stutters", "lines"]
# Least share of a group that counts as its bulk, and steps towards it.
BULK, STEPS = 0.5, 6
# Documents' worth of the overall estimate that each group's own is blended with.
PRIOR = 100
# Least spread of each feature that counts as normal, so that a constant feature rejects nobody lightly.
FLOOR = np.array([0.03, 0.05, 0.05, 0.05, 0.08, 0.08, 0.08])
# Scatter of a normal distribution of seven features over that of its nearest half: half over the
# chance that chi-squared of nine degrees lies below the median of chi-squared of seven.
CONSISTENCY = 1.6955
# Squared distance beyond which a document is an outlier: one in a million normal ones.
MAX_DISTANCE = 40.5
EVERYTHING = "all"


def _codes(values: np.ndarray) -> np.ndarray:
    """Equal values get equal small numbers."""
    return pa.array(values).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _repeated_words(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which words lie in a window of WINDOW words that occurs more than once in its document."""
    found = np.zeros(len(word) + 1, np.int64)
    if len(word) < WINDOW:
        return found[:-1] > 0
    # the code of a run is that of its two halves
    run, width = word, 1
    while width < WINDOW:
        run = _codes(run[:-width] * (run.max() + 1) + run[width:])
        width *= 2
    start = np.flatnonzero(doc[: len(run)] == doc[WINDOW - 1 :])
    same = _codes(doc[start] * (run.max() + 1) + run[start])
    start = start[np.bincount(same, minlength=1)[same] > 1]
    np.add.at(found, start, 1)
    np.add.at(found, start + WINDOW, -1)
    return np.cumsum(found)[:-1] > 0


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    """COUNTS for each text, as one array per count."""
    n = len(texts)
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    code = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(n), np.diff(split.offsets.to_numpy()))
    of_word = lambda counts: counts.to_numpy(zero_copy_only=False).astype(np.int64)[code]
    chars = of_word(pc.utf8_length(words.dictionary))
    filled = chars > 0  # a blank text splits into one empty word
    total = lambda values: np.bincount(doc[filled], values[filled], minlength=n).astype(np.int64)
    inside = lambda pattern: total(of_word(pc.count_substring_regex(words.dictionary, pattern)))
    repeated = np.zeros(len(code), np.int64)
    repeated[filled] = _repeated_words(doc[filled], code[filled])

    again = np.zeros(len(code), np.int64)  # words that equal the one before them
    again[1:] = (code[1:] == code[:-1]) & (doc[1:] == doc[:-1])

    lines = pc.split_pattern(texts, "\n")
    text = lines.flatten().dictionary_encode()
    line = text.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    where = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))
    worded = pc.match_substring_regex(text.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[line]
    pairs = where[worded] * (len(text.dictionary) + 1) + line[worded]
    distinct = np.bincount(np.unique(pairs) // (len(text.dictionary) + 1), minlength=n)
    return [total(np.ones_like(code)), total(chars), inside(r"[#*$%&|<>]"), np.bincount(where[worded], minlength=n) - distinct,
            total(repeated), total(again), inside(r"\p{Lu}"), inside(r"[\pP\pS]")]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and COUNTS of each row; a NULL text has no words and lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_statistics(part) for part in slices(batch["text"].fill_null(""))]
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] or [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "lang", "source", "row")), *columns],
                                  names=["doc_id", "lang", "source", "row", *COUNTS])

    rows = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("row"), F.col("text").cast("string"))
    longs = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(returning_memory(count), f"doc_id long, lang string, source string, row long, {longs}")


def _features() -> dict:
    """Shares, drawn towards typical values in short texts, on scales where their spread is even."""
    share = lambda count, of: F.sqrt(F.col(count) / (F.col(of) + 50))
    return {"length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)), "symbols": share("n_symbols", "word_chars"),
            "upper": share("n_upper", "word_chars"), "marks": share("n_marks", "word_chars"),
            "repeats": share("n_repeat_words", "n_words"), "stutters": share("n_stutters", "n_words"),
            "lines": share("n_dup_lines", "n_words")}


def _distance() -> F.Column:
    """Squared Mahalanobis distance of the features to ``center`` under ``inverse``."""
    p = len(FEATURES)
    off = [F.col(f) - F.col("center")[i] for i, f in enumerate(FEATURES)]
    return sum((off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def _estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and scatter of the nearest bins that hold the bulk of one group; a row per bin comes in."""
    bins = bins.sort_values("bin")
    total = bins["n"].sum()
    near = bins[(bins["n"].cumsum() - bins["n"]) < BULK * total]
    p, n = len(FEATURES), near["n"].sum()
    center = near[FEATURES].sum().to_numpy() / n
    products = near[[f"{i}_{j}" for i in range(p) for j in range(p)]].sum().to_numpy().reshape(p, p) / n
    scatter = CONSISTENCY * (products - np.outer(center, center)) + np.diag(FLOOR**2)
    key = bins[["group", "start"]].iloc[0].tolist()
    return pd.DataFrame([[*key, total, center, scatter.ravel(), np.linalg.inv(scatter).ravel(), np.linalg.slogdet(scatter)[1]]],
                        columns=["group", "start", "total", "center", "scatter", "inverse", "spread"])


ESTIMATE = ("group string, start int, total long, center array<double>, scatter array<double>, inverse array<double>, "
            "spread double")


def _step(rows: DataFrame, distance) -> DataFrame:
    """New estimates per group and start from ``rows``, whose nearest are told by ``distance``."""
    p = len(FEATURES)
    binned = rows.withColumn("bin", F.floor(8 * F.log2(distance + 1e-6)))
    sums = binned.groupBy("group", "start", "bin").agg(
        F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FEATURES),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"{i}_{j}") for i in range(p) for j in range(p)))
    return sums.groupBy("group", "start").applyInPandas(_estimate, ESTIMATE)


def bulk_estimates(vectors: DataFrame) -> DataFrame:
    """The minimum covariance determinant estimate of each ``group`` of feature vectors, and of all together."""
    both = vectors.withColumn("group", F.explode(F.array("group", F.lit(EVERYTHING))))
    rows = both.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    middle = vectors.agg(*(F.percentile_approx(f, 0.5).alias(f) for f in FEATURES)).first()
    # one start from all rows of the group alike, one from those nearest to the middle of the corpus
    floor = dict(zip(FEATURES, FLOOR.tolist()))
    around = sum(((F.col(f) - F.lit(middle[f] or 0.0)) / F.lit(floor[f])) ** 2 for f in FEATURES)
    found = stored(_step(rows, F.when(F.col("start") == 0, F.lit(1.0)).otherwise(around)))
    for _ in range(STEPS):
        near = look_up(rows, found.select("group", "start", "center", "inverse"), ["group", "start"], F.col("doc_id"))
        found = stored(_step(near, _distance()))
    return found.groupBy("group").agg(F.min_by(F.struct("total", "center", "scatter"), F.struct("spread", "start")).alias("e")) \
        .select("group", "e.*")


def _blended(estimates: DataFrame) -> DataFrame:
    """Each group's estimate, blended with that over all documents by the group's size."""
    overall = estimates.where(F.col("group") == EVERYTHING).first()
    if overall is None:
        return estimates.select("group", "center", F.col("scatter").alias("inverse"))
    center0, scatter0 = np.array(overall["center"]), np.array(overall["scatter"])

    @F.pandas_udf("center array<double>, inverse array<double>")
    def blend(total: pd.Series, center: pd.Series, scatter: pd.Series) -> pd.DataFrame:
        rows, p = [], len(FEATURES)
        for n, c, s in zip(total, center, scatter):
            own = n / (n + PRIOR)
            apart = np.asarray(c) - center0
            mixed = own * np.asarray(s) + (1 - own) * scatter0 + own * (1 - own) * np.outer(apart, apart).ravel()
            rows.append((own * np.asarray(c) + (1 - own) * center0, np.linalg.inv(mixed.reshape(p, p)).ravel()))
        return pd.DataFrame(rows, columns=["center", "inverse"])

    return estimates.select("group", blend("total", "center", "scatter").alias("b")).select("group", "b.*")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics of each row with ``base_failed``, ``distance`` and ``kept``.

    Texts of fewer than MIN_WORDS words, NULL among them, and texts that mostly
    repeat themselves fail the base rules and take no part in the estimates.  NULL languages and
    sources form groups of their own.  Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    group = F.to_json(F.struct("lang", "source"))
    judged = stored(text_statistics(docs).withColumns({"base_failed": failed, "group": group}).withColumns(_features()))
    estimates = _blended(bulk_estimates(judged.where(~F.col("base_failed")).select("doc_id", "group", *FEATURES)))
    measured = look_up(judged, estimates, ["group"], F.col("doc_id")).withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return measured.withColumn("kept", F.coalesce(kept, F.lit(False))).select(
        "doc_id", "lang", "source", "row", *COUNTS, "base_failed", "distance", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the quality rules reject."""
    good = judge_quality(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("row").alias("__row_")).distinct()
    rows = docs.withColumn("__row", F.xxhash64("text"))
    return join_rows(rows, good, {"doc_id": "__id", "__row": "__row_"}, "left_semi").drop("__row")


def document_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    return judge_quality(read_table(spark, folder)).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
