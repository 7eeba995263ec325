"""Vector codes against plain rounds of assigning and averaging."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from scrubline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def near(part, book):
    """The nearest entry and its squared distance, the first of equals."""
    apart = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return apart.index(min(apart)), min(apart)


def brute_force(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = [[v[len(v) // parts * p : len(v) // parts * (p + 1)] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in cut:
                groups[near(v[p], book)[0]].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, book)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(e for _, e in f) for f in found]
    labels = Counter()
    for (*_, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c, _ in f), e, labels[label], digest) for (i, _, label), f, e in zip(kept, found, errors)]


def odd_vectors(n, width=16, seed=2):
    rng = random.Random(seed)
    value = lambda: float(np.float32(rng.choice([rng.gauss(0, 1), rng.gauss(3, 0.1), 0.25])))
    rows = [(i, [value() for _ in range(width)], rng.choice([0, 1, None]), 5) for i in range(n)]
    good = [value() for _ in range(width)]
    return rows + rows[:3] + [(0, None, 1, 5), (-1, [math.nan] + good[1:], 1, 5), (-2, good[1:] + [None], 1, 5),
                              (-3, [math.inf] + good[1:], 1, 5), (900, [-70_000 / 4096] * width, None, 5)]


@pytest.mark.parametrize("count", [300, 5])
def test_codes_match_plain_rounds(spark, monkeypatch, count):
    rows = odd_vectors(count)
    monkeypatch.setattr(vector_codes, "read_table", lambda spark, folder, name: spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = [tuple(r) for r in vector_codes.vector_codes_query(spark, "").collect()]
    assert Counter(got) == Counter(brute_force(rows))


def test_bounds_spare_most_comparisons_and_stay_exact():
    """Entries that wander: parts keep their bounds over several rounds, and every assignment is the nearest."""
    rng = np.random.default_rng(1)
    whole = np.concatenate([rng.normal(c, 40, (500, 8)) for c in (-4000, 0, 4000)]).astype(np.int32)
    code, stamp, bound = np.zeros((1500, 2), np.int32), np.zeros((1500, 2), np.int32), np.full((1500, 2), -1, np.float32)
    book = np.array([[[c] * 4 for c in (-3900, 10, 4100)]] * 2)
    history = []
    for shift in (0, 60, -60, 30, 0):
        history.append(book + shift)
        errors = vector_codes.assign(whole, code, bound, stamp, history)
        apart = ((whole.reshape(-1, 2, 1, 4) - history[-1][None]) ** 2).sum(axis=3)
        assert (errors == apart.min(axis=2)).all() and (code == apart.argmin(axis=2)).all()
    assert (stamp == 0).all()


def test_restored_vectors_lie_as_near_as_the_error_says(spark):
    rows = [r for r in odd_vectors(200)[:200]]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    given = {r[0]: r[1] for r in rows}
    for r in vector_codes.restore(codes, books).collect():
        apart = sum((a - b) ** 2 for a, b in zip(given[r.vec_id], r.embedding)) ** 0.5
        assert abs(apart - r.error**0.5 / 4096) < 0.002


def test_no_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "read_table", lambda spark, folder, name: spark.createDataFrame([(1, None, 2, 3)], SCHEMA))
    assert vector_codes.vector_codes_query(spark, "").isEmpty()


def test_vectors_of_different_length_are_an_error(spark):
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.compress(spark.createDataFrame([(i, [1.0] * (8 if i < 20 else 16), 1, 1) for i in range(30)], SCHEMA))
