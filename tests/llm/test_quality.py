"""Quality statistics against a brute-force version, and the outliers they lead to."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from odd_rows import SCHEMA, documents, empty, texts

from scrubline.llm.quality import judge_quality, keep_good_documents


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def prose(rng, mark=""):
    words = ["river", "stone", "house", "and", "the", "of", "light", "walked", "evening", "quiet", "over", "garden"]
    return ". ".join(" ".join(rng.choice(words) + mark for _ in range(9)).capitalize() for _ in range(rng.randrange(4, 30)))


@pytest.fixture()
def judged(spark):
    rng = random.Random(2)
    rows = [(1000 + i, prose(rng), "en", "ab"[i % 2], 1, 1, "x", 1) for i in range(400)]
    # made up: junk with symbols after each word, a tenth of the documents
    rows += [(2000 + i, prose(rng, "$$$"), "en", "ab"[i % 2], 1, 1, "x", 1) for i in range(40)]
    repeated = "one two three four five six seven eight nine " * 5 + "\nsame line\nsame line\n \n \n"
    rows += [(3000, repeated, "en", "a", 1, 1, "x", 1)]
    return documents(spark).union(spark.createDataFrame(rows, SCHEMA))


def test_statistics_and_outliers(spark, judged):
    got = judge_quality(judged).collect()
    want = Counter()
    for i, text, *_ in texts(judged):
        counts = brute(text)
        want[(i, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got) == want
    assert all(r.kept for r in got if r.doc_id in range(1000, 1400))
    assert not any(r.kept for r in got if r.doc_id in range(2000, 2040) or r.base_failed)
    left = keep_good_documents(judged)
    assert left.columns == judged.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in got if r.kept)


def test_a_third_of_a_source_is_junk(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng), "en", "abc"[i % 3], 1, 1, "x", 1) for i in range(600)]
    # made up: equal junk texts in one source, different ones in another
    copy = prose(rng, "$$$")
    rows += [(1000 + i, copy, "en", "a", 1, 1, "x", 1) for i in range(100)]
    rows += [(2000 + i, prose(rng, rng.choice(["$$$", "#", " |"])), "en", "b", 1, 1, "x", 1) for i in range(100)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).where("NOT base_failed").collect()
    assert sum(r.doc_id >= 1000 for r in got) > 150
    assert all(r.kept == (r.doc_id < 1000) for r in got)


def test_empty_and_tiny_tables(spark):
    assert judge_quality(empty(spark)).isEmpty()
    assert judge_quality(documents(spark).where("doc_id = 103")).count() == 1
