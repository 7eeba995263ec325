"""Packing, mixing, sharding and token counts against brute-force versions."""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import documents, empty, texts
from pyspark.sql import functions as F

from scrubline.llm import packing, sharding
from scrubline.llm.mixing import mix_sources, sample_copies, taken_words
from scrubline.llm.token_counts import cached_token_counts, read_cache
from scrubline.llm.tokens import tokenizer_file


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packed_tokens_are_the_documents_tokens(spark, capacity):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer, docs = Tokenizer.from_str(vocabulary), documents(spark)
    want = []
    for i, text, *_ in texts(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at : at + capacity], "<u4")
            want.append((i, k, at, len(part), zlib.crc32(part.tobytes())))
    got = packing.packed_documents(docs, vocabulary, capacity).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.02 * sum(w[3] for w in want) / capacity + 1
    assert packing.packed_documents(empty(spark), vocabulary, capacity).isEmpty()


def test_plan_for_many_pieces_wastes_next_to_nothing():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 4096), return_counts=True)
    plan = packing.plan_sequences(lengths, counts, 4096)
    assert plan["sequence"].max() + 1 <= 1.001 * (lengths * counts).sum() / 4096 + 50


def test_mix_comes_near_the_targets(spark):
    docs = documents(spark, 400)
    rows = {r for r in sample_copies(docs).collect()}
    sizes = defaultdict(int)
    for _, text, _, source in texts(docs):
        sizes[source] += words(text)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, capped = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = rest / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    target = {s: 3 * sizes[s] if s in capped else level * weight[s] for s in names}
    taken, longest = Counter(), Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        longest[r.source] = max(longest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in names)
    assert rows == set(sample_copies(docs.repartition(5)).collect())
    mixed = mix_sources(docs)
    copies = {(r.doc_id, r.source, r.size): r.copies for r in rows}
    want = Counter()
    for i, text, _, source in texts(docs):
        want[(i, text, source)] += copies[(i, source, words(text))]
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.source) for r in mixed.collect()) == +want
    assert mix_sources(empty(spark)).isEmpty()


def test_taken_words_count_repeated_rows(spark):
    docs = documents(spark)
    copies = {(r.doc_id, r.source, r.size): r.copies for r in sample_copies(docs).collect()}
    want = Counter((i, words(t), words(t) * copies[(i, s, words(t))]) for i, t, _, s in texts(docs))
    assert max(want.values()) > 1
    assert Counter((r.doc_id, r.size, r.taken) for r in taken_words(docs).collect()) == want


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (3, 4)):
        grid = np.array(list(itertools.product(range(1 << bits), repeat=dims))).T
        path = grid[:, np.argsort(sharding.hilbert_index(grid, bits))]
        assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_shards_are_even_and_gapless(spark, scratch):
    docs = documents(spark)
    got = sharding.assign_shards(docs).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in texts(docs))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} <= {len(got) // 16, len(got) // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(docs.withColumn("shard", F.lit("own")), f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert Counter(texts(written)) == Counter(texts(docs)) and written.select("shard").distinct().collect() == [("own",)]
    assert Counter(r.shard_ for r in written.collect()) == {s: len(rows) for s, rows in slots.items()}
    assert sharding.assign_shards(empty(spark)).isEmpty()


def test_shards_let_readers_skip_sources_that_differ_late(spark):
    """No source is spread over all 16 shards, though all begin with the same long text."""
    rows = [(i, "x" * (i % 7), "en", f"https://example.org/{'a' * (i % 4 * 8)}/{i % 4}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r[0]: r.source for r in docs.select("doc_id", "source").collect()}
    shards = defaultdict(set)
    for r in sharding.assign_shards(docs).collect():
        shards[found[r.doc_id]].add(r.shard)
    assert max(len(s) for s in shards.values()) <= 10


def test_token_counts_use_and_fill_the_cache(spark, scratch):
    from tokenizers import Tokenizer

    vocabulary, docs = tokenizer_file("byte_bpe_50k.json"), documents(spark)
    tokenizer, cache = Tokenizer.from_str(vocabulary), f"{scratch}/cache"
    more = docs.unionByName(spark.createDataFrame([(200, "a  b <|endoftext|>.\n\n c"), (201, "new")], "doc_id long, text string"),
                            allowMissingColumns=True)
    for table in (docs, more, more):
        want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                       for i, t, *_ in texts(table))
        assert Counter(map(tuple, cached_token_counts(table, vocabulary, cache).collect())) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == more.fillna({"text": ""}).select("text").distinct().count()
    assert cached_token_counts(empty(spark), vocabulary, cache).isEmpty()
    with pytest.raises(Exception):
        read_cache(spark, __file__).collect()
