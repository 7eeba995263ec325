"""Exact, near and line deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash
from odd_rows import documents, empty, texts

from scrubline.llm import simhash
from scrubline.llm.exact import exact_duplicates
from scrubline.llm.lines import drop_shared_lines

BLANKS = " \t\n\x0b\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for i, text, *_ in texts(docs):
        groups[text or ""].append(i)
    for keep, choose in (("largest", max), ("smallest", min)):
        want = []
        for text, ids in groups.items():
            stays = choose((i for i in ids if i is not None), default=None)
            want += [(i, stays, len(ids), i == stays, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
        got = [tuple(r) for r in exact_duplicates(docs, keep).collect()]
        assert Counter(got) == Counter(want)
    assert exact_duplicates(empty(spark)).isEmpty()


def test_shared_lines(spark):
    docs = documents(spark)
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for i, text, *_ in texts(docs):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max((i for i in ids if i is not None), default=None)
            for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    assert len(gone) == 1
    want = []
    for i, text, *_ in texts(docs):
        lines = (text or "").split("\n")
        stay = [x for x in lines if key(x) not in gone or gone[key(x)] == i]
        want.append((i, text if len(stay) == len(lines) else "\n".join(stay), len(lines), len(lines) - len(stay)))
    left = drop_shared_lines(docs)
    assert Counter((r.doc_id, r.text, r["__n_lines"], r["__n_dropped"]) for r in left.collect()) == Counter(want)
    assert left.columns == [*docs.columns, "__n_lines", "__n_dropped"]
    assert drop_shared_lines(empty(spark)).isEmpty()


def brute_print(text, width=3):
    words = [w for w in re.split(f"[{BLANKS}]+", lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, bits=2):
    """Brute force: (print -> smallest print reachable through links)."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(spark):
    docs = documents(spark)
    rows = [(i, brute_print(t)) for i, t, *_ in texts(docs)]
    label = groups_of({p for _, p in rows})
    smallest = {}
    for i, p in rows:
        if i is not None:
            smallest[label[p]] = min(i, smallest.get(label[p], i))
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert Counter(got) == Counter((i, f"{p:016x}", smallest.get(label[p])) for i, p in rows)
    left = simhash.drop_near_duplicates(docs.withColumn("_id", docs["doc_id"])).drop("_id")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, *smallest.values()}
    assert simhash.near_duplicates(empty(spark)).isEmpty()


def test_crowded_buckets_find_the_same_links(spark, monkeypatch):
    import random

    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:6]:
        for _ in range(25):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(i, p) for p, i in signed.items()], "doc_id long, print long")
    for bits in (2, 3):
        label = groups_of(prints, bits)
        ids = {p: i for i, p in enumerate(sorted(prints))}
        want = {ids[p]: min(ids[q] for q in prints if label[q] == label[p]) for p in prints}
        for crowded in (64, 1):
            monkeypatch.setattr(simhash, "CROWDED", crowded)
            assert {r.doc_id: r.component_id for r in simhash.linked_groups(table, bits).collect()} == want
