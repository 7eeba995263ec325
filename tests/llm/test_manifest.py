"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

from odd_rows import documents, empty

from scrubline.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """The top of a tree and each leaf's neighbours on the way up, as (left, right)."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, at in enumerate(places):
            run = runs[at // 3]
            paths[leaf].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
            places[leaf] = at // 3
        nodes = [h(*run) for run in runs]
    return nodes[0], paths


def brute_force(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, digest(r)))
        trees[name] = ordered, *climb([digest(r) for r in ordered])
    root, above = climb([trees[name][1] for name in names])
    found = []
    for name, upper in zip(names, above):
        ordered, top, paths = trees[name]
        for row, path in zip(ordered, paths):
            doc_id, *middle, text = row
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text and text.replace("\n", "")
            node = digest((doc_id, *middle, text))
            for left, right in path + upper:
                node = h(left, node, right)
            beside = h(*(left + right for left, right in path + upper))
            found.append((doc_id, digest(row), top, root, beside, node, node == root))
    return found


def check(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "read_table", lambda spark, folder: docs)
    got = [tuple(r) for r in manifest.verified_documents_query(docs.sparkSession, str(tmp_path)).collect()]
    want = brute_force([tuple(r) for r in docs.select(manifest.FIELDS).collect()])
    assert Counter(got) == Counter(want)
    return got


def test_manifest_of_odd_documents(spark, tmp_path, monkeypatch):
    found = check(documents(spark), tmp_path, monkeypatch)
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_large_and_single_sources(spark, tmp_path, monkeypatch):
    """Sources of 1, 3, 81, 82 and 300 documents cross the borders of runs and blocks."""
    sizes = {"one": 1, "run": 3, "block": 81, "more": 82, "large": 300}
    rows = [(1000 * k + i, f"text\n{i}", "en", name, i) for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    check(docs, tmp_path, monkeypatch)


def test_single_document_is_its_own_root(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars int")
    root = manifest.write_manifest(manifest.document_leaves(docs), str(tmp_path / "m"))
    proof = manifest.read_proofs(spark, str(tmp_path / "m")).first()
    assert root == proof["leaf"] == proof["subroot"] == digest((1, "s", "en", 1, "a")) and proof["path"] == []


def test_manifest_of_nothing(spark, tmp_path):
    assert manifest.write_manifest(manifest.document_leaves(empty(spark)), str(tmp_path / "m")) is None
    assert manifest.read_proofs(spark, str(tmp_path / "m")).isEmpty()
