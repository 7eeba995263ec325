"""Reporting-line walks and duplicate clusters against brute-force Python versions."""

from __future__ import annotations

import os

import pytest

from scrubline.operators.clusters import duplicate_clusters
from scrubline.operators.hierarchy import manager_cycles, org_chain_depth, org_subtree_headcount


def parents_of(rows):
    """Python: id -> manager as the operators define it."""
    ids = {}
    for emp, mgr in rows:
        if emp is None:
            continue
        ids.setdefault(emp, None)
        if mgr is not None and (ids[emp] is None or mgr < ids[emp]):
            ids[emp] = mgr
    return {e: (m if m in ids else None) for e, m in ids.items()}


def brute_chains(parent):
    out = {}
    for e in parent:
        seen, cur, steps = {e}, e, 0
        while parent[cur] is not None:
            cur = parent[cur]
            steps += 1
            if cur in seen:
                out[e] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[e] = (steps, cur, False)
    return out


def brute_cycles(parent):
    out = {}
    for e in parent:
        cur, path = parent[e], []
        for _ in range(len(parent) + 1):
            if cur is None:
                break
            path.append(cur)
            if cur == e:
                out[e] = (min(path), len(set(path)))
                break
            cur = parent[cur]
    return out


def brute_below(parent):
    below = {e: 0 for e in parent}
    for u in parent:
        seen, cur = set(), parent[u]
        while cur is not None and cur not in seen:
            seen.add(cur)
            if cur != u:
                below[cur] += 1
            cur = parent[cur]
    return below


def staff(spark, pairs):
    return spark.createDataFrame(pairs, "employee_id int, manager_id int")


# made-up reporting lines: a tree, a self-manager, a 3-cycle with a tail, a missing manager
SMALL = [
    (1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9),
    (20, 20), (21, 20), (30, 31), (31, 32), (32, 30), (33, 30), (34, 33),
    (40, 999), (41, 40), (41, 3), (None, 1), (2, 1),
]


@pytest.fixture(scope="module")
def staff_pairs(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_table.parquet"))
    return [(r.employee_id, r.manager_id) for r in rows.select("employee_id", "manager_id").collect()]


@pytest.mark.parametrize("which", ["small", "table"])
def test_chain_depth(spark, staff_pairs, which):
    pairs = SMALL if which == "small" else staff_pairs
    want = brute_chains(parents_of(pairs))
    got = {r.employee_id: (r.depth, r.top_id, r.endless) for r in org_chain_depth(staff(spark, pairs)).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "table"])
def test_cycles(spark, staff_pairs, which):
    pairs = SMALL if which == "small" else staff_pairs
    want = brute_cycles(parents_of(pairs))
    got = {r.member_id: (r.cycle_id, r.cycle_length) for r in manager_cycles(staff(spark, pairs)).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "table"])
def test_subtree_headcount(spark, staff_pairs, which):
    pairs = SMALL if which == "small" else staff_pairs
    want = brute_below(parents_of(pairs))
    got = {r.employee_id: r.below for r in org_subtree_headcount(staff(spark, pairs)).collect()}
    assert got == want


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for rec, emp, email in rows:
        find(("r", rec))
        keys = []
        if emp is not None and emp.strip(" ") != "":
            keys.append(("i", emp))
        if email is not None and email.strip(" ").lower() != "":
            keys.append(("e", email.strip(" ").lower()))
        for k in keys:
            if k in first:
                union(("r", rec), ("r", first[k]))
            else:
                first[k] = rec
    groups = {}
    for rec, _, _ in rows:
        groups.setdefault(find(("r", rec)), []).append(rec)
    return {rec: min(members) for members in groups.values() for rec in members}


def test_duplicate_clusters_small(spark):
    # made-up rows: a chain linked by ids and emails, a blank id, and a loner
    rows = [(1, "a", "x@e.com"), (2, "b", "X@E.COM "), (3, "b", "y@e.com"), (4, "c", "y@e.com"),
            (5, "  ", "z@e.com"), (6, None, None), (7, "d", ""), (8, "d", None), (9, "a ", None)]
    df = spark.createDataFrame(rows, "rec_id long, employee_id string, email string")
    got = {r.rec_id: r.cluster_id for r in duplicate_clusters(df).collect()}
    assert got == brute_clusters(rows)


def test_duplicate_clusters_table(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_raw.parquet"))
    rows = [(r.rec_id, r.employee_id, r.email) for r in raw.select("rec_id", "employee_id", "email").collect()]
    got = {r.rec_id: r.cluster_id for r in duplicate_clusters(raw).collect()}
    assert got == brute_clusters(rows)
