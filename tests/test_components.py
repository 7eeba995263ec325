"""Connected components on chains, hubs and small random graphs."""

from __future__ import annotations

import random

from scrubline.operators.clusters import connected_components


def brute(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a)
        label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r.v for r in rows}) == len(rows)
    return {r.v: r.label for r in rows}


def test_long_chain_with_ids_rising_from_both_ends_is_one_cluster(spark):
    n = 1000
    order = [2 * i + 1 for i in range(n // 2)] + [2 * i for i in reversed(range(n // 2))]
    got = found(spark, list(zip(order[:-1], order[1:])))
    assert len(got) == n and set(got.values()) == {0}


def test_hub_random_graph_and_self_loops(spark):
    rng = random.Random(5)
    edges = [(7, i) for i in range(100, 300)] + [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(180)]
    want = brute([e for e in edges if e[0] != e[1]])
    assert found(spark, [*edges, (900, 900)]) == want
