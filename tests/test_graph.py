"""Reply-graph algorithms against brute-force answers on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chirpwork.operators import graph
from tests.rows import tweets


def dense_pagerank(edges, d=0.85):
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    # Solve r = (1-d)/n + d M r exactly.
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(names, r / r.sum()))


def test_pagerank_matches_the_exact_solution(spark):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(30)]
    edges = {}
    for _ in range(80):
        a, b = rng.choice(names[:25]), rng.choice(names)
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 4)
    rows = [(a, b, w) for (a, b), w in edges.items()]
    df = spark.createDataFrame(rows, "source string, target string, replies bigint")
    got = {r.name: r.rank for r in graph.reply_pagerank(df).collect()}
    want = dense_pagerank(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    names = [f"u{i:03d}" for i in range(120)]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    pairs += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    pairs += [("self", "self")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.name: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == union_find_components(pairs)


def test_reply_edges_lower_case_and_drop_missing(spark):
    df = tweets(
        spark,
        [
            {"screen_name": "Ann", "in_reply_to_screen_name": "BOB"},
            {"screen_name": "ann", "in_reply_to_screen_name": "bob"},
            {"screen_name": "Ann", "in_reply_to_screen_name": "NA"},
            {"screen_name": None, "in_reply_to_screen_name": "bob"},
            {"screen_name": "Cy", "in_reply_to_screen_name": "cy"},
        ],
    )
    got = {(r.source, r.target): r.replies for r in graph.reply_edges(df).collect()}
    assert got == {("ann", "bob"): 2, ("cy", "cy"): 1}


def test_results_that_still_change_are_refused(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    with pytest.raises(RuntimeError):
        graph.connected_components(path, max_rounds=1)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2)], "source string, target string, replies long")
    with pytest.raises(RuntimeError):
        graph.reply_pagerank(edges, tolerance=0.0, max_iterations=2, block=2)


def test_pagerank_steps_follow_only_replies_between_nodes_that_pass_rank_on(spark, monkeypatch):
    followed = []
    step = graph._pagerank_step
    monkeypatch.setattr(graph, "_pagerank_step", lambda links, *rest: followed.append(links) or step(links, *rest))
    circle = [("a", "b", 1), ("b", "a", 2)]
    edges = spark.createDataFrame([*circle, *((f"fan{i}", "a", 1) for i in range(50))], "source string, target string, replies long")
    ranks = {r.name: r.rank for r in graph.reply_pagerank(edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1) and len(ranks) == 52
    assert followed[len(followed) // 2].count() == len(circle)
