"""Communities of small reply graphs against the best of all divisions."""

from __future__ import annotations

import random

from chirpwork.operators.communities import _moved, communities, reply_communities
from chirpwork.operators.graph import connected_components


def modularity(edges, group):
    total = sum(w for _, _, w in edges)
    ends = {}
    for a, b, w in edges:
        for name in (a, b):
            ends[group[name]] = ends.get(group[name], 0) + w
    return sum(w for a, b, w in edges if group[a] == group[b]) / total - sum((d / (2 * total)) ** 2 for d in ends.values())


def divisions(names, groups=()):
    """All divisions of the names, each as a dict from name to group."""
    if not names:
        yield {n: min(g) for g in groups for n in g}
        return
    for i in range(len(groups)):
        yield from divisions(names[1:], (*groups[:i], (*groups[i], names[0]), *groups[i + 1 :]))
    yield from divisions(names[1:], (*groups, (names[0],)))


def found_groups(spark, edges):
    # Each edge is told as replies in both directions, where it has more than one.
    rows = [(a, b, w - w // 2) for a, b, w in edges] + [(b, a, w // 2) for a, b, w in edges if w > 1]
    df = spark.createDataFrame([*rows, ("alone", "alone", 9)], "source string, target string, replies long")
    result = reply_communities(df).collect()
    group = {r.name: r.community for r in result}
    assert group.pop("alone") == "alone" and len(result) == len(group) + 1
    for r in result:
        members = [n for n, g in group.items() if g == r.community] or ["alone"]
        assert r.community == min(members) and r.size == len(members)
    return df, group


def test_modularity_is_close_to_the_best_division(spark):
    rng = random.Random(4)
    for _ in range(2):
        edges = [(f"n{a}", f"n{b}", rng.choice([1, 1, 2, 5])) for a in range(8) for b in range(a) if rng.random() < 0.4]
        best = max(modularity(edges, d) for d in divisions(sorted({n for a, b, _ in edges for n in (a, b)})))
        _, group = found_groups(spark, edges)
        assert modularity(edges, group) >= 0.7 * best


def test_camps_are_found_and_stay_within_components(spark):
    def ring(names):
        return [(a, b, 3) for i, a in enumerate(names) for b in names[:i]]

    camps = [[f"{c}{i}" for i in range(5)] for c in "abcd"]
    edges = [e for camp in camps for e in ring(camp)] + [("a0", "b0", 1), ("c0", "d0", 1)]
    df, group = found_groups(spark, edges)
    assert {tuple(sorted(n for n in group if group[n] == g)) for g in set(group.values())} == {tuple(c) for c in camps}
    parts = connected_components(df.selectExpr("source a", "target b"))
    component = {r.name: r.component for r in parts.collect()}
    assert all(component[n] == component[g] for n, g in group.items())


def test_no_replies_give_no_rows(spark):
    assert reply_communities(spark.createDataFrame([], "source string, target string, replies long")).count() == 0


def test_nodes_with_one_neighbour_are_with_it_from_the_start(spark):
    edges = [("hub", "a", 1), ("hub", "b", 5), ("hub", "far", 1), ("far", "c", 2), ("d", "e", 1)]
    found = communities(spark.createDataFrame(edges, "a string, b string, weight long"), runs=1, moves=1, max_levels=1)
    of = {r.name: r.community for r in found.collect()}
    assert of["a"] == of["b"] == of["hub"] and of["c"] == of["far"] and of["d"] == of["e"]
    assert len(of) == 7 and len(set(of.values())) == 3


def test_a_step_sorts_no_links(spark):
    nodes = spark.createDataFrame([(0, 3.0, 0), (2, 3.0, 2), (4, 2.0, 4)], "node long, degree double, community long")
    ends = [(0, 2, 2.0, 3.0), (2, 0, 2.0, 3.0), (0, 4, 1.0, 3.0), (4, 0, 1.0, 2.0), (2, 4, 1.0, 3.0), (4, 2, 1.0, 2.0)]
    moved = _moved(spark.createDataFrame(ends, "node long, other long, weight double, degree double"), nodes, 4.0, 1)
    assert "Sort" not in moved._jdf.queryExecution().executedPlan().toString()
    assert {(r.node, r.community, r.size, r.own) for r in moved.collect()} == {(0, 0, 3.0, 0.0), (2, 2, 3.0, 0.0), (4, 4, 2.0, 0.0)}
