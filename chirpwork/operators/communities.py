"""Communities of the reply graph: groups that reply to each other far more than to others.

Modularity is raised as in the Louvain method (Blondel et al., 2008), with all
nodes deciding at once: a node moves to the neighbouring community where it
gains most, and once that stops to pay, each community becomes a single node
of a smaller graph.  In each step only a random half of the willing nodes move,
or neighbours would swap places for ever.  Several tries with different halves
run side by side in the same jobs, and the best one counts.

Nodes are numbers, since each step shuffles every link.  Each try works on its
own copy of the graph, whose numbers are 2, 4, ... higher.  Odd numbers are
left for the communities that nodes found when they leave for themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.sources.sinks import stored

#: Gains of modularity weight below this are rounding.
EPSILON = 1e-9

#: Moves end when this share of the nodes is willing at most, and levels when modularity grows by no larger share.
LEAST_GAIN = 0.005


def _moved(links: DataFrame, nodes: DataFrame, total: float, step: int) -> DataFrame:
    """`nodes` after a step: `next` is each node's new community, `size` and `own` the old one's degrees and its links there.

    A node leaves for a community of its own if it would gain by being alone.
    """
    # As text, since Spark writes numbers into the code it compiles, and would compile every step anew.
    seed = F.lit(str(step))
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    placed = nodes.join(sizes.hint("shuffle_hash"), "community").withColumnRenamed("community", "near")
    # Nodes are far fewer than links, so theirs is the side to look up.  Without the hint Spark would
    # sort the links, or broadcast them where their files are small.
    there = placed.select(F.col("node").alias("other"), "near", "size").hint("shuffle_hash")
    near = links.join(there, "other").select("node", "degree", "near", "size", "weight", F.lit(False).alias("here"))
    stay = placed.select("node", "degree", "near", "size", F.lit(0.0).alias("weight"), F.lit(True).alias("here"))
    # Dealt by node, the rows serve both sums below without another shuffle.
    ties = near.unionByName(stay).repartition("node").groupBy("node", "near").agg(
        F.max("degree").alias("degree"), F.max("size").alias("size"), F.sum("weight").alias("weight"), F.max("here").alias("here")
    )
    others = F.col("size") - F.when(F.col("here"), F.col("degree")).otherwise(0.0)
    scored = ties.withColumn("score", F.col("weight") - F.col("degree") * others / (2.0 * total))
    # Among equal scores chance decides, by less than what counts as a gain.
    chance = F.xxhash64("near", seed) * (EPSILON / 2.0**64)
    choice = scored.groupBy("node").agg(
        F.max("degree").alias("degree"),
        *[F.max(F.when(F.col("here"), F.col(c))).alias(name) for c, name in (("near", "community"), ("size", "size"), ("weight", "own"), ("score", "now"))],
        F.max("score").alias("best"),
        F.max_by("near", F.col("score") + chance).alias("target"),
    )
    target = F.when(F.col("best") < 0, F.col("node") + 1).otherwise(F.col("target"))
    willing = F.greatest("best", F.lit(0.0)) > F.col("now") + EPSILON
    chosen = F.xxhash64("node", seed) % 2 == 0
    after = F.when(willing & chosen, target).otherwise(F.col("community"))
    return choice.select("node", "degree", "community", "size", "own", willing.alias("willing"), after.alias("next"))


def _quality(moved: DataFrame, run: Column, inside: dict[int, float], total: float) -> dict[int, tuple[float, float, float]]:
    """Per try, before the step: modularity, the share of nodes that want to move, and the weight inside communities."""
    squares = F.sum(F.col("degree") * F.col("size"))
    rows = moved.groupBy(run.alias("run")).agg(squares, F.sum("own"), F.count_if("willing") / F.count(F.lit(1))).collect()
    held = {run: inside[run] + own / 2 for run, _, own, _ in rows}
    return {run: (held[run] / total - squares / (4 * total * total), willing, held[run]) for run, squares, _, willing in rows}


def _merged(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The graph whose nodes are the communities of `nodes`: its links, its nodes, and the new node `into` of each old one."""
    groups = nodes.groupBy("community").agg(F.min("node").alias("into"), F.sum("degree").alias("degree"))
    of = stored(nodes.select("node", "community").join(groups, "community").select("node", "into", "degree"))
    into = of.select("node", "into").hint("shuffle_hash")
    ends = links.select("node", "other", "weight").join(of.hint("shuffle_hash"), "node").select(F.col("into").alias("from"), "degree", F.col("other").alias("node"), "weight")
    pairs = ends.join(into, "node").filter(F.col("from") != F.col("into"))
    merged = pairs.groupBy(F.col("from").alias("node"), F.col("into").alias("other")).agg(F.sum("weight").alias("weight"), F.max("degree").alias("degree"))
    return stored(merged), of.select(F.col("into").alias("node"), "degree").distinct(), of.select("node", "into")


def _with_leaves_placed(links: DataFrame) -> DataFrame:
    """(node, degree, community) with each node that has a single neighbour in the neighbour's community.

    No division is better with such a node elsewhere.
    """
    single = F.count(F.lit(1)) == 1
    ends = stored(
        links.groupBy("node").agg(F.sum("weight").alias("degree"), single.alias("leaf"), F.when(single, F.max("other")).otherwise(F.col("node")).alias("to"))
    )
    # Two nodes that only have each other go to the first of them.
    leaves = ends.filter("leaf").select(F.col("node").alias("to"), F.lit(True).alias("mutual"))
    community = F.when(F.col("mutual"), F.least("node", "to")).otherwise(F.col("to"))
    return stored(ends.join(leaves, "to", "left").select("node", "degree", community.alias("community")))


def communities(edges: DataFrame, runs: int = 4, moves: int = 8, max_levels: int = 30) -> DataFrame:
    """(name, community) for each node of weighted undirected edges (a, b, weight), a different from b.

    Returns the division with the highest modularity that any of `runs` tries
    reached; communities are numbers.  Members of a community are always
    connected with each other.
    """
    ends = edges.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    names = stored(ends.select("name", (F.monotonically_increasing_id() * (2 * runs)).alias("node")))
    first, second = (names.select(F.col("name").alias(x), F.col("node").alias(f"node_{x}")) for x in "ab")
    numbered = edges.join(first, "a").join(second, "b")
    ways = [F.struct(F.col(f"node_{x}").alias("node"), F.col(f"node_{y}").alias("other")) for x, y in ("ab", "ba")]
    both = numbered.select(F.explode(F.array(*ways)).alias("e"), F.col("weight").cast("double").alias("weight"))
    links = stored(both.groupBy("e.node", "e.other").agg(F.sum("weight").alias("weight")))
    placed = _with_leaves_placed(links)
    total = (placed.agg(F.sum("degree")).first()[0] or 0.0) / 2
    links, nodes, of = _merged(links, placed)
    members = names.join(of, "node").select("name", F.col("into").alias("node"))
    outside = (links.agg(F.sum("weight")).first()[0] or 0.0) / 2

    copies = F.explode(F.array(*[F.lit(2 * k) for k in range(runs)])).alias("copy")
    links = links.select("*", copies).withColumns({x: F.col(x) + F.col("copy") for x in ("node", "other")}).drop("copy")
    nodes = nodes.select("*", copies).withColumn("node", F.col("node") + F.col("copy")).drop("copy")
    run = F.shiftright("node", 1) % runs
    inside, reached = dict.fromkeys(range(runs), total - outside), dict.fromkeys(range(runs), -1.0)
    levels = []
    step = 0
    for _ in range(max_levels if total else 0):
        nodes = nodes.withColumn("community", F.col("node"))
        # By try: modularity, the state that has it, and the weight inside its communities.
        best = {}
        for _ in range(moves):
            step += 1
            moved = stored(_moved(links, nodes, total, step))
            found = _quality(moved, run, inside, total)
            for k, (q, _, held) in found.items():
                if k not in best or q > best[k][0]:
                    best[k] = (q, moved, held)
            nodes = moved.select("node", "degree", F.col("next").alias("community"))
            if all(willing <= LEAST_GAIN for _, willing, _ in found.values()):
                break
        joined = reduce(DataFrame.unionByName, [m.filter(run == k).select("node", "degree", "community") for k, (_, m, _) in best.items()])
        ended = all(q <= reached[k] + LEAST_GAIN * abs(q) for k, (q, _, _) in best.items())
        reached = {k: q for k, (q, _, _) in best.items()}
        if ended:
            levels.append(joined.select("node", F.col("community").alias("into")))
            break
        inside = {k: held for k, (_, _, held) in best.items()}
        links, nodes, of = _merged(links, joined)
        levels.append(of)
    winner = max(reached, key=reached.get)
    members = members.select("name", (F.col("node") + 2 * winner).alias("node"))
    for of in levels:
        members = members.join(of.filter(run == winner), "node").select("name", F.col("into").alias("node"))
    return members.withColumnRenamed("node", "community")


def reply_communities(edges: DataFrame, runs: int = 4) -> DataFrame:
    """(name, community, size) for each name of the reply graph; a community has the smallest of its names.

    Replies count in both directions alike, and self-replies don't count.
    """
    pair = [F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")]
    pairs = stored(edges.groupBy(*pair).agg(F.sum("replies").alias("weight")))
    linked = communities(pairs.filter(F.col("a") != F.col("b")), runs)
    # Names that only reply to themselves are alone.
    alone = pairs.filter(F.col("a") == F.col("b")).select(F.col("a").alias("name")).join(linked, "name", "left_anti")
    found = linked.select("name", F.col("community").cast("string").alias("key")).union(alone.select("name", F.concat(F.lit("\n"), "name")))
    labelled = stored(found)
    groups = labelled.groupBy("key").agg(F.min("name").alias("community"), F.count(F.lit(1)).alias("size"))
    return labelled.join(groups, "key").select("name", "community", "size")
