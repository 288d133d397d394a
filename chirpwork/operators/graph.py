"""The reply graph: weighted edges, PageRank and connected components.

Both iterative algorithms keep their state as DataFrames and cut the lineage
after every round with a reliable checkpoint in the cluster's checkpoint
folder, so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import present
from chirpwork.sources.sinks import reliable_checkpoint


def reply_edges(posts: DataFrame) -> DataFrame:
    """Replies per (author name, replied-to name), both lower-cased; self-replies kept."""
    kept = posts.filter(present("screen_name") & present("in_reply_to_screen_name"))
    pairs = kept.select(
        F.lower("screen_name").alias("source"),
        F.lower("in_reply_to_screen_name").alias("target"),
    )
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("replies"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every name that appears as a source or a target."""
    return edges.select(F.col("source").alias("name")).union(edges.select(F.col("target").alias("name"))).distinct()


_checkpointed = reliable_checkpoint


def _pagerank_step(links: DataFrame, base: DataFrame, x: DataFrame, damping: float) -> DataFrame:
    """One power step without the dangling term: x' = base + d * P^T x.

    `base` has a row for every node, so nodes without incoming links stay and
    one sum per name gives the new vector.
    """
    passed = links.join(x, "name").select(F.col("target").alias("name"), (F.lit(damping) * F.col("x") * F.col("p")).alias("x"))
    return base.union(passed).groupBy("name").agg(F.sum("x").alias("x"))


def reply_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
    block: int = 20,
) -> DataFrame:
    """Weighted PageRank of the reply graph, by power iteration.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + dangling/N),
    where dangling is the rank held by nodes without outgoing edges.  The
    iteration drops the dangling term, x = (1 - d)/N + d P^T x, whose fixed
    point is proportional to the ranks, and divides by its sum at the end.
    Steps follow only links between nodes that both get and give replies; one
    last step over all links ranks the others.
    Each step reads the previous vector once, so `block` steps chain in one
    job; the vector is then checkpointed and the largest relative change of
    one more step decides whether to stop.  With damping d the remaining
    error is at most d / (1 - d) times that change (about 5.7 times for
    0.85), so the default tolerance leaves every rank within about 6e-8 of
    the fixed point, relative to itself.  Raises RuntimeError if
    `max_iterations` steps do not reach the tolerance.
    """
    names = _checkpointed(graph_nodes(edges).select(F.xxhash64("name").alias("node"), F.col("name").alias("shown")))
    n = names.count()
    if n == 0:
        return names.select(F.col("shown").alias("name"), F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("source").agg(F.sum("replies").alias("_w"))
    weighted = edges.join(out_weight, "source")
    links = _checkpointed(
        weighted.select(F.xxhash64("source").alias("name"), F.xxhash64("target").alias("target"), (F.col("replies") / F.col("_w")).alias("p"))
    )
    start = F.lit((1.0 - damping) / n).alias("x")
    # Nodes that nobody replies to keep their start value, and those that reply to nobody
    # pass nothing on.  So the steps only need the nodes between, and the links among them.
    sources, targets = links.select("name").distinct(), links.select(F.col("target").alias("name")).distinct()
    settled = _checkpointed(sources.join(targets, "name", "left_anti").select("name", start))
    between = _checkpointed(sources.join(targets, "name", "left_semi"))
    passing = links.join(between.select(F.col("name").alias("target")), "target", "left_semi")
    # Links and base are stored hash-partitioned by name, and the checkpoint
    # keeps that partitioning, so each step's join on the name moves only the
    # small rank vector, not the links.
    inner = _checkpointed(passing.join(between, "name", "left_semi").select("name", "target", "p").repartition("name"))
    base = _checkpointed(_pagerank_step(passing, between.select("name", start), settled, damping).repartition("name"))
    x = base
    done = 0
    while done < max_iterations:
        for _ in range(block - 1):
            x = _pagerank_step(inner, base, x, damping)
        x = _checkpointed(x)
        nxt = _pagerank_step(inner, base, x, damping)
        compared = _checkpointed(
            nxt.join(x.select("name", F.col("x").alias("_old")), "name").select(
                "name", "x", (F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("_delta")
            )
        )
        done += block
        worst = compared.agg(F.max("_delta")).first()[0]
        x = compared.select("name", "x")
        if worst is None or worst <= tolerance:
            break
    else:
        raise RuntimeError(f"the ranks still changed by {worst} after {done} steps")
    every = _checkpointed(_pagerank_step(links, names.select(F.col("node").alias("name"), start), x.union(settled), damping))
    total = every.agg(F.sum("x")).scalar()
    ranked = names.join(every, F.col("node") == F.col("name"))
    return ranked.select(F.col("shown").alias("name"), (F.col("x") / total).alias("rank"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every (hi, lo) edge as (u, v)."""
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _stored_unkeyed(df: DataFrame) -> DataFrame:
    """Store `df` without a partitioning by key.

    A later join then shuffles both of its sides, and only such a join lets
    Spark split the partition of a node with very many neighbours.
    """
    return _checkpointed(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest name of its neighbourhood."""
    nbrs = _undirected(edges)
    low = _stored_unkeyed(nbrs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = nbrs.join(low, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = _undirected(edges).filter(F.col("v") < F.col("u"))
    low = _stored_unkeyed(smaller.groupBy("u").agg(F.min("v").alias("m")))
    leaves = smaller.join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    centres = low.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    out = leaves.union(centres)
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node of an undirected graph given as (a, b) pairs.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn each component into a star around its smallest name, in a number
    of rounds logarithmic in the graph size for typical graphs.  Returns
    (name, component, size) where `component` is the smallest name
    connected to `name`.  Raises RuntimeError if `max_rounds` do not suffice.
    """
    nodes = edges.select(F.col("a").alias("name")).union(edges.select(F.col("b").alias("name"))).distinct()
    current = _checkpointed(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    for _ in range(max_rounds):
        current = _checkpointed(_small_star(_checkpointed(_large_star(current))))
        # A star forest: no node is both a leaf and a centre, and every leaf
        # has a single centre.
        linked = current.select(F.col("hi").alias("lo")).join(current.select("lo").distinct(), "lo")
        forked = current.groupBy("hi").count().filter(F.col("count") > 1)
        if linked.isEmpty() and forked.isEmpty():
            break
    else:
        raise RuntimeError(f"the components still changed after {max_rounds} rounds")
    labels = nodes.join(current.select(F.col("hi").alias("name"), F.col("lo").alias("component")), "name", "left")
    labelled = labels.select("name", F.coalesce("component", "name").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("name", "component", "size")


def reply_components(edges: DataFrame) -> DataFrame:
    """Groups of names connected through replies in either direction."""
    return connected_components(edges.select(F.col("source").alias("a"), F.col("target").alias("b")))
