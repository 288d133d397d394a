"""Mixing sources to target weights by repeating and leaving out documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.llm.frames import lookup_side

#: The count from which the distribution below begins: all lower ones are as good as impossible.
POISSON_LEAST = "cast(greatest(0, floor(rate - 12 * sqrt(rate) - 24)) as int)"

#: P(X <= i) for i = least, least + 1, ... of a Poisson variable with mean `rate`, far into its tail.
POISSON_STEPS = """
    aggregate(
        sequence(least + 1, cast(ceil(rate + 12 * sqrt(rate) + 24) as int)),
        named_struct('log_p', log_least, 'below', array(exp(log_least))),
        (a, i) -> named_struct(
            'log_p', a.log_p + ln(rate) - ln(i),
            'below', concat(a.below, array(element_at(a.below, -1) + exp(a.log_p + ln(rate) - ln(i))))),
        a -> a.below)
"""
LOG_LEAST = "if(least = 0, -rate, aggregate(sequence(1, greatest(least, 1)), -rate, (a, i) -> a + ln(rate) - ln(i)))"


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """(source, rate): how often a source's documents appear on average in a mix of unchanged size.

    `weights` are the sources' target shares, scaled to sum to one; sources
    that it leaves out get none.  Without it, shares follow each source's
    document count to the power of `smoothing`, which lifts small sources.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    weighted = sizes.select("source", "n", weight.alias("weight"))
    total = weighted.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") * F.col("all_n") / F.col("all_weight") / F.col("n"))
    return weighted.crossJoin(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 17
) -> DataFrame:
    """Repeat each document a Poisson number of times so that sources reach their target shares.

    The number is the inverse Poisson distribution, with the source's
    repetition rate as its mean, at a uniform value hashed from the seed, id and
    text.  So a rerun gives the same mix, and each document's number does not
    depend on the others.  The copies are then shuffled: they are dealt out and
    sorted by a second hash.

    Returns the columns of `docs` and `copy` (1, 2, ...), which replaces a
    column of that name.  A NULL source is a source of its own.  Rows that are
    equal in id and text share their number.  An empty table gives no rows.
    """
    rates = lookup_side(
        repetition_rates(docs, weights, smoothing)
        .filter("rate > 0")
        .withColumn("least", F.expr(POISSON_LEAST))
        .withColumn("log_least", F.expr(LOG_LEAST))
        .select(F.struct(F.col("source").alias("name"), "least", F.expr(POISSON_STEPS).alias("below")).alias("rate"))
    )
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    uniform = F.shiftrightunsigned(drawn, 11) * F.lit(2.0**-53)
    mixed = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("rate.name"))).select(
        "doc", (F.col("rate.least") + F.size(F.filter("rate.below", lambda p: p <= uniform))).alias("copies")
    )
    copies = mixed.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc.doc_id"), F.col("doc.text"), F.col("copy"))
    dealt = copies.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"]
    return dealt.select(*kept, "copy")
