"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work, when the input is too coarse.

    A small table stored as one Parquet row group is a single scan task, so
    a costly projection would run on one core.  When the input has fewer
    partitions than the session's default parallelism, rows are dealt out
    round-robin first.  Filters and column pruning still reach the scan below
    the repartition.  A large input already has enough splits and is left as
    it is, with no shuffle, and so is a plan that shuffles by itself.  Listing a
    scan's splits starts no job.
    """
    if df.isStreaming or not hasattr(df, "_jdf"):
        # Streams keep their own layout; a Spark Connect client cannot see
        # the physical plan, so it leaves the input as it is.
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().executedPlan()
    if "Exchange" in plan.toString() or plan.execute().getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
