"""Top-k reports with a total order, so ties never fall arbitrarily."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered from 1.

    Spark plans this as a per-partition top-k followed by a merge of at most
    k rows per partition, so nothing but k rows reaches a single task.
    """
    order = list(order)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of every group in `order`, numbered from 1.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def counted_top_k(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top k of a (key, count) table by count descending, then key, as (rank, key, count)."""
    ranked = top_k(df, [F.col("count").desc(), F.col(key).asc()], k)
    return ranked.select("rank", key, "count")


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int, position_col: str = "position") -> DataFrame:
    """Rows (page - 1) * size + 1 to page * size in `order`, with their 1-based position.

    Spark keeps the first page * size rows per partition and merges them, so
    the cost grows with the page number, not with the table.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    order = list(order)
    start = (page - 1) * size
    sliced = df.orderBy(*order).offset(start).limit(size)
    number = (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint")
    return sliced.withColumn(position_col, number)
