"""Author-level analyses: activity summary, renamed accounts, a user's posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import engagement_count, post_time, present
from chirpwork.operators.filters import posts_by_user, valid_engagement
from chirpwork.operators.ranking import paginate, top_k

USER_ACTIVITY_COLUMNS = [
    "user_id_str",
    "tweet_count",
    "max_retweet_count",
    "max_favorite_count",
    "first_tweet_text",
]


def first_post_key() -> F.Column:
    """Order of "first post": earliest usable post time, then smallest id, then text; NULLs last."""
    t = post_time("created_at")
    return F.struct(
        t.isNull().alias("t_null"),
        t.alias("t"),
        F.col("tweet_id").isNull().alias("id_null"),
        F.col("tweet_id").alias("id"),
        F.col("text").isNull().alias("text_null"),
        F.col("text").alias("text"),
    )


def user_activity_summary(posts: DataFrame) -> DataFrame:
    """Per author, over rows with two valid counts: posts, numeric maxima, first text.

    NULL authors form one group.  The aggregate is partial per map task, so a
    hot account is reduced before the shuffle.
    """
    kept = valid_engagement(posts)
    return kept.groupBy("user_id_str").agg(
        F.count("tweet_id").alias("tweet_count"),
        F.max(engagement_count("retweet_count")).alias("max_retweet_count"),
        F.max(engagement_count("favorite_count")).alias("max_favorite_count"),
        F.min_by("text", first_post_key()).alias("first_tweet_text"),
    )


def user_activity_page(summary: DataFrame, page: int = 1, size: int = 15) -> DataFrame:
    """One page of the activity summary in order of author id, NULL last, with the number of all rows."""
    total = summary.agg(F.count(F.lit(1))).scalar()
    rows = paginate(summary, [F.col("user_id_str").asc_nulls_last()], page, size)
    return rows.select("position", *summary.columns, total.alias("total"))


def user_activity_preview(summary: DataFrame, n: int = 15) -> DataFrame:
    """The n summary rows with the smallest author id, the NULL group last."""
    return summary.orderBy(F.col("user_id_str").asc_nulls_last()).limit(n)


def renamed_accounts(posts: DataFrame) -> DataFrame:
    """Author ids seen with two or more distinct real screen names."""
    kept = posts.filter(F.col("user_id_str").isNotNull() & present("screen_name"))
    per_user = kept.groupBy("user_id_str").agg(
        F.array_sort(F.collect_set("screen_name")).alias("names"),
        F.count(F.lit(1)).alias("posts"),
    )
    return per_user.select(
        "user_id_str",
        F.size("names").cast("int").alias("name_count"),
        "names",
        "posts",
    ).filter(F.col("name_count") >= 2)


def post_order() -> list[F.Column]:
    """Oldest first by usable post time, then id with NULL last, then fetch time."""
    return [
        post_time("created_at").asc_nulls_last(),
        F.col("tweet_id").asc_nulls_last(),
        F.col("collected_at").asc_nulls_last(),
    ]


def user_posts_head(posts: DataFrame, name: str, n: int = 100) -> DataFrame:
    """The first n posts, oldest first, of authors whose name contains `name`."""
    if n < 1:
        raise ValueError("n must be positive")
    matched = posts_by_user(posts, name)
    head = top_k(matched, post_order(), n, rank_col="position")
    cols = [c for c in matched.columns]
    return head.select(F.col("position").cast("bigint").alias("position"), *cols)
