"""Post-level cleanup: one row per post, most retweeted posts, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time, valid_count
from chirpwork.operators.filters import DEFAULT_END, DEFAULT_START, date_range_condition, posts_between
from chirpwork.operators.ranking import top_k_per_group


def latest_version_key(columns: list[str]) -> F.Column:
    """Order of versions of one post: fetch time, then retweet and favourite strings, then the rest.

    NULL sorts smallest, so the maximum prefers a value over NULL.
    """
    lead = ["collected_at", "retweet_count", "favorite_count"]
    rest = [c for c in columns if c not in lead and c != "tweet_id"]
    return F.struct(*[F.col(c).alias(c) for c in lead + rest])


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per non-NULL tweet id: the most recently fetched version, unchanged.

    The latest version is the maximum of a struct, a grouped aggregate that
    is partial per map task, so even a post fetched millions of times costs
    one row per task in the shuffle.  Running it on its output changes nothing.
    """
    cols = list(posts.columns)
    key = latest_version_key(cols)
    latest = posts.filter(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.max(key).alias("_v"))
    return latest.select(*[F.col("tweet_id") if c == "tweet_id" else F.col(f"_v.{c}").alias(c) for c in cols])


def most_retweeted_per_day(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 3) -> DataFrame:
    """The k most retweeted deduplicated posts of each day, ranked from 1."""
    deduped = dedupe_posts(posts)
    rt = valid_count("retweet_count")
    kept = deduped.filter(date_range_condition(start, end)).select(
        F.to_date(post_time("created_at")).alias("created_at"),
        "tweet_id",
        rt.alias("retweet_count"),
        "screen_name",
        "text",
    ).filter(F.col("retweet_count").isNotNull())
    ranked = top_k_per_group(
        kept, ["created_at"], [F.col("retweet_count").desc(), F.col("tweet_id").asc()], k
    )
    return ranked.select("created_at", "rank", "tweet_id", "retweet_count", "screen_name", "text")


def daily_sample(
    posts: DataFrame, fraction: float, seed: int, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """An independent Bernoulli sample of the range's rows, the same fraction every day.

    Each row is kept with probability `fraction`, whatever its content, so
    every day's sample size concentrates around fraction times its rows.
    The draw is a hash of the seed and the row's place in its file, so the same
    seed over the same input files gives the same rows however Spark splits
    them.  `posts` must be read from files.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1.0:
        return posts_between(posts, start, end)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    rows = posts_between(posts.withColumn("_draw", F.shiftrightunsigned(draw, 11) * F.lit(2.0**-53)), start, end)
    return rows.filter(F.col("_draw") < fraction).drop("_draw")

