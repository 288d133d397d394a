"""Turning raw tweet rows into a typed posts table, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import (
    latitude,
    longitude,
    na_to_null,
    post_time,
    split_hashtag_field,
    valid_count,
)



def reject_reason() -> F.Column:
    """Why a raw row cannot become a typed post, or NULL when it can."""
    return F.when(F.col("tweet_id").isNull(), F.lit("missing_tweet_id")).when(
        post_time("created_at").isNull(), F.lit("bad_created_at")
    )


def typed_posts(raw: DataFrame) -> DataFrame:
    """Typed rows of every raw row with an id and a usable post time.

    `NA` becomes NULL in the string columns; counts are ints, coordinates
    in-range doubles and hashtags an array.  Repeated rows are kept.
    """
    return raw.filter(reject_reason().isNull()).select(
        "tweet_id",
        na_to_null("user_id_str").alias("user_id_str"),
        na_to_null("screen_name").alias("screen_name"),
        post_time("created_at").alias("created_at"),
        na_to_null("text").alias("text"),
        split_hashtag_field("hashtags").alias("hashtags"),
        valid_count("retweet_count").alias("retweet_count"),
        valid_count("favorite_count").alias("favorite_count"),
        na_to_null("in_reply_to_screen_name").alias("in_reply_to_screen_name"),
        na_to_null("lang").alias("lang"),
        na_to_null("place_name").alias("place_name"),
        latitude("place_lat").alias("place_lat"),
        longitude("place_lon").alias("place_lon"),
        "collected_at",
    )


def quarantined_posts(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed, unchanged, with the reason."""
    return raw.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def load_typed_posts(raw: DataFrame, posts_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed posts and the quarantine to new folders; return the written posts table.

    Existing folders are never replaced: the write fails if either exists.
    """
    typed_posts(raw).write.mode("errorifexists").parquet(posts_path)
    quarantined_posts(raw).write.mode("errorifexists").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(posts_path)
