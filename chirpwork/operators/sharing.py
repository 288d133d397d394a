"""Copies of the posts that can be given away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import na_to_null
from chirpwork.functions.pseudonyms import hmac_key, hmac_sha256
from chirpwork.operators.posts import dedupe_posts

#: An `@` and the longest run of letters, digits or underscores, also within a word.
ANY_MENTION_PATTERN = r"@[\p{L}\p{N}_]+"

UNCHANGED = ["hashtags", "retweet_count", "favorite_count", "lang", "place_name"]


def pseudonymised_posts(posts: DataFrame, secret: str) -> DataFrame:
    """One row per post id, with ids and screen names as pseudonyms and mentions masked.

    A pseudonym is the HMAC of the value under the secret, so it is the same in
    every copy made with that secret and can't be computed without it.  Posts,
    authors and names have mappings of their own.  Names ignore case, and a
    reply leads to the pseudonym of its target.
    """

    def pseudonym(kind: str, value: F.Column) -> F.Column:
        return hmac_sha256(F.col("_key"), F.concat(F.lit(f"{kind}:"), value))

    rows = dedupe_posts(posts).withColumn("_key", hmac_key(posts.sparkSession, secret))
    return rows.select(
        pseudonym("post", F.col("tweet_id").cast("string")).alias("post_key"),
        pseudonym("author", F.col("user_id_str")).alias("author_key"),
        pseudonym("name", F.lower(na_to_null("screen_name"))).alias("name_key"),
        pseudonym("name", F.lower(na_to_null("in_reply_to_screen_name"))).alias("reply_to_key"),
        "created_at",
        F.regexp_replace("text", ANY_MENTION_PATTERN, "@user").alias("text"),
        *UNCHANGED,
    )
