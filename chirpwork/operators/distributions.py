"""Post counts per language, place, reply target and author.

Every count is a grouped aggregate: Spark combines partial counts inside each
map task before the shuffle, so a hot key costs one row per task, not one row
per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time, present
from chirpwork.functions.text import mentions_in_text
from chirpwork.operators.filters import drop_missing_marker


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key combination, repeated rows counted."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def language_counts(posts: DataFrame) -> DataFrame:
    """Posts per language code; NULL and `NA` left out, `und` kept."""
    return count_by(drop_missing_marker(posts, "lang"), ["lang"])


def place_counts(posts: DataFrame) -> DataFrame:
    """Posts per tagged place name, compared exactly."""
    return count_by(drop_missing_marker(posts, "place_name"), ["place_name"])


def most_replied_to(posts: DataFrame) -> DataFrame:
    """Replies received per replied-to screen name, compared exactly."""
    return count_by(drop_missing_marker(posts, "in_reply_to_screen_name"), ["in_reply_to_screen_name"])


def posts_per_author(posts: DataFrame) -> DataFrame:
    """Posts per (author id, screen name); `NA` is a name like any other."""
    kept = posts.filter(F.col("user_id_str").isNotNull() & F.col("screen_name").isNotNull())
    return count_by(kept, ["user_id_str", "screen_name"])


def language_by_place(posts: DataFrame) -> DataFrame:
    """Posts per (place, language) and the language's share of the place, in percent."""
    kept = posts.filter(present("place_name") & present("lang"))
    counts = count_by(kept, ["place_name", "lang"])
    place_total = F.sum("count").over(Window.partitionBy("place_name"))
    return counts.withColumn("share", F.lit(100.0) * F.col("count") / place_total)


def mention_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased @mention in post texts, every occurrence counted.

    Replies name their target in a separate field; mentions inside the text
    are a second, wider signal of who is being talked to.
    """
    mentions = posts.filter(F.col("text").isNotNull()).select(F.explode(mentions_in_text("text")).alias("mention"))
    return count_by(mentions, ["mention"])


def language_shift(posts: DataFrame) -> DataFrame:
    """Each account's main language per ISO week, and whether it changed since its last active week.

    Rows need an author id, a real language and a usable post time.  The
    main language has the most rows that week (ties: smallest code).  Weekly
    counts are grouped aggregates; the comparison with the previous week is
    a window over one summary row per (account, week), never over posts.
    """
    d = F.to_date(post_time("created_at"))
    kept = posts.filter(F.col("user_id_str").isNotNull() & present("lang")).select(
        "user_id_str",
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("year"),
        F.weekofyear(d).alias("week"),
        "lang",
    ).filter(F.col("week").isNotNull())
    per_lang = count_by(kept, ["user_id_str", "year", "week", "lang"])
    weekly = per_lang.groupBy("user_id_str", "year", "week").agg(
        F.sum("count").alias("posts"),
        F.min_by("lang", F.struct(-F.col("count"), F.col("lang"))).alias("top_lang"),
    )
    prev = F.lag("top_lang").over(Window.partitionBy("user_id_str").orderBy("year", "week"))
    return weekly.select(
        "user_id_str",
        "year",
        "week",
        "posts",
        "top_lang",
        prev.alias("prev_top_lang"),
        (prev.isNotNull() & (prev != F.col("top_lang"))).alias("switched"),
    )
