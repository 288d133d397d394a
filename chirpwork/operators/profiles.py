"""Authors seen through their posts and profile snapshots together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time, present
from chirpwork.functions.text import clean_text
from chirpwork.operators.posts import dedupe_posts

#: Which of several snapshots of the same time counts: the largest in this order, NULL smallest.
SNAPSHOT_ORDER = ["snapshot_at", "screen_name", "followers_count", "friends_count", "verified", "location"]


def posts_with_author_profile(posts: DataFrame, snapshots: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per post id with its author's profile as last seen when the post was written.

    Posts and snapshots of an account are laid in one order of time, and each
    post takes the last snapshot before it.  This is done within (account,
    hour); what came before the hour is carried over as one more snapshot.
    So an account that wrote a third of all posts is spread over many tasks.
    Only ids, authors and times are moved for this; the posts themselves stay
    where they were compared.  Posts without an author or a usable time get NULLs.
    """
    profile = F.struct(*SNAPSHOT_ORDER)
    seen = snapshots.filter(F.col("user_id_str").isNotNull()).select(
        F.col("user_id_str").alias("_who"), F.col("snapshot_at").alias("_at"), profile.alias("_profile")
    )
    seen = seen.groupBy("_who", "_at").agg(F.max("_profile").alias("_profile")).withColumn("_bucket", F.date_trunc(bucket, "_at"))

    # The last profile before each hour in which the account posted.
    active = posts.select(F.col("user_id_str").alias("_who"), F.date_trunc(bucket, post_time()).alias("_bucket"))
    hours = active.na.drop().distinct().withColumn("_posted", F.lit(True))
    last = seen.groupBy("_who", "_bucket").agg(F.max("_profile").alias("_profile")).withColumn("_posted", F.lit(False))
    before = Window.partitionBy("_who").orderBy("_bucket", F.desc("_posted")).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.unionByName(hours, allowMissingColumns=True).withColumn("_profile", F.last("_profile", ignorenulls=True).over(before))
    # Without a time of its own, it comes first in its hour.
    carried = carried.filter("_posted AND _profile IS NOT NULL").drop("_posted")

    # Both uses of the latest versions read the same shuffle.
    latest = dedupe_posts(posts)
    written = latest.select("tweet_id", F.col("user_id_str").alias("_who"), post_time().alias("_at")).na.drop()
    written = written.withColumn("_bucket", F.date_trunc(bucket, "_at"))
    together = written.unionByName(seen, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("_who", "_bucket").orderBy("_at", F.col("tweet_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("_found", F.last("_profile", ignorenulls=True).over(so_far)).filter("tweet_id IS NOT NULL")
    return latest.join(found.select("tweet_id", "_found"), "tweet_id", "left").select(
        *posts.columns,
        F.col("_found.snapshot_at").alias("profile_at"),
        F.col("_found.location").alias("profile_location"),
        F.col("_found.followers_count").alias("profile_followers"),
        F.col("_found.friends_count").alias("profile_friends"),
        F.col("_found.verified").alias("profile_verified"),
    )


def _median_gaps(times: DataFrame) -> DataFrame:
    """Exact median of the seconds between consecutive posts per author, from (user_id_str, day, second).

    Posts of the same second are counted first.  Gaps within a day come from
    the day's rows, and those between days from one summary row per day.
    Equal gaps are counted before the median is read from their running total.
    """
    seconds = times.groupBy("user_id_str", "day", "second").agg(F.count(F.lit(1)).alias("n"))
    in_day = Window.partitionBy("user_id_str", "day").orderBy("second")
    since = F.col("second") - F.lag("second").over(in_day)
    same = F.struct(F.lit(0).cast("long").alias("gap"), (F.col("n") - 1).alias("n"))
    steps = seconds.select("user_id_str", "n", since.alias("since")).select(
        "user_id_str", F.explode(F.array(same, F.struct(F.col("since").alias("gap"), F.lit(1).cast("long").alias("n")))).alias("g")
    )
    days = times.groupBy("user_id_str", "day").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    nights = days.select(
        "user_id_str", (F.col("first") - F.lag("last").over(Window.partitionBy("user_id_str").orderBy("day"))).alias("gap"), F.lit(1).alias("n")
    )
    gaps = steps.select("user_id_str", "g.gap", "g.n").unionByName(nights).filter("gap IS NOT NULL AND n > 0")
    counted = gaps.groupBy("user_id_str", "gap").agg(F.sum("n").alias("n"))
    per_author = Window.partitionBy("user_id_str")
    placed = counted.select(
        "user_id_str",
        "gap",
        F.sum("n").over(per_author.orderBy("gap")).alias("upto"),
        F.sum("n").over(per_author).alias("total"),
    )
    # The gaps at the middle place, or at the two middle places.
    low = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("gap")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("gap")))
    return placed.groupBy("user_id_str").agg(((low + high) / 2.0).alias("median_gap_seconds"))


def author_automation_signals(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per author: posting rhythm, repeated texts, replies and followers.

    Automated accounts tend to post around the clock at even intervals, repeat
    their texts and have few followers.  Counts per (author, day), (author,
    text) and (author, gap) are aggregated first, so no task holds all posts
    of an account.  Posts without an author or a usable time are left out.
    """
    t = post_time()
    kept = dedupe_posts(posts).filter(F.col("user_id_str").isNotNull() & t.isNotNull()).select(
        "user_id_str",
        F.to_date(t).alias("day"),
        F.hour(t).alias("hour"),
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t).alias("second"),
        F.lower(clean_text("text")).alias("text_key"),
        present("in_reply_to_screen_name").alias("reply"),
    )
    daily = kept.groupBy("user_id_str", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("reply").alias("replies"), F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours")
    )
    rhythm = daily.groupBy("user_id_str").agg(
        F.sum("posts").alias("posts"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("posts").alias("busiest_day_posts"),
        F.bit_count(F.bit_or("hours")).cast("int").alias("active_hours"),
        F.sum("replies").alias("replies"),
    )
    texts = kept.filter("text_key <> ''").groupBy("user_id_str", "text_key").agg(F.count(F.lit(1)).alias("n"))
    repeats = texts.filter("n > 1").groupBy("user_id_str").agg(F.sum("n").alias("repeated"))
    counts = snapshots.groupBy("user_id_str").agg(
        *[F.max(F.struct("snapshot_at", c))[c].alias(c) for c in ("followers_count", "friends_count")]
    )
    joined = rhythm.join(_median_gaps(kept.select("user_id_str", "day", "second")), "user_id_str", "left")
    return joined.join(repeats, "user_id_str", "left").join(counts, "user_id_str", "left").select(
        "user_id_str",
        "posts",
        "active_days",
        "busiest_day_posts",
        "active_hours",
        "median_gap_seconds",
        (F.coalesce("repeated", F.lit(0)) / F.col("posts")).alias("repeated_share"),
        (F.col("replies") / F.col("posts")).alias("reply_share"),
        "followers_count",
        "friends_count",
    )
