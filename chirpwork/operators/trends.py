"""How attention to the candidates, and the authors' minds about them, changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.parsing import valid_count
from chirpwork.functions.sentiment import DEFAULT_THRESHOLD
from chirpwork.functions.text import hashtags_in_text
from chirpwork.operators.filters import DEFAULT_END, DEFAULT_START, as_date
from chirpwork.operators.posts import dedupe_posts
from chirpwork.operators.sentiment import entity_mentions, scored_mentions
from chirpwork.operators.timeline import dated_posts
from chirpwork.sources.sinks import stored


def stance(mean: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """What an author's mean sentiment on a candidate says; NULL means no posts."""
    return (
        F.when(mean.isNull(), "silent")
        .when(mean > threshold, "favourable")
        .when(mean < -threshold, "unfavourable")
        .otherwise("neutral")
    )


def candidate_opinion_shift(
    posts: DataFrame, candidates: DataFrame, lexicon: DataFrame, split: dt.date, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per candidate: how many authors went from one stance before the date `split` to another since.

    An author's stance is the mean sentiment of their posts that name the
    candidate, or `silent` without such posts in one of the two parts.  Authors
    who never name the candidate between `start` and `end` are not counted.
    """
    ranged = dated_posts(dedupe_posts(posts), start, end).filter(F.col("user_id_str").isNotNull())
    parted = ranged.withColumn("early", F.col("post_date") < F.lit(as_date(split)))
    mentions = scored_mentions(parted, candidates, lexicon, ["user_id_str", "early"])
    means = mentions.groupBy("entity", "user_id_str").agg(
        F.avg(F.when(F.col("early"), F.col("sentiment"))).alias("before"),
        F.avg(F.when(~F.col("early"), F.col("sentiment"))).alias("after"),
    )
    moves = means.select("entity", stance(F.col("before")).alias("stance_before"), stance(F.col("after")).alias("stance_after"))
    return moves.groupBy("entity", "stance_before", "stance_after").agg(F.count(F.lit(1)).alias("authors"))


def _daily_tags(posts: DataFrame, candidates: DataFrame, start, end) -> DataFrame:
    """Per candidate, date and hashtag: posts with it and the most retweeted of them; the hashtag '' stands for all posts."""
    ranged = dated_posts(dedupe_posts(posts), start, end).select(
        "post_date",
        "text",
        F.array_union(hashtags_in_text("text"), F.array(F.lit(""))).alias("tags"),
        F.struct((-valid_count("retweet_count").cast("long")).alias("order"), "tweet_id").alias("post"),
    )
    tagged = entity_mentions(ranged, candidates, ["post_date", "tags", "post"]).select(
        "entity", "post_date", F.explode("tags").alias("hashtag"), "post"
    )
    counted = F.col("post.order").isNotNull() & (F.col("hashtag") == "")
    return tagged.groupBy("entity", "post_date", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.min(F.when(counted, F.col("post"))).alias("top")
    )


def candidate_attention_spikes(
    posts: DataFrame, candidates: DataFrame, factor: float = 1.5, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Runs of days on which more than `factor` times the usual number of posts named a candidate.

    `usual` is the median over all dates from `start` to `end`, those without
    posts included.  `hashtag` is the one whose share of the posts in the run
    exceeds its share of the candidate's other posts most, and `top_tweet_id`
    the most retweeted post of the run.

    The posts are read once, into counts per candidate, date and hashtag; all
    else is worked out from these.
    """
    daily = stored(_daily_tags(posts, candidates, start, end))
    volumes = daily.filter("hashtag = ''").select("entity", "post_date", "posts", "top")
    dates = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("post_date")
    every = volumes.select("entity").distinct().select("entity", dates).join(volumes, ["entity", "post_date"], "left")
    usual = every.groupBy("entity").agg(
        F.median(F.coalesce("posts", F.lit(0))).alias("usual"), F.sum("posts").alias("all_posts")
    )
    high = volumes.join(usual, "entity").filter(F.col("posts") > factor * F.col("usual"))
    # Consecutive dates lie the same number of days after their place in the order.
    place = F.row_number().over(Window.partitionBy("entity").orderBy("post_date"))
    run = F.min("post_date").over(Window.partitionBy("entity", "_run"))
    days = stored(high.withColumn("_run", F.date_sub("post_date", place)).withColumn("first_day", run).drop("_run"))
    spikes = days.groupBy("entity", "first_day").agg(
        F.max("post_date").alias("last_day"),
        F.sum("posts").alias("posts"),
        F.first("usual").alias("usual"),
        F.first("all_posts").alias("all_posts"),
        F.min("top").alias("top"),
    )

    tags = daily.filter("hashtag <> ''").select("entity", "post_date", "hashtag", F.col("posts").alias("tagged"))
    inside = tags.join(days.select("entity", "post_date", "first_day"), ["entity", "post_date"])
    a = inside.groupBy("entity", "first_day", "hashtag").agg(F.sum("tagged").alias("a"))
    both = a.join(tags.groupBy("entity", "hashtag").agg(F.sum("tagged").alias("total")), ["entity", "hashtag"])
    sizes = spikes.select("entity", "first_day", F.col("posts").alias("n"), (F.col("all_posts") - F.col("posts")).alias("m"))
    lead = F.col("a") * F.col("m") - (F.col("total") - F.col("a")) * F.col("n")
    best = F.min(F.struct((-lead).alias("lead"), (-F.col("a")).alias("a"), "hashtag"))
    explained = both.join(sizes, ["entity", "first_day"]).groupBy("entity", "first_day").agg(best.alias("best"))
    return spikes.join(explained, ["entity", "first_day"], "left").select(
        "entity",
        "first_day",
        "last_day",
        "posts",
        "usual",
        F.col("best.hashtag").alias("hashtag"),
        F.col("top.tweet_id").alias("top_tweet_id"),
    )
