"""What sets the posts about each candidate apart, and who speaks well of whom where."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.lookup import DEFAULT_MAX_LOOKUP_ROWS, fits_lookup
from chirpwork.functions.parsing import present
from chirpwork.functions.sentiment import DEFAULT_THRESHOLD
from chirpwork.functions.text import lexicon_tokens
from chirpwork.operators.posts import dedupe_posts
from chirpwork.operators.ranking import top_k_per_group
from chirpwork.operators.sentiment import entity_mentions, scored_mentions, with_entities
from chirpwork.sources.sinks import reliable_checkpoint


def named_in_posts(posts: DataFrame, candidates: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """(tweet_id, text, _entities): each post with all candidates it names; the ids must be unique."""
    if fits_lookup(candidates, max_rows):
        return with_entities(posts, candidates, ["tweet_id", "text"])
    mentions = entity_mentions(posts, candidates, ["tweet_id"], max_rows)
    named = mentions.groupBy("tweet_id").agg(F.array_sort(F.collect_list("entity")).alias("_entities"))
    none = F.array().cast("array<string>")
    return posts.select("tweet_id", "text").join(named, "tweet_id", "left").withColumn("_entities", F.coalesce("_entities", none))


def distinctive_words_by_candidate(
    posts: DataFrame,
    candidates: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    max_candidates: int = DEFAULT_MAX_LOOKUP_ROWS,
) -> DataFrame:
    """The k words that most set posts naming each candidate apart from all other posts.

    Words are scored by the log-likelihood ratio of the shares of posts that
    hold them (Dunning, 1993).  All candidates are counted in one pass: a post
    adds one to (word, the candidates it names) for each of its words, and an
    empty word counts the posts themselves.
    """
    texts = dedupe_posts(posts).filter(F.col("text").isNotNull())
    words = F.array_union(lexicon_tokens("text"), F.array(F.lit("")))
    counted = (
        named_in_posts(texts, candidates, max_candidates)
        .select("_entities", F.explode(words).alias("word"))
        .groupBy("word", "_entities")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(stop_words.select("word"), "word", "left_anti")
    )
    # The entity NULL stands for all posts.
    each = F.explode(F.concat("_entities", F.array(F.lit(None).cast("string")))).alias("entity")
    held = reliable_checkpoint(counted.select("word", "n", each).groupBy("word", "entity").agg(F.sum("n").alias("posts")))

    every = held.filter("entity IS NULL").select("word", F.col("posts").alias("all_posts"))
    alias_words = F.flatten(F.transform("aliases", lambda a: F.split(a, " ")))
    naming = held.filter("word = ''").select("entity", F.col("posts").alias("n"))
    sizes = naming.join(candidates.select("entity", alias_words.alias("own_words")), "entity")
    sizes = F.broadcast(sizes) if fits_lookup(candidates, max_candidates) else sizes
    total = every.filter("word = ''").select("all_posts").scalar()

    a, n = F.col("posts"), F.col("n")
    b, m = F.col("other_posts"), F.col("m")
    share = (a + b) / (n + m)
    other = F.when(b == 0, 0.0).otherwise(b * F.ln(b / (m * share)))
    rows = held.filter("entity IS NOT NULL AND word <> ''").join(every, "word").join(sizes, "entity")
    compared = rows.select("*", (F.col("all_posts") - a).alias("other_posts"), (total - n).alias("m"))
    scored = compared.filter((a * m > b * n) & ~F.array_contains("own_words", F.col("word"))).select(
        "entity", "word", "posts", "other_posts", (2.0 * (a * F.ln(a / (n * share)) + other)).alias("score")
    )
    ranked = top_k_per_group(scored, ["entity"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("entity", "rank", "word", "posts", "other_posts", "score")


def candidate_lead_by_place(
    posts: DataFrame, candidates: DataFrame, lexicon: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per tagged place and candidate: authors who write well and badly of it, and its rank by their difference.

    An author's posts about a candidate in a place are averaged first, so
    every author counts once however much they post.
    """
    tagged = dedupe_posts(posts).filter(F.col("user_id_str").isNotNull() & present("place_name"))
    mentions = scored_mentions(tagged, candidates, lexicon, ["place_name", "user_id_str"])
    stances = mentions.groupBy("place_name", "entity", "user_id_str").agg(F.avg("sentiment").alias("stance"))
    counts = stances.groupBy("place_name", "entity").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("stance") > threshold).alias("favourable"),
        F.count_if(F.col("stance") < -threshold).alias("unfavourable"),
    )
    led = counts.withColumn("lead", F.col("favourable") - F.col("unfavourable"))
    order = Window.partitionBy("place_name").orderBy(F.col("lead").desc(), F.col("authors").desc(), "entity")
    return led.withColumn("rank", F.row_number().over(order))
