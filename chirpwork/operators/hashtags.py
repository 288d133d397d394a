"""Hashtag counts, trends, pairs and themes.

Hashtags are read from the post text (the crawler's own hashtag field may
disagree with it).  Counting is a grouped aggregate with map-side partial
counts, so a hashtag used in a third of all posts still costs one row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.lookup import DEFAULT_MAX_LOOKUP_ROWS, fits_lookup, lookup_value
from chirpwork.functions.text import hashtags_in_text
from chirpwork.operators.filters import DEFAULT_END, DEFAULT_START
from chirpwork.operators.keyword_join import containing_rows
from chirpwork.operators.ranking import top_k, top_k_per_group
from chirpwork.operators.timeline import dated_posts


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence in a non-NULL text, as `hashtag`."""
    return posts.filter(F.col("text").isNotNull()).select(F.explode(hashtags_in_text("text")).alias("hashtag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased hashtag over all texts."""
    return hashtag_occurrences(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used hashtags, ranked from 1; ties by hashtag."""
    ranked = top_k(counts, [F.col("count").desc(), F.col("hashtag").asc()], k)
    return ranked.select("rank", "hashtag", "count")


def hashtag_daily_counts(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Occurrences of each hashtag per post date in the range."""
    d = dated_posts(posts, start, end).filter(F.col("text").isNotNull())
    occ = d.select(F.col("post_date").alias("created_at"), F.explode(hashtags_in_text("text")).alias("hashtag"))
    return occ.groupBy("created_at", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def trending_hashtags(daily: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k hashtags whose count grew most over the day before.

    The previous day's count is the hashtag's row before, if that is of the day
    before.  A hashtag has one row per day, so no window is large; the per-day
    ranking keeps at most k rows per day and map task before its shuffle.
    """
    by_day = Window.partitionBy("hashtag").orderBy("created_at")
    day_before = F.lag("created_at").over(by_day) == F.date_sub("created_at", 1)
    prev_count = F.when(day_before, F.lag("count").over(by_day)).otherwise(F.lit(0)).cast("bigint")
    grown = daily.withColumn("prev_count", prev_count).withColumn("growth", F.col("count") - F.col("prev_count"))
    ranked = top_k_per_group(grown, ["created_at"], [F.col("growth").desc(), F.col("hashtag").asc()], k)
    return ranked.select("created_at", "rank", "hashtag", "count", "prev_count", "growth")


def hashtag_first_seen(daily: DataFrame) -> DataFrame:
    """Per hashtag: first day used, its count that day, and its total."""
    return daily.groupBy("hashtag").agg(
        F.min("created_at").alias("first_seen"),
        F.min_by("count", "created_at").alias("first_day_count"),
        F.sum("count").alias("total"),
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts in which two different hashtags appear together, per unordered pair.

    Each post contributes the pairs of its own distinct hashtag set, built
    by array functions inside the task; the pair counts are then a grouped
    aggregate with map-side partial counts.
    """
    tags = posts.filter(F.col("text").isNotNull()).select(
        F.array_sort(F.array_distinct(hashtags_in_text("text"))).alias("tags")
    )
    pairs = tags.filter(F.size("tags") >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a, i: F.transform(
                        F.slice("tags", i + 2, F.size("tags")),
                        lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.hashtag_a").alias("hashtag_a"), F.col("p.hashtag_b").alias("hashtag_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


#: Hashtags that the sketch of the most used ones tracks at a time; more give closer estimates.
DEFAULT_SUMMARY_COUNTERS = 4096


def approx_top_hashtags(posts: DataFrame, k: int = 10, counters: int = DEFAULT_SUMMARY_COUNTERS) -> DataFrame:
    """Estimated k most used hashtags, from one pass with a sketch of bounded size."""
    top = hashtag_occurrences(posts).agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(counters)})").alias("top"))
    estimates = top.select(F.inline("top")).select(F.col("item").alias("hashtag"), F.col("count").alias("estimate"))
    return top_k(estimates, [F.col("estimate").desc(), F.col("hashtag").asc()], k).select("rank", "hashtag", "estimate")


def theme_rules(themes: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> F.Column:
    """All (priority, theme, keyword) rules as one array sorted by priority."""
    return lookup_value(themes, F.array_sort(F.collect_list(F.struct("priority", "theme", "keyword"))), max_rows)


def theme_of(hashtag: F.Column, rules: F.Column) -> F.Column:
    """The highest-priority theme with a keyword, case kept, inside the lower-cased hashtag."""
    h = F.lower(F.trim(hashtag))
    matching = F.filter(rules, lambda r: F.contains(h, r["keyword"]))
    return F.get(matching, 0)["theme"]


def with_theme(rows: DataFrame, themes: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """Every row with `theme`, the theme of its `hashtag`, NULL when none applies.

    Up to `max_rows` rules travel with the plan.  More are joined to the
    distinct hashtags on short pieces of the keywords, with the same result.
    """
    if fits_lookup(themes, max_rows):
        ruled = rows.withColumn("_rules", theme_rules(themes, max_rows))
        return ruled.withColumn("theme", theme_of(F.col("hashtag"), F.col("_rules"))).drop("_rules")
    tags = rows.select("hashtag", F.lower(F.trim("hashtag")).alias("_tag")).distinct()
    found = containing_rows(tags, "_tag", themes, "keyword")
    best = found.groupBy("hashtag").agg(F.min(F.struct("priority", "theme", "keyword"))["theme"].alias("theme"))
    return rows.join(best, "hashtag", "left")


def classify_hashtags(export_rows: DataFrame, themes: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """The theme of each distinct exported hashtag, NULL when none applies."""
    return with_theme(export_rows.select("hashtag").distinct(), themes, max_rows).select("hashtag", "theme")


def _total_per_theme(counts: DataFrame, themes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of `count` per key and theme; hashtags without a theme left out."""
    tagged = with_theme(counts, themes).filter(F.col("theme").isNotNull())
    return tagged.groupBy(*keys, "theme").agg(F.sum("count").alias("total"))


def theme_totals(export_rows: DataFrame, themes: DataFrame) -> DataFrame:
    """Sum of exported counts per theme; unclassified hashtags left out."""
    return _total_per_theme(export_rows.groupBy("hashtag").agg(F.sum("count").alias("count")), themes)


def with_share(totals: DataFrame) -> DataFrame:
    """Each theme's percentage of the classified total (one row per theme)."""
    grand = totals.agg(F.sum("total").alias("grand")).scalar()
    return totals.withColumn("share", F.lit(100.0) * F.col("total") / grand)


def theme_share(export_rows: DataFrame, themes: DataFrame) -> DataFrame:
    return with_share(theme_totals(export_rows, themes))


def theme_totals_from_tweets(posts: DataFrame, themes: DataFrame) -> DataFrame:
    """Hashtag uses per theme computed from post texts, with shares."""
    return with_share(_total_per_theme(hashtag_counts(posts), themes))


def hashtag_theme_daily(daily: DataFrame, themes: DataFrame) -> DataFrame:
    """Hashtag uses per theme and post date, from the daily hashtag counts; unthemed tags left out."""
    return _total_per_theme(daily, themes, ("created_at",))
