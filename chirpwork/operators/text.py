"""Text analyses: cleaned text, word frequencies and repeated texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.lookup import DEFAULT_MAX_LOOKUP_ROWS, fits_lookup
from chirpwork.functions.text import clean_text
from chirpwork.operators.filters import match_patterns
from chirpwork.operators.ranking import top_k


def clean_text_rows(posts: DataFrame) -> DataFrame:
    """Every row with its id, fetch time and cleaned text."""
    return posts.select("tweet_id", "collected_at", clean_text("text").alias("text_clean"))


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """Mark a join side for broadcast when its row count is within the bound.

    Beyond the bound the side is left as is and Spark shuffles both sides.
    """
    return F.broadcast(df) if fits_lookup(df, max_rows) else df


def tokenize(texts: DataFrame, text: str, token: str = "words") -> DataFrame:
    """One row per single-space-separated token, case and punctuation kept; '' gives one empty token."""
    return texts.select(F.explode(F.split(F.col(text), " ")).alias(token))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, token: str = "words") -> DataFrame:
    """Tokens not exactly equal to a stop word, by an anti join with the size-checked word table."""
    stops = small_side(stop_words.select(F.col("word").alias(token)).distinct())
    return tokens.join(stops, token, "left_anti")


def word_frequencies(posts: DataFrame, patterns: Sequence[str], stop_words: DataFrame) -> DataFrame:
    """Token counts over posts matching any pattern, after cleaning and stop words.

    Tokens are split on single spaces of the cleaned text and keep their
    case; a token equal to a stop word is dropped by an anti join against
    the (size-checked) stop-word table.
    """
    kept = match_patterns(posts, patterns).select(clean_text("text").alias("_clean"))
    remaining = remove_stop_words(tokenize(kept, "_clean"), stop_words)
    return remaining.groupBy("words").agg(F.count(F.lit(1)).alias("count"))


def top_words(frequencies: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(frequencies, [F.col("count").desc(), F.col("words").asc()], k)
    return ranked.select("rank", "words", "count")


def repeated_texts(posts: DataFrame, min_authors: int = 3) -> DataFrame:
    """Cleaned, lower-cased texts posted by at least `min_authors` distinct authors."""
    keyed = posts.filter(F.col("text").isNotNull()).select(
        F.lower(clean_text("text")).alias("text_key"), "user_id_str"
    )
    keyed = keyed.filter(F.col("text_key") != F.lit(""))
    grouped = keyed.groupBy("text_key").agg(
        F.count_distinct("user_id_str").alias("authors"),
        F.count(F.lit(1)).alias("posts"),
    )
    return grouped.filter(F.col("authors") >= min_authors)
