"""Ready-made text, hashtag and theme jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import duplicates, filters, hashtags, search, text, topics
from chirpwork.plans import defaults
from chirpwork.sources.hashtag_export import read_hashtag_export as parse_export
from chirpwork.sources.sinks import new_state_dir
from chirpwork.sources.tables import (
    read_hashtag_export_lines,
    read_stop_words,
    read_themes,
    read_tweets,
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.clean_text_rows(read_tweets(spark, data_dir, spread=True))


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.match_keywords(read_tweets(spark, data_dir), defaults.KEYWORDS)


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.match_patterns(read_tweets(spark, data_dir, spread=True), defaults.PATTERNS)


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the keyword filter, in one pass."""
    return filters.match_counts(read_tweets(spark, data_dir), filters.keyword_condition(defaults.KEYWORDS))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_frequencies(read_tweets(spark, data_dir, spread=True), defaults.PATTERNS, read_stop_words(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(word_frequencies(spark, data_dir))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.repeated_texts(read_tweets(spark, data_dir, spread=True), defaults.MIN_AUTHORS)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.hashtag_counts(read_tweets(spark, data_dir, spread=True))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.top_hashtags(hashtags.hashtag_counts(read_tweets(spark, data_dir, spread=True)))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.approx_top_hashtags(read_tweets(spark, data_dir, spread=True))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.hashtag_daily_counts(read_tweets(spark, data_dir, spread=True), defaults.START, defaults.END)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.trending_hashtags(hashtag_daily_counts(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.hashtag_first_seen(hashtag_daily_counts(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(read_tweets(spark, data_dir, spread=True))


def read_hashtag_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export rows; malformed lines are written to a quarantine folder."""
    quarantine = f"{new_state_dir(spark, 'hashtag_export')}/rejected"
    return parse_export(read_hashtag_export_lines(spark, data_dir), quarantine)


def _export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export(read_hashtag_export_lines(spark, data_dir))


def classify_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.classify_hashtags(_export_rows(spark, data_dir), read_themes(spark, data_dir))


def theme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.theme_totals(_export_rows(spark, data_dir), read_themes(spark, data_dir))


def theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.theme_share(_export_rows(spark, data_dir), read_themes(spark, data_dir))


def theme_totals_from_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.theme_totals_from_tweets(read_tweets(spark, data_dir, spread=True), read_themes(spark, data_dir))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.near_duplicate_groups(read_tweets(spark, data_dir))


def hashtag_theme_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtags.hashtag_theme_daily(hashtag_daily_counts(spark, data_dir), read_themes(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.post_topics(read_tweets(spark, data_dir, spread=True), read_stop_words(spark, data_dir))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every post of the folder, then search the index."""
    index = new_state_dir(spark, "search")
    search.build_search_index(read_tweets(spark, data_dir, spread=True), read_stop_words(spark, data_dir), index)
    return search.search_posts(spark, index, defaults.PHRASE)
