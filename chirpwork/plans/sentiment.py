"""Ready-made sentiment jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import candidates, sentiment, trends
from chirpwork.plans import defaults
from chirpwork.sources.post_files import read_post_dataset
from chirpwork.sources.tables import read_candidates, read_lexicon, read_stop_words, read_tweets, table_path


def tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.tweet_sentiment(read_tweets(spark, data_dir), read_lexicon(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_post_dataset(spark, table_path(data_dir, "tweets"))
    return sentiment.sentiment_counts(posts, defaults.KEYWORDS, read_lexicon(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_post_dataset(spark, table_path(data_dir, "tweets"))
    return sentiment.sentiment_share(posts, defaults.KEYWORDS, read_lexicon(spark, data_dir))


def sentiment_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_by_candidate(
        read_tweets(spark, data_dir), read_candidates(spark, data_dir), read_lexicon(spark, data_dir)
    )


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.entity_aliases(read_candidates(spark, data_dir))


def candidate_mentions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.candidate_mentions_daily(
        read_tweets(spark, data_dir), read_candidates(spark, data_dir), defaults.START, defaults.END
    )


def candidate_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.candidate_sentiment_daily(
        read_tweets(spark, data_dir),
        read_candidates(spark, data_dir),
        read_lexicon(spark, data_dir),
        defaults.START,
        defaults.END,
    )


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_by_language(read_tweets(spark, data_dir), read_lexicon(spark, data_dir))


def candidate_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.candidate_cooccurrence(read_tweets(spark, data_dir), read_candidates(spark, data_dir))


def rule_based_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.rule_based_sentiment(read_tweets(spark, data_dir), read_lexicon(spark, data_dir))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.hashtag_sentiment(read_tweets(spark, data_dir), read_lexicon(spark, data_dir))


def candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.candidate_reach(
        read_tweets(spark, data_dir), read_candidates(spark, data_dir), defaults.START, defaults.END
    )


def distinctive_words_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.distinctive_words_by_candidate(
        read_tweets(spark, data_dir, spread=True), read_candidates(spark, data_dir), read_stop_words(spark, data_dir)
    )


def candidate_lead_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.candidate_lead_by_place(
        read_tweets(spark, data_dir), read_candidates(spark, data_dir), read_lexicon(spark, data_dir)
    )


def candidate_opinion_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.candidate_opinion_shift(
        read_tweets(spark, data_dir), read_candidates(spark, data_dir), read_lexicon(spark, data_dir), defaults.SPLIT
    )


def candidate_attention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.candidate_attention_spikes(read_tweets(spark, data_dir), read_candidates(spark, data_dir))
