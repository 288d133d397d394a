"""Ready-made jobs over the human sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpwork.operators import annotations, classifier, posts, sentiment
from chirpwork.sources.tables import read_annotations, read_lexicon, read_tweets


def annotation_majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.annotation_majority_label(read_annotations(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.annotator_agreement(read_annotations(spark, data_dir))


def lexicon_vs_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the lexicon label against the human majority label."""
    gold = annotations.gold_labels(read_annotations(spark, data_dir))
    deduped = posts.dedupe_posts(read_tweets(spark, data_dir)).join(gold.select("tweet_id"), "tweet_id", "left_semi")
    scored = sentiment.score_posts(deduped.select("tweet_id", "text"), read_lexicon(spark, data_dir))
    predicted = scored.select("tweet_id", F.col("sentiment_label").alias("predicted_label"))
    return annotations.confusion_counts(gold, predicted)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = annotations.gold_labels(read_annotations(spark, data_dir))
    return classifier.sentiment_classifier(gold, posts.dedupe_posts(read_tweets(spark, data_dir)))
