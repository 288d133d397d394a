"""Human sentiment labels: final votes, majority labels, agreement, confusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.sentiment import LABELS, NEGATIVE, NEUTRAL, POSITIVE, normalise_annotation_label


def final_votes(annotations: DataFrame) -> DataFrame:
    """Each annotator's last vote per post: (tweet_id, annotator, vote).

    Rows without a usable label are no vote.  Among an annotator's votes
    the latest submission counts; on a tie of times the larger label wins.
    """
    votes = annotations.select(
        "tweet_id", "annotator", "annotated_at", normalise_annotation_label("label").alias("vote")
    ).filter(F.col("vote").isNotNull())
    return votes.groupBy("tweet_id", "annotator").agg(
        F.max_by("vote", F.struct("annotated_at", "vote")).alias("vote")
    )


def majority_labels(votes: DataFrame) -> DataFrame:
    """Per post: annotators with a vote, and the label chosen by strictly more than each other label."""
    counts = votes.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("votes"),
        *[F.count_if(F.col("vote") == F.lit(v)).alias(v) for v in LABELS],
    )
    p, u, n = F.col(POSITIVE), F.col(NEUTRAL), F.col(NEGATIVE)
    label = (
        F.when((p > u) & (p > n), F.lit(POSITIVE))
        .when((u > p) & (u > n), F.lit(NEUTRAL))
        .when((n > p) & (n > u), F.lit(NEGATIVE))
    )
    return counts.select("tweet_id", "votes", label.alias("label"))


def annotation_majority_label(annotations: DataFrame) -> DataFrame:
    return majority_labels(final_votes(annotations))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: posts voted, posts with a majority, agreements and their rate."""
    votes = final_votes(annotations)
    majority = majority_labels(votes).select("tweet_id", F.col("label").alias("majority"))
    joined = votes.join(majority, "tweet_id")
    agg = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("majority").isNotNull()).alias("compared"),
        F.count_if(F.col("vote") == F.col("majority")).alias("agreed"),
    )
    return agg.withColumn(
        "agreement", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared"))
    )


def gold_labels(annotations: DataFrame) -> DataFrame:
    """Posts with a non-NULL majority label, as (tweet_id, gold_label)."""
    m = annotation_majority_label(annotations)
    return m.filter(F.col("label").isNotNull()).select("tweet_id", F.col("label").alias("gold_label"))


def confusion_counts(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Posts per (gold_label, predicted_label) pair, joining on tweet_id."""
    joined = gold.join(predicted, "tweet_id")
    return joined.groupBy("gold_label", "predicted_label").agg(F.count(F.lit(1)).alias("tweets"))
