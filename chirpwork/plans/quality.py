"""Ready-made loading, cleanup and data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import posts, quality
from chirpwork.plans import defaults
from chirpwork.sources.post_files import read_typed_source
from chirpwork.sources.sinks import new_state_dir
from chirpwork.sources.tables import read_tweets, table_path
from chirpwork.sources.typed_posts import load_typed_posts as write_typed_posts


def load_typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the tweet files into a posts table; unusable rows go to a quarantine table."""
    raw = read_typed_source(spark, table_path(data_dir, "tweets"))
    out = new_state_dir(spark, "typed_posts")
    return write_typed_posts(raw, f"{out}/posts", f"{out}/quarantine")


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.dedupe_posts(read_tweets(spark, data_dir))


def most_retweeted_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.most_retweeted_per_day(read_tweets(spark, data_dir), defaults.START, defaults.END)


def daily_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.daily_sample(
        read_tweets(spark, data_dir), defaults.SAMPLE_FRACTION, defaults.SAMPLE_SEED, defaults.START, defaults.END
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_tweets(spark, data_dir, spread=True))


def engagement_quantiles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.engagement_quantiles_by_language(read_tweets(spark, data_dir))
