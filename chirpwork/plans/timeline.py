"""Ready-made time-series jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import filters, timeline
from chirpwork.plans import defaults
from chirpwork.sources.sinks import new_state_dir
from chirpwork.sources.tables import read_tweets


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.daily_volume(read_tweets(spark, data_dir), defaults.START, defaults.END)


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.weekly_volume(read_tweets(spark, data_dir), defaults.START, defaults.END)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.monthly_volume(read_tweets(spark, data_dir), defaults.START, defaults.END)


def posts_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.posts_on_day(read_tweets(spark, data_dir), defaults.DAY)


def day_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.day_page(read_tweets(spark, data_dir), defaults.DAY, defaults.PAGE, defaults.PAGE_SIZE)


def posts_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.posts_between(read_tweets(spark, data_dir), defaults.START, defaults.END)


def posts_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.posts_by_hour_of_day(read_tweets(spark, data_dir), defaults.START, defaults.END)


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.rolling_7day_volume(read_tweets(spark, data_dir), defaults.START, defaults.END)


def daily_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.daily_distinct_authors(read_tweets(spark, data_dir), defaults.START, defaults.END)


def approx_daily_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.approx_daily_distinct_authors(read_tweets(spark, data_dir), defaults.START, defaults.END)


def daily_volume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill October in two runs, then repeat one run and add a date without posts.

    The stored table ends equal to the daily volume of the month.
    """
    posts = read_tweets(spark, data_dir)
    path = f"{new_state_dir(spark, 'daily_volume')}/daily_volume"
    days = [defaults.START + dt.timedelta(days=i) for i in range((defaults.END - defaults.START).days + 1)]
    half = len(days) // 2
    timeline.backfill_daily_volume(posts, days[:half], path)
    timeline.backfill_daily_volume(posts, days[half:], path)
    timeline.backfill_daily_volume(posts, days[half:] + [defaults.END + dt.timedelta(days=30)], path)
    return spark.read.parquet(path).select("created_at", "count")
