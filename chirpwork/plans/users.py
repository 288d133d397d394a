"""Ready-made user and distribution jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpwork.operators import distributions as dist
from chirpwork.operators import filters, homes, profiles, ranking, sharing, users
from chirpwork.plans import defaults
from chirpwork.sources.post_files import read_post_files
from chirpwork.sources.sinks import new_state_dir, write_result
from chirpwork.sources.tables import read_tweets, read_user_snapshots, table_path


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.language_counts(read_tweets(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.counted_top_k(dist.language_counts(read_tweets(spark, data_dir)), "lang")


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.place_counts(read_tweets(spark, data_dir))


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.counted_top_k(dist.place_counts(read_tweets(spark, data_dir)), "place_name")


def language_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.language_by_place(read_tweets(spark, data_dir))


def most_replied_to(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.most_replied_to(read_tweets(spark, data_dir))


def top_reply_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.counted_top_k(dist.most_replied_to(read_tweets(spark, data_dir)), "in_reply_to_screen_name")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.mention_counts(read_tweets(spark, data_dir, spread=True))


def posts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.posts_per_author(read_tweets(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = dist.posts_per_author(read_tweets(spark, data_dir))
    order = [F.col("count").desc(), F.col("user_id_str").asc(), F.col("screen_name").asc()]
    return ranking.top_k(counts, order, 10).select("rank", "user_id_str", "screen_name", "count")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every tweet file of the folder and save it as the user_activity table."""
    posts = read_post_files(spark, table_path(data_dir, "tweets"))
    summary = users.user_activity_summary(posts)
    return write_result(summary, f"{new_state_dir(spark, 'user_activity')}/user_activity")


def user_activity_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_activity_page(users.user_activity_summary(read_tweets(spark, data_dir)))


def user_activity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_activity_preview(users.user_activity_summary(read_tweets(spark, data_dir)))


def posts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.posts_by_user(read_tweets(spark, data_dir), defaults.USER_NAME)


def user_posts_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_posts_head(read_tweets(spark, data_dir), defaults.USER_NAME, defaults.HEAD_ROWS)


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.renamed_accounts(read_tweets(spark, data_dir))


def language_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.language_shift(read_tweets(spark, data_dir))


def posts_with_author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.posts_with_author_profile(read_tweets(spark, data_dir), read_user_snapshots(spark, data_dir))


def author_automation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.author_automation_signals(read_tweets(spark, data_dir), read_user_snapshots(spark, data_dir))


def pseudonymised_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shareable copy of the posts under the secret in the setting `spark.chirpwork.secret`.

    Without that setting the copy is made under a well-known secret, which only suits trials.
    """
    secret = spark.conf.get(defaults.SECRET_SETTING, None) or defaults.TRIAL_SECRET
    return sharing.pseudonymised_posts(read_tweets(spark, data_dir), secret)


def author_home_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return homes.author_home_places(read_tweets(spark, data_dir), read_user_snapshots(spark, data_dir))
