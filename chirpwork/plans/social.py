"""Ready-made reply-graph jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import communities, coordination, graph
from chirpwork.sources.tables import read_tweets


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reply_edges(read_tweets(spark, data_dir))


def reply_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reply_pagerank(graph.reply_edges(read_tweets(spark, data_dir)))


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reply_components(graph.reply_edges(read_tweets(spark, data_dir)))


def reply_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.reply_communities(graph.reply_edges(read_tweets(spark, data_dir)))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordination.coordinated_accounts(read_tweets(spark, data_dir))
