"""Ready-made geography jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators import geo
from chirpwork.sources.tables import read_tweets


def geo_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_point_counts(read_tweets(spark, data_dir))


def geo_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_center(geo.geo_point_counts(read_tweets(spark, data_dir)))


def geo_hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_hex_density(geo.geo_point_counts(read_tweets(spark, data_dir)))


def invalid_coordinates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.invalid_coordinates_report(read_tweets(spark, data_dir))
