"""Readers for the crawler's tables.

A data folder holds one Parquet dataset per table, named `<table>.parquet`.
Readers return lazy DataFrames; the caller decides the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw tweet table as the crawler writes it: every field a string except
# the post id and the fetch time.
TWEET_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("user_id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("retweet_count", T.StringType()),
        T.StructField("favorite_count", T.StringType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("place_lat", T.StringType()),
        T.StructField("place_lon", T.StringType()),
        T.StructField("collected_at", T.TimestampNTZType()),
    ]
)
TWEET_COLUMNS = [f.name for f in TWEET_SCHEMA.fields]

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def schema_of(columns: str) -> T.StructType:
    """A schema from `name type, name type, ...` (types as in `_TYPES`)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


# The other tables, as the crawler and the annotation tool deliver them.
TABLE_SCHEMAS = {
    "tweets": TWEET_SCHEMA,
    "user_snapshots": schema_of(
        "user_id_str string, snapshot_at timestamp_ntz, screen_name string, display_name string, "
        "description string, location string, followers_count bigint, friends_count bigint, "
        "verified boolean, account_created_at timestamp_ntz"
    ),
    "sentiment_annotations": schema_of(
        "tweet_id bigint, annotator string, label string, annotated_at timestamp_ntz, note string"
    ),
    "hashtag_export_lines": schema_of("line string"),
    "themes": schema_of("priority int, theme string, keyword string"),
    "candidates": schema_of("entity string, aliases array<string>"),
    "lexicon": schema_of("token string, valence double"),
    "stop_words": schema_of("word string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """The tweet table; with `spread`, dealt over all cores when its files give fewer splits."""
    from chirpwork.operators.layout import spread_for_cpu

    df = read_table(spark, data_dir, "tweets")
    return spread_for_cpu(df) if spread else df


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "themes")


def read_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_snapshots")


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_annotations")


def read_hashtag_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hashtag_export_lines")
