"""Continuous jobs over a landing folder of tweet files.

Each job reads new Parquet files with the declared raw schema as they
arrive, processes them in micro-batches and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Results go
to a replay-safe batch table (see `log_table`); the `*_result` readers turn
that table into the job's answer.

`run_available` processes everything present and returns, which suits
scheduled runs; the same queries also run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from chirpwork.functions.parsing import engagement_count, post_time
from chirpwork.functions.text import hashtags_in_text
from chirpwork.operators import posts as post_ops
from chirpwork.operators import sentiment as sentiment_ops
from chirpwork.operators.filters import valid_engagement
from chirpwork.operators.users import first_post_key
from chirpwork.sources.posts_store import append_posts, stored_rows
from chirpwork.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA, schema_of
from chirpwork.streaming.log_table import latest_per_key, read_batches, write_batch


def tweet_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New tweet files of a landing folder as a stream, read with the raw schema."""
    reader = spark.readStream.schema(TWEET_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file present now, then stop; progress stays in `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _to_batches(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    return write


# Incremental ingest into a deduplicated posts table.


def ingest_posts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Add new posts to the stored posts table (see `sources.posts_store`).

    Rows without an id are dropped.  A batch that is written again after a
    crash adds copies, which readers and the next compaction drop.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_posts(post_ops.dedupe_posts(batch), table)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def posts_table(spark: SparkSession, table: str) -> DataFrame:
    """The posts table: one row per post id, the latest fetch over all batches."""
    return post_ops.dedupe_posts(stored_rows(spark, table).select(*TWEET_COLUMNS))


# Running counts kept in streaming state.


def hourly_volume_stream(stream: DataFrame) -> DataFrame:
    """Posts per hour of posting; no watermark, so late rows are always counted."""
    # Truncated as text, since date_trunc gives a time in the session's zone.
    hour = F.concat(F.substring("created_at", 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")
    timed = stream.select(F.when(post_time("created_at").isNotNull(), hour).alias("hour_start")).filter(F.col("hour_start").isNotNull())
    return timed.groupBy("hour_start").agg(F.count(F.lit(1)).alias("count"))


def hashtag_count_stream(stream: DataFrame) -> DataFrame:
    """Occurrences per hashtag in the fetched texts."""
    tags = stream.filter(F.col("text").isNotNull()).select(F.explode(hashtags_in_text("text")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def run_running_counts(counts: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a running aggregate, keyed by its first column: every batch writes the keys it changed."""
    writer = counts.writeStream.outputMode("update").foreachBatch(_to_batches(table))
    run_available(writer, checkpoint)


def running_counts_result(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The current value of every key of a running aggregate."""
    return latest_per_key(read_batches(spark, table, schema), keys)


def candidate_label_stream(stream: DataFrame, candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running rows and label counts per named candidate."""
    mentions = sentiment_ops.scored_mentions(stream, candidates, lexicon)
    lab = F.col("sentiment_label")
    return mentions.groupBy("entity").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(lab == F.lit("positive")).alias("positive"),
        F.count_if(lab == F.lit("neutral")).alias("neutral"),
        F.count_if(lab == F.lit("negative")).alias("negative"),
    )


CANDIDATE_COUNTS_SCHEMA = "entity string, posts bigint, positive bigint, neutral bigint, negative bigint"


def candidate_sentiment_result(spark: SparkSession, table: str, candidates: DataFrame) -> DataFrame:
    """Label percentages per candidate from the running counts; zeros for the never named."""
    counts = running_counts_result(spark, table, CANDIDATE_COUNTS_SCHEMA, ["entity"])
    j = candidates.select("entity").join(counts, "entity", "left")
    posts = F.coalesce("posts", F.lit(0)).cast("bigint")

    def pct(c: str) -> F.Column:
        return F.when(posts > 0, F.lit(100.0) * F.coalesce(c, F.lit(0)) / posts).otherwise(F.lit(0.0))

    return j.select("entity", posts.alias("posts"), *[pct(c).alias(c) for c in ("positive", "neutral", "negative")])


# Windowed counts that close after a lateness allowance.


def _utc_clock(instant: str) -> Column:
    """The UTC wall-clock time of an instant, whatever the session's zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")


def windowed_volume_stream(stream: DataFrame, lateness: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Posts per event-time window, emitted once the watermark passes the window's end.

    The watermark trails the latest post time seen by `lateness`; rows whose
    window has already closed are dropped, and the state of closed windows
    is released, so the state stays bounded however long the stream runs.
    """
    # Watermarks need instants: the wall-clock time is read as UTC here, and written as UTC below.
    event = F.when(post_time("created_at").isNotNull(), F.concat("created_at", F.lit("Z")).try_cast("timestamp"))
    timed = stream.select(event.alias("event_time")).filter(F.col("event_time").isNotNull())
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(
        _utc_clock("w.start").alias("hour_start"),
        _utc_clock("w.end").alias("hour_end"),
        "count",
    )


def run_closed_windows(windows: DataFrame, table: str, checkpoint: str) -> None:
    """Append each window once it closes."""
    writer = windows.writeStream.outputMode("append").foreachBatch(_to_batches(table))
    run_available(writer, checkpoint)


WINDOW_SCHEMA = "hour_start timestamp_ntz, hour_end timestamp_ntz, count bigint"


def closed_windows_result(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, WINDOW_SCHEMA).drop("batch_id")


# The user activity table kept current from new files.

USER_PARTIAL_SCHEMA = T.StructType(
    [
        *schema_of("user_id_str string, tweet_count bigint, max_retweet_count int, max_favorite_count int").fields,
        T.StructField(
            "first_key",
            schema_of("t_null boolean, t timestamp_ntz, id_null boolean, id bigint, text_null boolean, text string"),
        ),
    ]
)


def user_activity_partials(batch: DataFrame) -> DataFrame:
    """Per author in one batch: the mergeable parts of the activity summary."""
    kept = valid_engagement(batch)
    return kept.groupBy("user_id_str").agg(
        F.count("tweet_id").alias("tweet_count"),
        F.max(engagement_count("retweet_count")).alias("max_retweet_count"),
        F.max(engagement_count("favorite_count")).alias("max_favorite_count"),
        F.min(first_post_key()).alias("first_key"),
    )


def _merged_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id_str").agg(
        F.sum("tweet_count").alias("tweet_count"),
        F.max("max_retweet_count").alias("max_retweet_count"),
        F.max("max_favorite_count").alias("max_favorite_count"),
        F.min("first_key").alias("first_key"),
    )


def ingest_user_activity(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge the posts of new files into their authors' rows of the activity table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(user_activity_partials(batch), batch_id, table)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def user_activity_table(spark: SparkSession, table: str) -> DataFrame:
    """The user activity summary: authors' partials merged across all batches."""
    merged = _merged_partials(read_batches(spark, table, USER_PARTIAL_SCHEMA))
    return merged.select(
        "user_id_str",
        F.col("tweet_count").cast("bigint").alias("tweet_count"),
        "max_retweet_count",
        "max_favorite_count",
        F.col("first_key.text").alias("first_tweet_text"),
    )
