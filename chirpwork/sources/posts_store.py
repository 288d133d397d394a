"""The stored posts table: plain Parquet folders by post date, appended to and compacted.

Deliveries are appended as they come, so a post fetched twice has two rows
until the next compaction, and readers that can't wait keep the latest of
them.  Appending the same delivery again therefore changes no result.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpwork.functions.parsing import post_date
from chirpwork.operators.posts import dedupe_posts
from chirpwork.operators.text import small_side
from chirpwork.sources.sinks import stored
from chirpwork.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA

STORE_SCHEMA = T.StructType([*TWEET_SCHEMA.fields, T.StructField("post_date", T.DateType())])
#: Rows taken out of the table for a compaction, and whether their post has several.
COLLECTED_SCHEMA = T.StructType([*STORE_SCHEMA.fields, T.StructField("repeated", T.BooleanType())])
#: What Spark's file source tells of each file of the table.
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary, post_date date"
COMPACTION_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), T.StructField("done", T.BooleanType())])

#: A date with several files is rewritten while they are smaller than this on average.
SMALL_FILE_BYTES = 8 << 20

#: Ids of posts with several rows that each task may hold, at most; of more, all rows are shuffled.
REPEATED_POSTS = 5_000_000


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at `path`, or an empty one where nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _by_date(rows: DataFrame):
    """A writer of one folder per post date; Spark makes few files of a small date and several of a large one."""
    return rows.hint("rebalance", "post_date").write.partitionBy("post_date")


def append_posts(posts: DataFrame, table: str) -> None:
    """Add a delivery of raw posts to the stored table at `table`.

    The rows stay in the tasks that hold them, each of which writes a file per
    date; the next compaction brings the files of a date together.
    """
    finish_compaction(posts.sparkSession, table)
    posts.select(*TWEET_COLUMNS, post_date().alias("post_date")).write.partitionBy("post_date").mode("append").parquet(table)


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the stored table with their post date; one per post id after a compaction."""
    return read_or_empty(spark, table, STORE_SCHEMA).filter(F.col("tweet_id").isNotNull())


def _files_by_date(spark: SparkSession, table: str) -> dict:
    """Number, mean size and last path of the files of each post date, from the folder listing; no file is opened."""
    if not read_or_empty(spark, table, STORE_SCHEMA).inputFiles():
        return {}
    files = spark.read.format("binaryFile").schema(FILE_COLUMNS).option("pathGlobFilter", "*.parquet").load(table)
    found = files.groupBy("post_date").agg(F.count(F.lit(1)).alias("files"), F.avg("length").alias("size"), F.max("path").alias("last"))
    # One row per date: at most some thousands.
    return {row.post_date: row for row in found.collect()}


def _overwrite_dates(rows: DataFrame, table: str) -> None:
    _by_date(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def _replace_dates(spark: SparkSession, folder: str, table: str) -> None:
    # Most posts have one row and need no comparison.
    rows = spark.read.schema(COLLECTED_SCHEMA).parquet(folder)
    latest = dedupe_posts(rows.filter("repeated").drop("repeated"))
    _overwrite_dates(rows.filter("repeated IS NOT TRUE").drop("repeated").unionByName(latest), table)
    spark.createDataFrame([(folder, True)], COMPACTION_SCHEMA).write.mode("append").parquet(f"{table}_compactions")


def finish_compaction(spark: SparkSession, table: str) -> None:
    """Carry out compactions that were stopped while they replaced dates."""
    begun = read_or_empty(spark, f"{table}_compactions", COMPACTION_SCHEMA)
    for row in begun.groupBy("folder").agg(F.bool_or("done").alias("done")).filter("NOT done").collect():
        _replace_dates(spark, row.folder, table)


def compact_posts(spark: SparkSession, table: str) -> None:
    """Leave one row per post, the latest fetch, in few files per post date.

    Only dates with outdated rows or with several small files are read and rewritten.
    Their rows are first stored beside the table, and the latest of them then take
    the place of the old ones.  If that is stopped halfway, the next append or compaction
    finishes it, so no row is lost.  Don't append meanwhile.
    """
    finish_compaction(spark, table)
    files = _files_by_date(spark, table)
    if not files:
        return
    # Post ids and dates alone tell which posts have several rows, and where.
    rows = spark.read.schema(STORE_SCHEMA).parquet(table).filter("tweet_id IS NOT NULL")
    versions = rows.select("tweet_id", F.struct("post_date").alias("date"))
    repeated = versions.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("rows"), F.collect_set("date").alias("dates")).filter("rows > 1")
    repeated = stored(repeated.select("tweet_id", "dates"))
    outdated = repeated.select(F.explode("dates").alias("date")).select("date.post_date").distinct().collect()
    changed = {row.post_date for row in outdated} | {d for d, f in files.items() if f.files > 1 and f.size < SMALL_FILE_BYTES}
    if not changed:
        return
    # Dates given as values let Spark pass over the folders of all others.
    undated = F.col("post_date").isNull() & F.lit(None in changed)
    touched = rows.filter(F.col("post_date").isin([d for d in changed if d is not None]) | undated)
    ids = small_side(repeated.select("tweet_id", F.lit(True).alias("repeated")), REPEATED_POSTS)
    marked = touched.join(ids, "tweet_id", "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    folder = f"{table}_compacted/{uuid.uuid4().hex}"
    marked.write.parquet(folder)
    spark.createDataFrame([(folder, False)], COMPACTION_SCHEMA).write.mode("append").parquet(f"{table}_compactions")
    _replace_dates(spark, folder, table)
    # Spark replaces only dates with rows.  One that lost all its posts gets an empty row, which readers pass over.
    now = _files_by_date(spark, table)
    left = [(*[None] * len(TWEET_COLUMNS), d) for d in changed if now[d].last == files[d].last]
    if left:
        _overwrite_dates(spark.createDataFrame(left, STORE_SCHEMA), table)
