"""Erasing accounts from stored tables, so that a stop midway loses nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpwork.operators.erasure import PostData, erase_accounts
from chirpwork.sources.posts_store import read_or_empty

LOG_SCHEMA = T.StructType([T.StructField("run", T.StringType()), T.StructField("done", T.BooleanType())])


def _replace_tables(spark: SparkSession, root: str, run: str) -> None:
    for table in PostData._fields:
        spark.read.parquet(f"{root}/erasure/{table}").write.mode("overwrite").parquet(f"{root}/{table}")
    spark.createDataFrame([(run, True)], LOG_SCHEMA).write.mode("append").parquet(f"{root}/erasure/log")


def finish_erasure(spark: SparkSession, root: str) -> None:
    """Carry out an erasure that was stopped while it replaced the tables."""
    begun = read_or_empty(spark, f"{root}/erasure/log", LOG_SCHEMA)
    for row in begun.groupBy("run").agg(F.bool_or("done").alias("done")).filter("NOT done").collect():
        _replace_tables(spark, root, row.run)


def erase_stored_accounts(spark: SparkSession, root: str, accounts: DataFrame) -> None:
    """Erase `accounts` (user_id_str) from the Parquet tables tweets, user_snapshots and sentiment_annotations in `root`.

    All remaining rows are first written to `root`/erasure and then take the
    tables' place.  A run that is stopped before that changes nothing, and one
    stopped later is finished by the next run or by `finish_erasure`.  Each run
    writes over the rows that the one before left there, so no erased row stays
    behind.  Don't write to the tables meanwhile.
    """
    finish_erasure(spark, root)
    data = PostData(*[spark.read.parquet(f"{root}/{table}") for table in PostData._fields])
    for table, rows in erase_accounts(data, accounts)._asdict().items():
        rows.write.mode("overwrite").parquet(f"{root}/erasure/{table}")
    run = uuid.uuid4().hex
    spark.createDataFrame([(run, False)], LOG_SCHEMA).write.mode("append").parquet(f"{root}/erasure/log")
    _replace_tables(spark, root, run)
