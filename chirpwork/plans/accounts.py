"""Ready-made account-profile jobs over a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpwork.operators import accounts
from chirpwork.sources.sinks import new_state_dir
from chirpwork.sources.tables import read_user_snapshots


#: Folders that a stored accounts table is dealt over by the hash of the account id.
BUCKETS = 16


def merge_snapshots(new: DataFrame, table: str, build: Callable) -> DataFrame:
    """Merge new snapshots into the stored result at `table` and return it.

    Snapshots are kept beside the result, since a late one can change an
    account's past.  Only buckets with new snapshots are built again, and
    Spark replaces just their folders.  Repeating a delivery changes no row,
    and it also mends a result whose replacement was stopped.
    """
    spark = new.sparkSession
    bucket = F.pmod(F.xxhash64("user_id_str"), F.lit(BUCKETS)).cast("int")
    given = new.withColumn("bucket", bucket)
    given.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{table}/snapshots")
    seen = spark.read.schema(given.schema).parquet(f"{table}/snapshots")
    touched = [r.bucket for r in given.select("bucket").distinct().collect()]
    built = build(seen.filter(F.col("bucket").isin(touched)).drop("bucket"))
    writer = built.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
    writer.option("partitionOverwriteMode", "dynamic").parquet(f"{table}/result")
    return spark.read.schema(built.schema).parquet(f"{table}/result").select(*built.columns)


def current_accounts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the folder's snapshots into the accounts table at `table`; without it, into a new one."""
    table = table or f"{new_state_dir(spark, 'accounts')}/current_accounts"
    snapshots = read_user_snapshots(spark, data_dir)
    return merge_snapshots(snapshots, table, accounts.current_accounts)


def account_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the folder's snapshots into the history at `table`; without it, into a new one."""
    table = table or f"{new_state_dir(spark, 'accounts')}/account_history"
    snapshots = read_user_snapshots(spark, data_dir)
    return merge_snapshots(snapshots, table, accounts.account_history)


def account_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_growth(read_user_snapshots(spark, data_dir))
