"""An append-only table of micro-batch outputs that tolerates replays.

Every micro-batch writes its rows into the partition of its batch id with a
dynamic partition overwrite.  If a run stops after writing a batch but
before the stream checkpoint commits it, the restarted query replays that
batch and overwrites the same partition, so nothing is counted twice.
Readers combine the batches: the latest value per key, or a merge of
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpwork.sources.posts_store import read_or_empty
from chirpwork.sources.tables import schema_of

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as the partition of its batch id."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """All written batches; an empty table of `schema` plus batch_id before the first."""
    if isinstance(schema, str):
        schema = schema_of(schema)
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return read_or_empty(spark, path, full)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the newest batch (update-mode outputs)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
