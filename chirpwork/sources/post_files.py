"""Reading a folder of tweet files as one table, with checks that fail early."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chirpwork.sources.tables import TWEET_SCHEMA

# Columns that tweet files must have.
REQUIRED_TWEET_COLUMNS = tuple(TWEET_SCHEMA.fieldNames())


class InputError(ValueError):
    """The input folder is missing, empty or lacks a required column."""


def check_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InputError(f"input lacks required columns: {', '.join(missing)}")
    return df


def read_post_files(
    spark: SparkSession,
    folder: str,
    required: Iterable[str] = REQUIRED_TWEET_COLUMNS,
    schema: T.StructType | None = None,
) -> DataFrame:
    """All Parquet files directly inside `folder` (or one Parquet path) as one table.

    A missing path, a folder without Parquet files and a missing required
    column raise `InputError`; the session stays usable.  With `schema`, the
    files are read with that declared schema instead of their footers.
    """
    try:
        found = spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
    except AnalysisException as exc:
        raise InputError(f"cannot read tweet files at {folder}: {exc.getMessage()}") from exc
    if not found.inputFiles():
        raise InputError(f"no Parquet files at {folder}")
    check_columns(found, required)
    if schema is None:
        return found
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)


def read_post_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The whole folder as a dataset, whatever the file names, with partition discovery."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        raise InputError(f"cannot read dataset at {folder}: {exc.getMessage()}") from exc


def read_typed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet files read with the declared raw schema (no footer inference)."""
    return read_post_files(spark, folder, required=REQUIRED_TWEET_COLUMNS, schema=TWEET_SCHEMA)
