"""Writing results and finding a shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at `path` with the whole result, then read it back.

    This is the user activity job's output contract: the table always holds
    the latest full summary.  Point it only at that job's own table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It comes from `spark.checkpoint.dir`; jobs that keep state need it set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared state root, unique to one run of a job."""
    return f"{state_root(spark)}/chirpwork/{job}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage.

    The folder is the one the session names in spark.checkpoint.dir; a lost
    executor then recomputes from the checkpoint, not from the start.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a table of its own in the shared state folder and read it back.

    Like a checkpoint, but Spark then plans with the size of the files.  After a
    checkpoint it goes on with its estimate, and in long loops of joins these
    estimates multiply until planning takes longer than the work.
    """
    path = new_state_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
