"""Document boundaries and token counts of flat token files that have no index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks

#: Tokens of a block, which is searched at once.
BLOCK_TOKENS = 1 << 20


def scan_token_files(
    spark: SparkSession, path: str, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The documents in the token files under `path`: file, document, start, tokens, closed.

    A file holds token ids of `token_type` one after another, with `end_id`
    after each document.  Each block is searched on its own.  A running count
    and maximum over the blocks of a file then tell how many documents ended
    before a block and where the last one did, which joins documents that
    cross blocks.

    `document` counts from 0 in each file; `start` and `tokens` leave out the end
    ids.  Tokens after the last end id are a document that is not `closed`.  Two
    end ids in a row enclose an empty document.  An empty file has none.
    Spark reads a file as one value, so a file may have up to 2 GB.
    """
    width = np.dtype(token_type).itemsize
    step = block_tokens * width
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks = files.select(
        F.col("path").alias("file"),
        "length",
        "content",
        F.explode(F.expr(f"sequence(0L, length - 1, {step}L)")).alias("at"),
    ).select("file", "length", "at", F.expr(f"substring(content, cast(at + 1 as int), {step})").alias("data"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column(3)[i].as_buffer(), token_type)
                ends = np.flatnonzero(ids == end_id) + batch.column(2)[i].as_py() // width
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), batch.column(2).slice(i, 1)]
                    + [pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "length", "at", "ends"],
                )

    found = blocks.mapInArrow(search, "file string, length long, at long, ends array<long>")
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("at") + step >= F.col("length")
    size = F.expr(f"length div {width}")
    stitched = found.select(
        "file",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        "ends",
        F.when(last, size).alias("size"),
    )
    marks = stitched.select(
        "file",
        "number",
        "size",
        F.concat(F.array("previous"), "ends", F.when(F.col("size").isNull(), F.expr("array()")).otherwise(F.array("size"))).alias("marks"),
    )
    documents = marks.select("file", "number", "size", "marks", F.posexplode(F.slice("marks", 2, F.size("marks"))).alias("i", "end"))
    start = F.element_at("marks", F.col("i") + 1) + 1
    closed = ~F.coalesce(F.col("end") == F.col("size"), F.lit(False))
    return documents.select(
        "file", (F.col("number") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"), closed.alias("closed")
    ).filter("closed or tokens > 0")


ship_with_tasks(__name__)
