"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.sources.sinks import reliable_checkpoint

#: Rows of a lookup table that are still sent whole to every executor (a few MB of keys and numbers).
BROADCAST_ROWS = 50_000


def lookup_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store a small aggregate and mark it for broadcast if its row count allows that.

    Above `max_rows` the plain table is returned; the join then shuffles, and
    Spark splits skewed partitions.  Both ways give the same rows.
    """
    stored = reliable_checkpoint(table)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a worker holds few texts as Python strings at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


ship_with_tasks(__name__)
