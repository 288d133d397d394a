"""Small lookup tables as one value per query, behind a checked size bound.

A lexicon, a candidate list or a theme list is folded into a single map or
array by an aggregate and attached to every row as an uncorrelated scalar
subquery.  Spark computes that value once and ships it to the tasks with the
plan, so the large side is never shuffled or joined.  The value passes
through the Spark driver, so the table's row count is checked first; callers
take another path (a shuffle join) when it is larger than the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Largest lookup table folded into one value.  A 200,000-entry map of short
# words and doubles is a few MB, well under the broadcast limits of a cluster.
DEFAULT_MAX_LOOKUP_ROWS = 200_000


class LookupTooLarge(ValueError):
    """Raised when a table meant to be inlined exceeds its size bound."""


_checked: dict[tuple, bool] = {}


def fits_lookup(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> bool:
    """True when the table has at most `max_rows` rows.

    The count runs once per table plan, set of input files and size in bytes in
    a process; later queries over the same files reuse the answer, and files
    that were written anew are counted again.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), size, max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def lookup_value(df: DataFrame, aggregate: Column, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> Column:
    """The aggregate of a small table as a scalar-subquery column.

    Raises `LookupTooLarge` when the table is over the bound, so a caller
    never ships an unbounded value through the Spark driver.
    """
    if not fits_lookup(df, max_rows):
        raise LookupTooLarge(f"lookup table has more than {max_rows} rows")
    return df.agg(aggregate.alias("value")).scalar()
