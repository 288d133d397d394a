"""Parsing the outside `hashtag,count` text export into typed rows.

Malformed lines are not fatal: they are set aside with their raw text and a
reason, so one bad line never blocks a load of millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.text import WHITESPACE_RUN_PATTERN

_EDGE_WHITESPACE = f"^{WHITESPACE_RUN_PATTERN}|{WHITESPACE_RUN_PATTERN}$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def trim_whitespace(c: Column) -> Column:
    """Remove Unicode whitespace, carriage returns included, from both ends."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every non-empty line with its parse: hashtag, count and a reject reason.

    `reason` is NULL for a valid line.
    """
    t = trim_whitespace(F.col(line_col))
    parts = F.split(t, ",", -1)
    left = trim_whitespace(F.get(parts, 0))
    right = trim_whitespace(F.get(parts, 1))
    count = F.when(right.rlike(_SIGNED_DIGITS), right.try_cast("bigint"))
    reason = (
        F.when(F.size(parts) != 2, F.lit("comma_count"))
        .when(left == F.lit(""), F.lit("empty_hashtag"))
        .when(count.isNull(), F.lit("bad_count"))
    )
    return lines.filter(t != F.lit("")).select(
        F.col(line_col).alias("raw_line"),
        F.when(reason.isNull(), left).alias("hashtag"),
        F.when(reason.isNull(), count).alias("count"),
        reason.alias("reason"),
    )


def valid_export_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: hashtag as written and its count."""
    return parsed.filter(F.col("reason").isNull()).select("hashtag", "count")


def rejected_export_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their raw text and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(F.col("raw_line").alias("line"), "reason")


def read_hashtag_export(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Valid `hashtag,count` rows; malformed lines go to a new folder `quarantine_path` if given."""
    parsed = parse_export_lines(lines)
    if quarantine_path is not None:
        rejected_export_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    return valid_export_rows(parsed)
