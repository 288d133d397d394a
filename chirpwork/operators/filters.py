"""Row filters over the raw tweet table.

Each keeps every column unchanged and every kept row, repeated rows included.
Date filters add a plain string range on `created_at` next to the exact
parse, so Parquet row groups outside the range are skipped at the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import engagement_count, post_time, present

DEFAULT_START = dt.date(2020, 10, 1)
DEFAULT_END = dt.date(2020, 10, 31)


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of `cols`; the string `NA` is kept."""
    return df.na.drop("any", subset=list(cols))


def drop_missing_marker(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose `col` is NULL or exactly `NA` (case-sensitive)."""
    return df.filter(present(col))


def valid_engagement(df: DataFrame) -> DataFrame:
    """Rows whose retweet and favourite counts are both valid 32-bit counts."""
    return df.filter(engagement_count("retweet_count").isNotNull() & engagement_count("favorite_count").isNotNull())


def _require(values: Sequence[str], what: str) -> list[str]:
    values = list(values)
    if not values:
        raise ValueError(f"{what} must not be empty")
    return values


def keyword_condition(keywords: Sequence[str], text: str = "text") -> Column:
    """Lower-cased text contains the lower-cased form of any keyword."""
    keywords = _require(keywords, "keywords")
    lowered = F.lower(F.col(text))
    cond = None
    for k in keywords:
        c = F.contains(lowered, F.lower(F.lit(k)))
        cond = c if cond is None else cond | c
    return F.col(text).isNotNull() & cond


def pattern_condition(patterns: Sequence[str], text: str = "text") -> Column:
    """Text contains a match of any regular expression, ASCII case ignored."""
    patterns = _require(patterns, "patterns")
    cond = None
    for p in patterns:
        c = F.col(text).rlike(f"(?i){p}")
        cond = c if cond is None else cond | c
    return F.col(text).isNotNull() & cond


def match_keywords(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rows whose text contains any literal keyword, ignoring case, no word boundaries."""
    return df.filter(keyword_condition(keywords))


def match_patterns(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Rows whose text matches any unescaped Java regular expression, ASCII case ignored."""
    return df.filter(pattern_condition(patterns))


def posts_by_user(df: DataFrame, name: str = "") -> DataFrame:
    """Rows with a real screen name containing `name` (trimmed, case ignored)."""
    needle = name.strip(" ")
    out = df.filter(present("screen_name"))
    if needle:
        out = out.filter(F.contains(F.lower(F.col("screen_name")), F.lower(F.lit(needle))))
    return out


def _time_range(start: dt.datetime, stop: dt.datetime) -> Column:
    """Post time in [start, stop), with a pushable string range on created_at."""
    fmt = "%Y-%m-%d %H:%M:%S"
    lo, hi = start.strftime(fmt), stop.strftime(fmt)
    raw = F.col("created_at")
    pushed = (raw >= F.lit(lo)) & (raw < F.lit(hi))
    t = post_time("created_at")
    exact = (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))
    return pushed & exact


def date_range_condition(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """Post date within [start, end], both ends included."""
    start, end = as_date(start), as_date(end)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return _time_range(lo, hi)


def posts_between(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows whose post date lies in [start, end], with `post_date` added."""
    return df.filter(date_range_condition(start, end)).withColumn("post_date", F.to_date(post_time("created_at")))


def posts_on_day(df: DataFrame, day) -> DataFrame:
    """Rows posted on one calendar day, with `created_at_str` (yyyy-MM-dd) added."""
    day = as_date(day)
    out = df.filter(date_range_condition(day, day))
    return out.withColumn("created_at_str", F.date_format(post_time("created_at"), "yyyy-MM-dd"))


def match_counts(df: DataFrame, condition: Column) -> DataFrame:
    """Rows before and after a filter, in one pass: (total, matched)."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(condition).alias("matched"))
