"""Column expressions that turn the raw crawler strings into typed values.

Every rule here is ANSI-safe: malformed input becomes NULL instead of raising,
so a single junk value never fails a job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column

# The only accepted form of a post time, read as UTC wall-clock time.
POST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A count: optional sign, digits, optionally a dot and more digits.  Group 1 is
# the integer part, which is the value.
COUNT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"

# The same, where the dot may also stand at the end.
OPEN_COUNT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# A decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# The crawler's spelling of a missing value, next to NULL.
MISSING_MARKER = "NA"


def post_time(c="created_at") -> Column:
    """Post time as TIMESTAMP_NTZ, or NULL when not exactly yyyy-MM-dd HH:mm:ss.

    The regex fixes the form; the cast rejects impossible calendar values.
    A wall-clock type keeps the value independent of the session time zone.
    """
    c = as_column(c)
    return F.when(c.rlike(POST_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def post_date(c="created_at") -> Column:
    """Calendar date of the post time, NULL when the time is unusable."""
    return F.to_date(post_time(c))


def valid_count(c) -> Column:
    """Integer part of a count string, NULL unless it is valid and fits an int.

    `' 12 '` gives 12, `'12.7'` gives 12, `'-3'` gives -3; `NA`, `1e3` and
    `3000000000` give NULL.
    """
    c = as_column(c)
    return F.regexp_extract(F.trim(c), COUNT_PATTERN, 1).try_cast("int")


def engagement_count(c) -> Column:
    """`valid_count` for the activity summaries, which also read `'12.'` as 12."""
    return F.regexp_extract(F.trim(as_column(c)), OPEN_COUNT_PATTERN, 1).try_cast("int")


def parse_decimal(c) -> Column:
    """Trimmed string read as a finite double, else NULL (`NaN`, `inf`, `1e400`)."""
    c = as_column(c)
    t = F.trim(c)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, v)


def latitude(c="place_lat") -> Column:
    """Latitude in degrees, NULL unless finite and within [-90, 90]."""
    v = parse_decimal(c)
    return F.when(v.between(-90.0, 90.0), v)


def longitude(c="place_lon") -> Column:
    """Longitude in degrees, NULL unless finite and within [-180, 180]."""
    v = parse_decimal(c)
    return F.when(v.between(-180.0, 180.0), v)


def present(c) -> Column:
    """True when the value is neither NULL nor the exact missing marker `NA`."""
    c = as_column(c)
    return c.isNotNull() & (c != F.lit(MISSING_MARKER))


def na_to_null(c) -> Column:
    """The value, with the exact missing marker `NA` turned into NULL."""
    c = as_column(c)
    return F.when(c != F.lit(MISSING_MARKER), c)


def split_hashtag_field(c="hashtags") -> Column:
    """The space-separated hashtags field as an array; empty when NULL or `NA`."""
    c = as_column(c)
    parts = F.filter(F.split(c, " "), lambda p: p != F.lit(""))
    return F.when(present(c), parts).otherwise(F.array().cast("array<string>"))
