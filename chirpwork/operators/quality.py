"""Data-quality checks and engagement statistics of the raw tweet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import (
    MISSING_MARKER,
    POST_TIME_PATTERN,
    latitude,
    longitude,
    present,
    valid_count,
)


# The type rule of each checked column; other columns have none.
_RULES = {
    "retweet_count": lambda c: valid_count(c).isNull(),
    "favorite_count": lambda c: valid_count(c).isNull(),
    "created_at": lambda c: ~c.rlike(POST_TIME_PATTERN),
    "place_lat": lambda c: latitude(c).isNull(),
    "place_lon": lambda c: longitude(c).isNull(),
    "text": lambda c: F.trim(c) == F.lit(""),
}


def _invalid_rule(name: str) -> Column | None:
    """Values (neither NULL nor `NA`) that break the column's type rule, or None."""
    rule = _RULES.get(name)
    return rule(F.col(name)) if rule else None


def data_quality_report(posts: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact `NA` markers and values failing the column's rule.

    All counts come from one aggregate over the table, then turned into one
    row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    types = {f.name: f.dataType.simpleString() for f in posts.schema.fields}
    for name in posts.columns:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        is_na = c == F.lit(MISSING_MARKER) if types[name] == "string" else F.lit(False)
        aggs.append(F.count_if(is_na).alias(f"{name}__na"))
        rule = _invalid_rule(name)
        invalid = present(name) & rule if rule is not None else F.lit(False)
        aggs.append(F.count_if(invalid).alias(f"{name}__invalid"))
    one = posts.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"{name}__null").alias("null_count"),
            F.col(f"{name}__na").alias("na_count"),
            F.col(f"{name}__invalid").alias("invalid_count"),
        )
        for name in posts.columns
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def engagement_quantiles_by_language(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile retweet counts per language.

    `percentile_approx` keeps a fixed-size, mergeable sketch per language, so
    a language with a third of all rows still aggregates map-side; the rank
    error is at most 1/accuracy of the language's rows.
    """
    rt = valid_count("retweet_count")
    kept = posts.filter(present("lang")).select("lang", rt.alias("rt")).filter(F.col("rt").isNotNull())
    q = F.percentile_approx("rt", [0.5, 0.9, 0.99], accuracy)
    agg = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "lang",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
