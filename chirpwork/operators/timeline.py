"""Post volume over time: days, ISO weeks, months, hours, rolling windows, pages.

Buckets come from the post time read as UTC wall-clock time, so results do
not depend on the session time zone.  Weekly and monthly counts are rolled
up from the daily counts, so the three grains share one scan and one
shuffle of at most one row per day and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time
from chirpwork.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    as_date,
    date_range_condition,
    drop_incomplete,
    posts_on_day,
)
from chirpwork.operators.ranking import paginate
from chirpwork.sources.sinks import reliable_checkpoint
from chirpwork.operators.users import post_order


def dated_posts(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows whose post date is in [start, end], with `post_date` and `post_hour`."""
    t = post_time("created_at")
    return posts.filter(date_range_condition(start, end)).select(
        "*", F.to_date(t).alias("post_date"), F.hour(t).alias("post_hour")
    )


def daily_volume(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Posts per calendar day in the range; days without posts are absent."""
    d = dated_posts(posts, start, end)
    return d.groupBy(F.col("post_date").alias("created_at")).agg(F.count(F.lit(1)).alias("count"))


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll daily counts up to ISO week-numbering year and week."""
    d = F.col("created_at")
    return daily.groupBy(
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("year"),
        F.weekofyear(d).alias("week"),
    ).agg(F.sum("count").alias("count"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll daily counts up to calendar year and month."""
    d = F.col("created_at")
    return daily.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(F.sum("count").alias("count"))


def weekly_volume(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Posts per ISO week of the post date; edge weeks count only days in range."""
    return weekly_from_daily(daily_volume(posts, start, end))


def monthly_volume(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Posts per calendar month of the post date."""
    return monthly_from_daily(daily_volume(posts, start, end))


def daily_distinct_authors(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Posts and exact distinct non-NULL authors per day."""
    d = dated_posts(posts, start, end)
    return d.groupBy(F.col("post_date").alias("created_at")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id_str").alias("authors"),
    )


def approx_daily_distinct_authors(
    posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END, rsd: float = 0.01
) -> DataFrame:
    """Exact posts and a HyperLogLog++ estimate of distinct authors per day.

    The sketch has a fixed size per day whatever the number of authors and
    merges across tasks, so the cost does not grow with the distinct count.
    """
    d = dated_posts(posts, start, end)
    return d.groupBy(F.col("post_date").alias("created_at")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id_str", rsd).alias("authors_estimate"),
    )


def posts_by_hour_of_day(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Posts and distinct authors per UTC hour of the day, over the range."""
    d = dated_posts(posts, start, end)
    return d.groupBy(F.col("post_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("user_id_str").alias("authors"),
    )


def date_spine(spark, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every date of [start, end] as one `created_at` column."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("created_at"))


def rolling_7day_volume(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every date of the range with its count and trailing seven-day sum and mean.

    Each daily count is sent to the seven dates whose window holds it and
    summed there, so no window needs all days in one task.
    """
    start, end = as_date(start), as_date(end)
    daily = daily_volume(posts, start, end)
    offsets = daily.select("created_at", "count", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"))
    spread = offsets.select(F.date_add("created_at", F.col("_k")).alias("created_at"), "count")
    sums = spread.groupBy("created_at").agg(F.sum("count").alias("rolling_sum"))
    spine = date_spine(posts.sparkSession, start, end)
    span = F.least(F.lit(7), F.datediff(F.col("created_at"), F.lit(start)) + 1)
    return (
        spine.join(daily, "created_at", "left")
        .join(sums, "created_at", "left")
        .select(
            "created_at",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("rolling_sum", F.lit(0)).cast("bigint").alias("rolling_sum"),
        )
        .withColumn("rolling_avg", F.col("rolling_sum") / span)
    )


# The four views of a day's posts offered for browsing.
DAY_VIEWS = {
    "text": ["created_at", "text"],
    "hashtags": ["created_at", "hashtags"],
    "retweets": ["retweet_count"],
    "all": ["created_at", "text", "hashtags", "retweet_count"],
}


def day_view(rows: DataFrame, view: str = "all") -> DataFrame:
    """One of the browsing projections of a day's posts, raw strings as written."""
    if view not in DAY_VIEWS:
        raise ValueError(f"view must be one of {sorted(DAY_VIEWS)}")
    keep = [c for c in rows.columns if c == "position"]
    return rows.select(*keep, *DAY_VIEWS[view])


def day_page(posts: DataFrame, day, page: int = 1, size: int = 20, view: str = "all") -> DataFrame:
    """One page of a day's posts: time, text, hashtags and retweets as written.

    Rows are numbered in post order; rows with a NULL in a shown field are
    dropped after slicing, so a page may be short, and pages stay disjoint.
    """
    page_rows = paginate(posts_on_day(posts, day), post_order(), page, size)
    shown = day_view(page_rows, view)
    return drop_incomplete(shown, DAY_VIEWS[view])


def calendar_parts(c="created_at") -> list[Column]:
    """Date, `yyyy-MM-dd` text, ISO week-numbering year and week, and month of the post time."""
    d = F.to_date(post_time(c))
    return [
        d.alias("post_date"),
        F.date_format(d, "yyyy-MM-dd").alias("post_day"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        F.month(d).alias("month"),
    ]


def _catalog_table(spark, path: str) -> str:
    """A session catalog table over a stored daily-count folder, for partition overwrites."""
    import hashlib

    name = "daily_counts_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (count BIGINT, created_at DATE) "
        f"USING parquet PARTITIONED BY (created_at) LOCATION '{path}'"
    )
    spark.sql(f"REFRESH TABLE {name}")
    return name


def backfill_daily_volume(posts: DataFrame, dates, path: str) -> DataFrame:
    """Recompute the daily counts of `dates` and replace only those date partitions.

    Dates with posts are written with a dynamic partition overwrite; listed
    dates without posts have their partition overwritten with no rows.  Other
    dates stay as they are, and running the same dates again gives the same
    table.  Returns the stored table.
    """
    spark = posts.sparkSession
    days = sorted({as_date(d) for d in dates})
    if not days:
        raise ValueError("dates must not be empty")
    counts = reliable_checkpoint(
        posts.filter(date_range_condition(days[0], days[-1]))
        .withColumn("_d", F.to_date(post_time("created_at")))
        .filter(F.col("_d").isin(*days))
        .groupBy(F.col("_d").alias("created_at"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    counts.select("count", "created_at").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("created_at").parquet(path)
    written = {r[0] for r in counts.select("created_at").collect()}
    table = _catalog_table(spark, path)
    for d in days:
        if d not in written:
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION (created_at = DATE'{d.isoformat()}') "
                "SELECT CAST(NULL AS BIGINT) AS count WHERE false"
            )
    return spark.read.schema("count bigint, created_at date").parquet(path).select("created_at", "count")
