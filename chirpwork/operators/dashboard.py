"""The numbers behind every chart of a dashboard, as rows of one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time, present
from chirpwork.functions.sentiment import LABELS
from chirpwork.functions.text import hashtags_in_text
from chirpwork.operators.filters import DEFAULT_END, DEFAULT_START, date_range_condition
from chirpwork.operators.hashtags import theme_share
from chirpwork.operators.ranking import top_k_per_group
from chirpwork.operators.sentiment import sentiment_by_candidate
from chirpwork.operators.timeline import monthly_from_daily, weekly_from_daily
from chirpwork.sources.sinks import reliable_checkpoint

TOP_CHARTS = ["languages", "places", "replied_to", "authors", "hashtags"]


def _bar(chart: str, key: Column, label: Column) -> Column:
    return F.struct(F.lit(chart).alias("chart"), key.cast("string").alias("key"), label.cast("string").alias("label"))


def chart_counts(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(chart, key, label, count) of every counted chart, from one scan: a post adds one to each bar it belongs to.

    Authors are counted by id and screen name, all others by their label alone.
    """
    none = F.lit(None)

    def plain(chart: str, column: str) -> Column:
        return F.when(present(column), _bar(chart, none, F.col(column)))

    author = F.col("user_id_str").isNotNull() & F.col("screen_name").isNotNull()
    single = F.array(
        plain("languages", "lang"),
        plain("places", "place_name"),
        plain("replied_to", "in_reply_to_screen_name"),
        F.when(author, _bar("authors", F.col("user_id_str"), F.col("screen_name"))),
        F.when(date_range_condition(start, end), _bar("days", none, F.to_date(post_time()))),
    )
    tags = F.transform(F.coalesce(hashtags_in_text("text"), F.array()), lambda t: _bar("hashtags", none, t))
    bars = posts.select(F.explode(F.array_compact(F.concat(single, tags))).alias("b"))
    return bars.groupBy("b.chart", "b.key", "b.label").agg(F.count(F.lit(1)).alias("count"))


def _in_order(rows: DataFrame, chart: str, order: list[Column], label: Column, value: str, series: str) -> DataFrame:
    """Chart rows with positions from 1; only for charts of few points."""
    return rows.select(
        F.lit(chart).alias("chart"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.lit(series).alias("series"),
        label.alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def dashboard_charts(
    posts: DataFrame,
    export_rows: DataFrame,
    themes: DataFrame,
    candidates: DataFrame,
    lexicon: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    k: int = 10,
) -> DataFrame:
    """One row per bar, slice or point of each chart: chart, position, series, label and value.

    The posts are read twice: once for all counts, and once for the
    candidates' sentiment.  A chart without data has no rows.
    """
    counts = reliable_checkpoint(chart_counts(posts, start, end))
    ranked = top_k_per_group(
        counts.filter(F.col("chart").isin(TOP_CHARTS)), ["chart"], [F.col("count").desc(), F.col("key"), F.col("label")], k
    )
    top = ranked.select("chart", F.col("rank").alias("position"), F.lit("count").alias("series"), "label", F.col("count").cast("double").alias("value"))

    daily = counts.filter("chart = 'days'").select(F.col("label").cast("date").alias("created_at"), "count")
    week = F.format_string("%04d-W%02d", "year", "week")
    month = F.format_string("%04d-%02d", "year", "month")
    charts = [
        _in_order(daily, "days", [F.col("created_at")], F.col("created_at").cast("string"), "count", "count"),
        _in_order(weekly_from_daily(daily), "weeks", [F.col("year"), F.col("week")], week, "count", "count"),
        _in_order(monthly_from_daily(daily), "months", [F.col("year"), F.col("month")], month, "count", "count"),
        _in_order(theme_share(export_rows, themes), "themes", [F.col("share").desc(), F.col("theme")], F.col("theme"), "share", "share"),
    ]
    shares = F.explode(F.array(*[F.struct(F.lit(v).alias("series"), F.col(v).alias("value")) for v in LABELS])).alias("s")
    by_candidate = sentiment_by_candidate(posts, candidates, lexicon)
    placed = by_candidate.withColumn("position", F.row_number().over(Window.orderBy("entity")))
    charts.append(
        placed.select("entity", "position", shares).select(F.lit("candidates").alias("chart"), "position", "s.series", F.col("entity").alias("label"), "s.value")
    )
    for chart in charts:
        top = top.unionByName(chart)
    return top
