"""Refreshing the dashboard's numbers over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.operators.dashboard import dashboard_charts
from chirpwork.plans import defaults
from chirpwork.sources.hashtag_export import read_hashtag_export
from chirpwork.sources.sinks import new_state_dir, write_result
from chirpwork.sources.tables import (
    read_candidates,
    read_hashtag_export_lines,
    read_lexicon,
    read_themes,
    read_tweets,
)


def dashboard_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Compute all charts and replace the stored table at `table` by them; without it, write a new one."""
    charts = dashboard_charts(
        read_tweets(spark, data_dir, spread=True),
        read_hashtag_export(read_hashtag_export_lines(spark, data_dir)),
        read_themes(spark, data_dir),
        read_candidates(spark, data_dir),
        read_lexicon(spark, data_dir),
        defaults.START,
        defaults.END,
    )
    return write_result(charts, table or f"{new_state_dir(spark, 'dashboard')}/charts")
