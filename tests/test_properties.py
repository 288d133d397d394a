"""Laws that hold for any input: layout independence, shares, single scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chirpwork.operators import distributions, hashtags, posts, sentiment, timeline, users
from chirpwork.sources.tables import read_candidates, read_lexicon, read_tweets
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

OPERATORS = {
    "daily_volume": lambda df, spark: timeline.daily_volume(df),
    "user_activity_summary": lambda df, spark: users.user_activity_summary(df),
    "hashtag_counts": lambda df, spark: hashtags.hashtag_counts(df),
    "dedupe_posts": lambda df, spark: posts.dedupe_posts(df),
    "posts_per_author": lambda df, spark: distributions.posts_per_author(df),
    "sentiment_by_candidate": lambda df, spark: sentiment.sentiment_by_candidate(
        df, read_candidates(spark, data_dir("0.001")), read_lexicon(spark, data_dir("0.001"))
    ),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_repartitioning_changes_no_result(spark, name):
    df = read_tweets(spark, data_dir("0.001"))
    build = OPERATORS[name]
    one = build(df, spark).collect()
    shuffled = build(df.repartition(7, F.rand(seed=3)), spark).collect()
    assert_same_rows(shuffled, one, name)


def test_label_shares_sum_to_one_hundred(spark):
    df = read_tweets(spark, data_dir("0.01"))
    got = sentiment.sentiment_by_candidate(df, read_candidates(spark, data_dir("0.01")), read_lexicon(spark, data_dir("0.01")))
    for r in got.collect():
        if r.posts:
            assert r.positive + r.neutral + r.negative == pytest.approx(100.0)
        else:
            assert (r.positive, r.neutral, r.negative) == (0.0, 0.0, 0.0)


def scans_of(df, table: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count(f"{table}.parquet")


def test_candidate_sentiment_scans_the_posts_once_for_any_number_of_candidates(spark):
    folder = data_dir("0.001")
    df = read_tweets(spark, folder)
    lex = read_lexicon(spark, folder)
    few = spark.createDataFrame([("A B", ["a b", "b"])], "entity string, aliases array<string>")
    many = spark.createDataFrame(
        [(f"N{i} S{i}", [f"n{i} s{i}", f"s{i}"]) for i in range(200)], "entity string, aliases array<string>"
    )
    assert scans_of(sentiment.sentiment_by_candidate(df, few, lex), "tweets") == 1
    assert scans_of(sentiment.sentiment_by_candidate(df, many, lex), "tweets") == 1


def test_small_tables_are_broadcast(spark):
    folder = data_dir("0.001")
    from chirpwork.operators import text
    from chirpwork.sources.tables import read_stop_words

    plan = text.word_frequencies(read_tweets(spark, folder), ["a"], read_stop_words(spark, folder))
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString() or "Broadcast" in (
        plan._jdf.queryExecution().toString()
    )
