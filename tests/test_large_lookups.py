"""Keyword tables over the size bound give the same rows as small ones."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chirpwork.functions.lookup import fits_lookup
from chirpwork.operators import hashtags, sentiment
from chirpwork.sources import tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_mentions_are_the_same_for_any_number_of_candidates(spark):
    folder = data_dir("0.001")
    tweets, candidates = tables.read_tweets(spark, folder), tables.read_candidates(spark, folder)
    odd = spark.createDataFrame([("Odd", ["the", "th", None, "t", "the"]), ("None", [])], candidates.schema)
    both = candidates.union(odd)
    small = sentiment.entity_mentions(tweets, both, ["tweet_id", "collected_at"])
    large = sentiment.entity_mentions(tweets, both, ["tweet_id", "collected_at"], max_rows=1)
    assert small.filter("entity = 'Odd'").count() > 0
    assert_same_rows(large.collect(), small.collect())


def test_scores_and_pairs_are_the_same_for_any_number_of_candidates(spark):
    folder = data_dir("0.001")
    tweets, candidates = tables.read_tweets(spark, folder), tables.read_candidates(spark, folder)
    lexicon = tables.read_lexicon(spark, folder)
    small, large = (
        sentiment.scored_mentions(tweets, candidates, lexicon, ["tweet_id"], max_rows=n).collect() for n in (1000, 1)
    )
    assert_same_rows(large, small)
    small, large = (sentiment.candidate_cooccurrence(tweets, candidates, max_rows=n).collect() for n in (1000, 1))
    assert small
    assert_same_rows(large, small)


def test_themes_are_the_same_for_any_number_of_keywords(spark):
    folder = data_dir("0.001")
    tags = hashtags.hashtag_counts(tables.read_tweets(spark, folder))
    themes = tables.read_themes(spark, folder)
    more = spark.createDataFrame([(9, "any", "e"), (8, "some", "a")], "priority int, theme string, keyword string")
    rules = themes.select("priority", "theme", "keyword").union(more)
    rows = tags.union(spark.createDataFrame([(None, 1), ("", 2)], "hashtag string, count bigint"))
    small, large = (hashtags.with_theme(rows, rules, max_rows=n).select("hashtag", "count", "theme") for n in (1000, 1))
    assert small.filter(F.col("theme").isNotNull()).count() > 0
    assert_same_rows(large.collect(), small.collect())


def test_scores_are_the_same_for_any_size_of_lexicon(spark):
    folder = data_dir("0.001")
    tweets, lexicon = tables.read_tweets(spark, folder), tables.read_lexicon(spark, folder)
    for score in (sentiment.score_posts, sentiment.rule_based_sentiment):
        small, large = (
            score(tweets, lexicon, max_lexicon_rows=n).select("tweet_id", "collected_at", "sentiment", "sentiment_label")
            for n in (1000, 1)
        )
        assert small.filter("sentiment <> 0").count() > 0
        assert_same_rows(large.collect(), small.collect())


def test_a_table_that_grew_in_the_same_file_is_counted_again(spark, scratch_dir):
    path = f"{scratch_dir}/words.parquet"
    for rows in (10, 1000):
        pq.write_table(pa.table({"word": [str(i) for i in range(rows)]}), path)
        assert fits_lookup(spark.read.parquet(path), 100) == (rows == 10)
