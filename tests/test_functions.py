"""Column rules on small hand-made values: counts, times, coordinates, text, hashtags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chirpwork.functions.parsing import engagement_count, latitude, parse_decimal, post_time, present, split_hashtag_field, valid_count
from chirpwork.functions.sentiment import normalise_annotation_label, sentiment_label
from chirpwork.functions.text import clean_text, hashtags_in_text, lexicon_tokens


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_valid_count(spark):
    got = one_column(spark, ["12.7", "-3", "1e3", "NA", "3000000000", " 12 ", None, "+5", "12.", "007"], valid_count)
    assert got == [12, -3, None, None, None, 12, None, 5, None, 7]


def test_post_time_accepts_only_the_exact_form(spark):
    got = one_column(
        spark,
        ["2020-10-05 00:03:52", "NA", "", "Mon Oct 05 00:03:52 +0000 2020", "2020-02-30 10:00:00", "2020-10-05T00:03:52"],
        post_time,
    )
    assert got == [dt.datetime(2020, 10, 5, 0, 3, 52), None, None, None, None, None]


def test_parse_decimal_and_latitude(spark):
    values = ["28.25", " -116.5 ", "NA", "north", "", "NaN", "inf", "-", "1e400", "95.0", "1e2"]
    assert one_column(spark, values, parse_decimal) == [28.25, -116.5, None, None, None, None, None, None, None, 95.0, 100.0]
    assert one_column(spark, values, latitude) == [28.25, None, None, None, None, None, None, None, None, None, None]


def test_present_keeps_lower_case_na_and_empty(spark):
    assert one_column(spark, ["NA", "na", "", None, "x"], present) == [False, True, True, False, True]


def test_split_hashtag_field(spark):
    got = one_column(spark, ["vote  Election2020", "NA", None], split_hashtag_field)
    assert got == [["vote", "Election2020"], [], []]


def test_clean_text(spark):
    values = ["a&amp;b", "&#39;", "a b", "  x\n\ty  ", None, "caf&eacute; &gt;&gt; ok"]
    got = one_column(spark, values, clean_text)
    assert got == ["ab", "&#39;", "a b", "x y", None, "caf ok"]
    again = one_column(spark, got, clean_text)
    assert again == got


def test_hashtags_in_text(spark):
    got = one_column(spark, ["#Vote, #1 &#39; a#b #été #x#y", "##b and #_ok", None], hashtags_in_text)
    assert got == [["#vote", "#1", "#été", "#x"], ["#b", "#_ok"], None]


def test_lexicon_tokens(spark):
    got = one_column(spark, ["  GOOD!!  'great' terrible!"], lexicon_tokens)
    assert got == [["", "good", "great", "terrible"]]


def test_sentiment_label_bounds_are_strict(spark):
    got = one_column(spark, [0.05, -0.05, 0.0501, -0.0501, 0.0], sentiment_label, "double")
    assert got == ["neutral", "neutral", "positive", "negative", "neutral"]


def test_annotation_labels(spark):
    got = one_column(spark, ["Positive", " negative", "pos", "NEU", "meh", None], normalise_annotation_label)
    assert got == ["positive", "negative", "positive", "neutral", None, None]


def test_activity_counts_may_end_with_a_dot(spark):
    assert one_column(spark, ["12.", "12.7", "-3", ".5", "1e3", " 7. ", None], engagement_count) == [12, 12, -3, None, None, 7, None]
