"""Values at the edge of the parsing, cleaning and lookup rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from chirpwork.functions.parsing import parse_decimal, post_time, valid_count
from chirpwork.functions.text import clean_text
from chirpwork.operators.sentiment import entity_aliases, rule_based_sentiment, score_posts
from tests.rows import tweets


def column(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.x for r in df.select("i", expression.alias("x")).orderBy("i").collect()]


def test_a_final_newline_is_no_part_of_a_value(spark):
    assert column(spark, ["12", "12\n"], valid_count("v")) == [12, None]
    assert column(spark, ["1.5", "1.5\n"], parse_decimal("v")) == [1.5, None]
    times = column(spark, ["2020-10-05 00:03:52", "2020-10-05 00:03:52\n"], post_time("v"))
    assert times[0] is not None and times[1] is None


def test_cleaning_twice_changes_nothing(spark):
    # Made-up texts in which deleting an entity completes another one.
    texts = ["&&amp;lt;", "a &&&amp;lt;gt; b", "&amp;;", "x &#39; y", ";;;", None]
    once = column(spark, texts, clean_text("v"))
    assert once == column(spark, once, clean_text("v")) and once[:2] == ["", "a b"]


def test_aliases_of_names_with_outer_spaces(spark):
    names = spark.createDataFrame([("Cher ",), (" Lena  Port",), ("Bo",)], "entity string")
    got = {r.entity: r.aliases for r in entity_aliases(names).collect()}
    assert got == {"Cher ": ["cher"], " Lena  Port": ["lena  port", "port"], "Bo": ["bo"]}


def test_scores_do_not_depend_on_the_lexicon_size(spark):
    texts = tweets(spark, [{"tweet_id": 1, "text": "good good bad"}, {"tweet_id": 2, "text": "nothing"}, {"tweet_id": 3, "text": None}])
    small = spark.createDataFrame([("good", 2.0), ("bad", -1.5)], "token string, valence double")
    large = small.union(spark.range(100_000).select(F.concat(F.lit("w"), "id"), F.lit(1.0)))
    scores = [
        {r.tweet_id: r.sentiment for r in score_posts(texts, lexicon, max_lexicon_rows=bound).collect()}
        for lexicon, bound in ((small, 200_000), (large, 200_000), (large, 10))
    ]
    assert scores[0] == scores[1] == scores[2] and scores[0][1] > 0 == scores[0][2] == scores[0][3]


def test_four_question_marks_add_the_fixed_bonus(spark):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    rows = tweets(spark, [{"tweet_id": i, "text": "good" + "?" * i} for i in range(7)])
    got = {r.tweet_id: r.sentiment for r in rule_based_sentiment(rows, lexicon).collect()}
    want = {i: 2.0 + (0.0 if i < 2 else 0.18 * i if i < 4 else 0.96) for i in range(7)}
    assert all(abs(got[i] - s / (s * s + 15) ** 0.5) < 1e-9 for i, s in want.items())
