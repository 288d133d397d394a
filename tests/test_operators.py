"""Operators on small made-up tables, covering the edge cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chirpwork.operators import distributions, filters, geo, hashtags, posts, ranking, sentiment, text, timeline, users
from chirpwork.operators.layout import spread_for_cpu
from tests.rows import tweets


def test_most_replied_to_is_case_sensitive_and_drops_na(spark):
    df = tweets(spark, [{"in_reply_to_screen_name": v} for v in ["ABC", "abc", "abc", "NA", None]])
    got = {r[0]: r[1] for r in distributions.most_replied_to(df).collect()}
    assert got == {"ABC": 1, "abc": 2}


def test_posts_per_author_keeps_na_names(spark):
    df = tweets(spark, [{"screen_name": "NA"}, {"screen_name": None}, {"user_id_str": None}])
    got = distributions.posts_per_author(df).collect()
    assert [tuple(r) for r in got] == [("1", "NA", 1)]


def test_posts_by_user_substring_ignoring_case(spark):
    names = ["User_1", "User_12", "User_2", "NA", None]
    df = tweets(spark, [{"screen_name": n} for n in names])
    got = sorted(r.screen_name for r in filters.posts_by_user(df, "  USER_1 ").collect())
    assert got == ["User_1", "User_12"]
    assert filters.posts_by_user(df, "").count() == 3


def test_keywords_are_literal_and_patterns_are_regex(spark):
    df = tweets(spark, [{"text": "abc"}, {"text": None}, {"text": "we SUPPORT it"}])
    assert filters.match_keywords(df, ["a.c"]).count() == 0
    assert filters.match_patterns(df, ["a.c"]).count() == 1
    assert filters.match_keywords(df, ["Port"]).count() == 1
    with pytest.raises(ValueError):
        filters.match_keywords(df, [])
    with pytest.raises(ValueError):
        filters.match_patterns(df, [])


def test_ascii_only_case_folding_in_patterns(spark):
    df = tweets(spark, [{"text": "École"}, {"text": "école"}])
    assert filters.match_patterns(df, ["é"]).count() == 1


def test_posts_between_includes_the_last_second(spark):
    df = tweets(spark, [{"created_at": t} for t in ["2020-10-31 23:59:59", "2020-11-01 00:00:00", "NA"]])
    got = filters.posts_between(df, "2020-10-01", "2020-10-31").collect()
    assert [r.created_at for r in got] == ["2020-10-31 23:59:59"]
    assert got[0].post_date == dt.date(2020, 10, 31)


def test_weekly_volume_uses_iso_years(spark):
    df = tweets(spark, [{"created_at": "2021-01-01 12:00:00"}, {"created_at": "2020-12-28 01:00:00"}])
    got = [tuple(r) for r in timeline.weekly_volume(df, "2020-12-01", "2021-01-31").collect()]
    assert got == [(2020, 53, 2)]


def test_three_grains_have_equal_totals(spark):
    days = [f"2020-10-{d:02d} 0{d % 10}:00:00" for d in range(1, 32)] * 3
    df = tweets(spark, [{"created_at": d} for d in days] + [{"created_at": "NA"}])

    def total(out):
        return out.agg(F.sum("count")).first()[0]

    assert total(timeline.daily_volume(df)) == total(timeline.weekly_volume(df)) == total(timeline.monthly_volume(df)) == 93


def test_rolling_window_lists_every_day(spark):
    df = tweets(spark, [{"created_at": "2020-10-03 10:00:00"}] * 2 + [{"created_at": "2020-10-09 10:00:00"}])
    got = {r.created_at.day: (r["count"], r.rolling_sum, r.rolling_avg) for r in timeline.rolling_7day_volume(df).collect()}
    assert len(got) == 31
    assert got[1] == (0, 0, 0.0)
    assert got[3] == (2, 2, 2 / 3)
    assert got[9] == (1, 3, 3 / 7)
    assert got[10] == (0, 1, 1 / 7)


def test_day_pages_are_disjoint_and_complete(spark):
    rows = [{"tweet_id": i, "created_at": f"2020-10-10 10:{i // 60:02d}:{i % 60:02d}"} for i in range(45)]
    rows[7]["hashtags"] = None
    df = tweets(spark, rows)
    pages = [timeline.day_page(df, "2020-10-10", p, 20).collect() for p in (1, 2, 3)]
    assert [len(p) for p in pages] == [19, 20, 5]
    positions = [r.position for p in pages for r in p]
    assert positions == [p for p in range(1, 46) if p != 8]


def test_user_activity_numeric_maxima_and_first_text(spark):
    rows = [
        {"retweet_count": "9", "created_at": "2020-10-02 00:00:00", "text": "second", "tweet_id": 5},
        {"retweet_count": "100", "created_at": "2020-10-01 00:00:00", "text": "first", "tweet_id": None},
        {"retweet_count": "12.7", "created_at": "NA", "text": "no time"},
        {"retweet_count": "NA", "created_at": "2019-01-01 00:00:00", "text": "invalid count"},
    ]
    got = users.user_activity_summary(tweets(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("1", 2, 100, 0, "first")]


def test_user_activity_null_author_is_a_group(spark):
    got = users.user_activity_summary(tweets(spark, [{"user_id_str": None}, {"user_id_str": None}])).collect()
    assert [tuple(r) for r in got] == [(None, 2, 0, 0, "hello")]


def test_renamed_accounts(spark):
    rows = [{"screen_name": n} for n in ["b", "a", "a", "NA"]] + [{"user_id_str": "2", "screen_name": "c"}]
    got = [tuple(r) for r in users.renamed_accounts(tweets(spark, rows)).collect()]
    assert got == [("1", 2, ["a", "b"], 3)]


def test_word_frequencies_case_sensitive_stop_words(spark):
    df = tweets(spark, [{"text": "the The the, a&amp;b x"}, {"text": ""}])
    stops = spark.createDataFrame([("the",), ("x",)], "word string")
    got = {r.words: r["count"] for r in text.word_frequencies(df, [".*"], stops).collect()}
    assert got == {"The": 1, "the,": 1, "ab": 1, "": 1}


def test_hashtag_counts_count_every_occurrence(spark):
    df = tweets(spark, [{"text": "#Vote #vote"}, {"text": "#vote"}, {"text": None}])
    assert {r.hashtag: r["count"] for r in hashtags.hashtag_counts(df).collect()} == {"#vote": 3}


def test_classify_hashtags_priority_and_case(spark):
    themes = spark.createDataFrame(
        [(1, "politics", "vote"), (2, "tech", "AI"), (2, "tech", "iot"), (3, "covid", "covid")],
        "priority int, theme string, keyword string",
    )
    export = spark.createDataFrame([("#covidvote", 1), ("#patriots", 2), ("#AI", 3), ("#AI", 4)], "hashtag string, count bigint")
    got = {r.hashtag: r.theme for r in hashtags.classify_hashtags(export, themes).collect()}
    assert got == {"#covidvote": "politics", "#patriots": "tech", "#AI": None}
    totals = {r.theme: r.total for r in hashtags.theme_totals(export, themes).collect()}
    assert totals == {"politics": 1, "tech": 2}
    shares = hashtags.theme_share(export, themes).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(100.0)


def test_trending_hashtags_growth(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 10, 1), "#a", 5), (dt.date(2020, 10, 2), "#a", 7), (dt.date(2020, 10, 2), "#b", 1)],
        "created_at date, hashtag string, count bigint",
    )
    got = [tuple(r) for r in hashtags.trending_hashtags(daily).orderBy("created_at", "rank").collect()]
    assert got == [
        (dt.date(2020, 10, 1), 1, "#a", 5, 0, 5),
        (dt.date(2020, 10, 2), 1, "#a", 7, 5, 2),
        (dt.date(2020, 10, 2), 2, "#b", 1, 0, 1),
    ]


def lexicon(spark):
    return spark.createDataFrame(
        [("good", 1.9), ("great", 3.1), ("bad", -2.5), ("terrible", -2.1), ("terrible!", -2.1)],
        "token string, valence double",
    )


def test_lexicon_scores(spark):
    df = tweets(spark, [{"text": t} for t in [None, "", "nothing here", "good", "GOOD good!", "terrible!"]])
    got = [r.sentiment for r in sentiment.tweet_sentiment(df, lexicon(spark)).collect()]
    assert got[:3] == [0.0, 0.0, 0.0]
    assert got[3] == pytest.approx(1.9 / (1.9**2 + 15) ** 0.5)
    assert got[4] == pytest.approx(3.8 / (3.8**2 + 15) ** 0.5)
    assert got[5] == pytest.approx(-2.1 / (2.1**2 + 15) ** 0.5)


def test_lexicon_too_large_for_a_map_uses_a_join(spark):
    df = tweets(spark, [{"text": t} for t in [None, "good bad good", "x", "good bad good"]])
    inline = sentiment.score_posts(df, lexicon(spark)).select("text", "sentiment").collect()
    joined = sentiment.score_posts(df, lexicon(spark), max_lexicon_rows=1).select("text", "sentiment").collect()
    assert sorted(inline, key=str) == sorted(joined, key=str)


def candidates(spark):
    return spark.createDataFrame(
        [("Ann Lee", ["ann lee", "lee"]), ("Bo Port", ["bo port", "port"]), ("Cy Never", ["cy never", "never"])],
        "entity string, aliases array<string>",
    )


def test_sentiment_by_candidate_counts_each_named_candidate(spark):
    df = tweets(spark, [{"text": "Lee is good, we support it"}, {"text": "lee bad"}, {"text": None}])
    got = {r.entity: tuple(r)[1:] for r in sentiment.sentiment_by_candidate(df, candidates(spark), lexicon(spark)).collect()}
    assert got["Ann Lee"] == (2, 50.0, 0.0, 50.0)
    assert got["Bo Port"] == (1, 100.0, 0.0, 0.0)
    assert got["Cy Never"] == (0, 0.0, 0.0, 0.0)


def test_sentiment_share_without_match_has_no_row(spark):
    df = tweets(spark, [{"text": "good"}])
    assert sentiment.sentiment_share(df, ["zzz"], lexicon(spark)).count() == 0
    counts = {r[0]: r[1] for r in sentiment.sentiment_counts(df, ["zzz"], lexicon(spark)).collect()}
    assert counts == {"positive": 0, "neutral": 0, "negative": 0}


def test_entity_aliases(spark):
    names = spark.createDataFrame([("Dana O’Mallory", []), ("Cher", [])], "entity string, aliases array<string>")
    got = {r.entity: r.aliases for r in sentiment.entity_aliases(names).collect()}
    assert got == {"Dana O’Mallory": ["dana o’mallory", "o’mallory"], "Cher": ["cher"]}


def test_geo_point_counts_null_name_counts_zero(spark):
    rows = [
        {"place_name": None, "place_lat": "10.0", "place_lon": "20.0"},
        {"place_name": "P", "place_lat": "NaN", "place_lon": "1"},
        {"place_name": "P", "place_lat": "95.0", "place_lon": "1"},
        {"place_name": "Q", "place_lat": None, "place_lon": "1"},
    ]
    got = {(r.place_name, r.lat_text): (r.place_lat, r.tweet_count) for r in geo.geo_point_counts(tweets(spark, rows)).collect()}
    assert got == {(None, "10.0"): (10.0, 0), ("P", "NaN"): (None, 1), ("P", "95.0"): (95.0, 1)}


def test_geo_center_is_unweighted(spark):
    points = spark.createDataFrame(
        [("A", "10", "0", 10.0, 0.0, 99), ("B", "20", "0", 20.0, 0.0, 1)],
        "place_name string, lat_text string, lon_text string, place_lat double, place_lon double, tweet_count bigint",
    )
    assert tuple(geo.geo_center(points).first()) == (15.0, 0.0, 2)


def test_hex_cells_cover_every_point_once(spark):
    rows = [(f"p{i}", "", "", -40.0 + i * 0.37, -100.0 + i * 0.53, 1) for i in range(200)] + [("x", "", "", 95.0, 0.0, 1)]
    points = spark.createDataFrame(
        rows, "place_name string, lat_text string, lon_text string, place_lat double, place_lon double, tweet_count bigint"
    )
    cells = geo.geo_hex_density(points, lat0=0.0)
    assert cells.agg(F.sum("points")).first()[0] == 200


def test_invalid_coordinates_report(spark):
    rows = [
        {"tweet_id": 1, "place_lat": "north", "place_lon": "1"},
        {"tweet_id": 2, "place_lat": "10", "place_lon": "NA"},
        {"tweet_id": 3, "place_lat": "95.0", "place_lon": "1"},
        {"tweet_id": 4, "place_lat": "10", "place_lon": "-190.5"},
        {"tweet_id": 5, "place_lat": "10", "place_lon": "20"},
        {"tweet_id": 6, "place_lat": "NA", "place_lon": "NA"},
    ]
    got = {r.tweet_id: r.reason for r in geo.invalid_coordinates_report(tweets(spark, rows)).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "out_of_range", 4: "out_of_range"}


def test_dedupe_keeps_latest_fetch_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2020, 10, 1), dt.datetime(2020, 10, 2)
    rows = [
        {"tweet_id": 1, "collected_at": t0, "retweet_count": "5"},
        {"tweet_id": 1, "collected_at": t1, "retweet_count": "6"},
        {"tweet_id": 1, "collected_at": t1, "retweet_count": "6"},
        {"tweet_id": 2, "collected_at": t1, "retweet_count": "10"},
        {"tweet_id": 2, "collected_at": t1, "retweet_count": "9"},
        {"tweet_id": None},
    ]
    once = posts.dedupe_posts(tweets(spark, rows))
    got = {r.tweet_id: r.retweet_count for r in once.collect()}
    assert got == {1: "6", 2: "9"}
    assert sorted(map(tuple, posts.dedupe_posts(once).collect())) == sorted(map(tuple, once.collect()))


def test_paginate_and_day_views(spark):
    df = spark.range(45).withColumnRenamed("id", "k")
    pages = [ranking.paginate(df, [F.col("k")], p, 20).collect() for p in (1, 2, 3)]
    assert [[r.position for r in p] for p in pages] == [list(range(1, 21)), list(range(21, 41)), list(range(41, 46))]
    assert all(r.k + 1 == r.position for p in pages for r in p)
    with pytest.raises(ValueError):
        ranking.paginate(df, [F.col("k")], 0, 20)
    rows = tweets(spark, [{"created_at": "2020-10-10 10:00:00", "hashtags": "a"}])
    assert timeline.day_page(rows, "2020-10-10", view="retweets").columns == ["position", "retweet_count"]
    assert timeline.day_page(rows, "2020-10-10", view="hashtags").collect()[0].hashtags == "a"


def test_calendar_parts(spark):
    df = tweets(spark, [{"created_at": "2021-01-01 10:00:00"}, {"created_at": "NA"}])
    got = [tuple(r) for r in df.select(*timeline.calendar_parts()).collect()]
    assert got == [(dt.date(2021, 1, 1), "2021-01-01", 2020, 53, 1), (None, None, None, None, None)]


def test_match_counts_and_tokens(spark):
    df = tweets(spark, [{"text": "a b"}, {"text": "c"}, {"text": None}])
    assert tuple(filters.match_counts(df, filters.keyword_condition(["b"])).first()) == (3, 1)
    tokens = text.tokenize(df.filter(F.col("text").isNotNull()), "text")
    stops = spark.createDataFrame([("a",)], "word string")
    assert sorted(r.words for r in text.remove_stop_words(tokens, stops).collect()) == ["b", "c"]


def test_mention_counts(spark):
    df = tweets(spark, [{"text": "hi @Bob and @x_1, mail a@b.c @@z"}, {"text": "@bob"}, {"text": None}])
    got = {r.mention: r["count"] for r in distributions.mention_counts(df).collect()}
    assert got == {"@bob": 2, "@x_1": 1, "@z": 1}



def test_language_shift_ties_and_switches(spark):
    rows = [
        {"created_at": "2020-10-05 10:00:00", "lang": "es"},
        {"created_at": "2020-10-06 10:00:00", "lang": "en"},
        {"created_at": "2020-10-12 10:00:00", "lang": "en"},
        {"created_at": "2020-10-26 10:00:00", "lang": "fr"},
        {"created_at": "2020-10-27 10:00:00", "lang": "NA"},
        {"created_at": "NA", "lang": "de"},
    ]
    got = [tuple(r) for r in distributions.language_shift(tweets(spark, rows)).orderBy("week").collect()]
    assert got == [
        ("1", 2020, 41, 2, "en", None, False),
        ("1", 2020, 42, 1, "en", "en", False),
        ("1", 2020, 44, 1, "fr", "en", True),
    ]


def test_activity_pages_hold_every_author_once(spark):
    made = [{"tweet_id": i, "user_id_str": u, "retweet_count": "1", "favorite_count": "2"} for i, u in enumerate(["b", "10", None, "9", "a", "9"])]
    summary = users.user_activity_summary(tweets(spark, made))
    pages = [users.user_activity_page(summary, p, 2).collect() for p in (1, 2, 3, 4)]
    assert [[(r.position, r.user_id_str, r.total) for r in page] for page in pages] == [
        [(1, "10", 5), (2, "9", 5)],
        [(3, "a", 5), (4, "b", 5)],
        [(5, None, 5)],
        [],
    ]


def test_spreading_rows_starts_no_job(spark):
    numbers = spark.range(100, numPartitions=1)
    plans = [numbers, numbers.distinct().select((F.col("id") + 1).alias("n")), numbers.join(numbers.distinct(), "id")]
    spark.sparkContext.setJobGroup("spreading", "building plans only")
    spread = [spread_for_cpu(p) for p in plans]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spreading")
    assert [p.count() for p in spread] == [100, 100, 100]
