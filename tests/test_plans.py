"""Physical plans: no Python in the scoring path, pushed-down filters, pruned scans."""

from __future__ import annotations

import datetime as dt

from chirpwork.operators import profiles
from chirpwork.plans import content, sentiment, timeline
from chirpwork.sources.tables import TABLE_SCHEMAS
from tests.conftest import data_dir
from tests.rows import tweets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_by_candidate_runs_without_python(spark):
    text = plan_text(sentiment.sentiment_by_candidate(spark, data_dir("0.001")))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_date_range_reaches_the_scan(spark):
    text = plan_text(timeline.daily_volume(spark, data_dir("0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2020-10-01 00:00:00)" in text


def test_hashtag_count_reads_only_the_text(spark):
    text = plan_text(content.hashtag_counts(spark, data_dir("0.001")))
    assert "ReadSchema: struct<text:string>" in text


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_posts_find_their_profile_without_being_moved_again(spark):
    """Only ids, authors and times are sorted among the snapshots, and the result is right on odd rows."""
    seen = [("1", 10, 10, "a"), ("1", 10, 45, "b"), ("1", 10, 45, "c"), ("1", 14, 0, "d"), (None, 8, 0, "e")]
    full = [(who, dt.datetime(2020, 10, 1, h, m), name, None, None, name, n, n, None, None) for n, (who, h, m, name) in enumerate(seen)]
    snapshots = spark.createDataFrame(full, TABLE_SCHEMAS["user_snapshots"])
    times = {1: "10:30:00", 2: "12:00:00", 3: "09:00:00", 4: "10:45:00", 5: "14:00:00", 6: "13:59:59"}
    rows = [{"tweet_id": i, "user_id_str": "1", "created_at": f"2020-10-01 {t}", "collected_at": dt.datetime(2020, 10, 2)} for i, t in times.items()]
    rows += [dict(rows[0]), dict(rows[3], created_at="2020-10-01 09:00:00", collected_at=dt.datetime(2020, 10, 1))]
    rows += [dict(rows[0], tweet_id=None), dict(rows[0], tweet_id=7, user_id_str=None), dict(rows[0], tweet_id=8, created_at="NA"), dict(rows[0], tweet_id=9, user_id_str="2")]
    found = profiles.posts_with_author_profile(tweets(spark, rows), snapshots)
    got = {r.tweet_id: (r.profile_location, r.profile_followers) for r in found.collect()}
    nothing = (None, None)
    assert got == {1: ("a", 0), 2: ("c", 2), 3: nothing, 4: ("c", 2), 5: ("d", 3), 6: ("c", 2), 7: nothing, 8: nothing, 9: nothing}
    assert found.count() == len(got)
    windows = [n.output().toString() for n in nodes(found._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Window"]
    assert windows and not any("text#" in columns for columns in windows)
