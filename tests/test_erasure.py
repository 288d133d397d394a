"""Erasing accounts from made-up tables, also when a run is stopped midway."""

from __future__ import annotations

import datetime as dt

import pytest

from chirpwork.operators.erasure import PostData, erase_accounts
from chirpwork.sources import stored_erasure
from chirpwork.sources.tables import TABLE_SCHEMAS
from tests.rows import tweets

#: Ann (1) was once called Éva, and account 2 uses that name too.
ROWS = [
    {"tweet_id": 1, "user_id_str": "1", "screen_name": "Ann"},
    {"tweet_id": 1, "user_id_str": "3", "screen_name": "Cy", "text": "another version of it"},
    {"tweet_id": 2, "user_id_str": None, "screen_name": "ANN"},
    {"tweet_id": 3, "user_id_str": "2", "screen_name": "éva", "in_reply_to_screen_name": "ann", "text": "@ÉVA! @anna x@Ann @@ann @"},
    {"tweet_id": 3, "user_id_str": "2", "screen_name": "éva", "in_reply_to_screen_name": "ann", "text": "@ÉVA! @anna x@Ann @@ann @"},
    {"tweet_id": None, "user_id_str": "3", "screen_name": "Cy", "in_reply_to_screen_name": "NA", "text": None},
    {"tweet_id": None, "user_id_str": None, "screen_name": None, "in_reply_to_screen_name": None, "text": "@NA"},
]
LEFT = [(3, None, "@deleted! @anna x@deleted @@deleted @")] * 2 + [(None, "NA", None), (None, None, "@NA")]


@pytest.fixture()
def root(spark, scratch_dir):
    seen = dt.datetime(2020, 10, 1)
    tables = PostData(
        tweets(spark, ROWS),
        spark.createDataFrame([("1", seen, "ÉVA"), ("1", seen, "NA"), ("2", seen, "éva")], "user_id_str string, snapshot_at timestamp, screen_name string"),
        spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (9, "a")], "tweet_id bigint, annotator string"),
    )
    for name, rows in tables._asdict().items():
        rows.write.parquet(f"{scratch_dir}/{name}")
    return scratch_dir


def contents(spark, root):
    posts, snapshots, annotations = (spark.read.parquet(f"{root}/{t}") for t in PostData._fields)
    kept = posts.select("tweet_id", "in_reply_to_screen_name", "text").collect()
    return sorted(map(tuple, kept), key=repr), snapshots.collect(), sorted(r.tweet_id for r in annotations.collect())


def erase(spark, root, *accounts):
    stored_erasure.erase_stored_accounts(spark, root, spark.createDataFrame([(a,) for a in accounts], "user_id_str string"))


def test_posts_mentions_snapshots_and_annotations_go(spark, root):
    before = contents(spark, root)
    erase(spark, root)
    assert contents(spark, root) == before
    for _ in range(2):
        erase(spark, root, "1", None, "no such account")
        posts, snapshots, annotations = contents(spark, root)
        assert posts == sorted(LEFT, key=repr)
        assert [r.user_id_str for r in snapshots] == ["2"]
        assert annotations == [3, 9]


def test_a_stopped_erasure_loses_nothing_and_is_finished_later(spark, root, monkeypatch):
    replace = stored_erasure._replace_tables

    def stop(spark, root, run):
        # One table is already empty, as when its files were removed and not yet written again.
        spark.read.parquet(f"{root}/erasure/tweets").limit(0).write.mode("overwrite").parquet(f"{root}/tweets")
        raise InterruptedError

    monkeypatch.setattr(stored_erasure, "_replace_tables", stop)
    with pytest.raises(InterruptedError):
        erase(spark, root, "1")
    monkeypatch.setattr(stored_erasure, "_replace_tables", replace)
    stored_erasure.finish_erasure(spark, root)
    posts, snapshots, annotations = contents(spark, root)
    assert posts == sorted(LEFT, key=repr) and len(snapshots) == 1 and annotations == [3, 9]


def test_whole_posts_are_joined_once(spark):
    posts = tweets(spark, [{"tweet_id": 1, "user_id_str": "7"}, {"tweet_id": 2, "user_id_str": "8"}])
    snapshots = spark.createDataFrame([], TABLE_SCHEMAS["user_snapshots"])
    annotations = spark.createDataFrame([], TABLE_SCHEMAS["sentiment_annotations"])
    left = erase_accounts(PostData(posts, snapshots, annotations), spark.createDataFrame([("7",)], "user_id_str string")).tweets
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
