"""Readers, the export parser, the typed load and the data-quality report."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from chirpwork.operators import quality
from chirpwork.sources import hashtag_export, post_files, typed_posts
from chirpwork.sources.sinks import write_result
from tests.rows import tweets


def test_read_post_files_errors(spark, scratch_dir):
    with pytest.raises(post_files.InputError):
        post_files.read_post_files(spark, f"{scratch_dir}/missing")
    os.makedirs(f"{scratch_dir}/empty")
    with pytest.raises(post_files.InputError):
        post_files.read_post_files(spark, f"{scratch_dir}/empty")
    tweets(spark, [{}]).drop("text").write.parquet(f"{scratch_dir}/no_text")
    with pytest.raises(post_files.InputError):
        post_files.read_post_files(spark, f"{scratch_dir}/no_text")
    assert spark.range(1).count() == 1


def test_read_post_files_round_trip(spark, scratch_dir):
    df = tweets(spark, [{"tweet_id": i} for i in range(5)])
    df.write.parquet(f"{scratch_dir}/in")
    back = post_files.read_post_files(spark, f"{scratch_dir}/in")
    assert sorted(r.tweet_id for r in back.collect()) == list(range(5))
    out = write_result(back, f"{scratch_dir}/out")
    assert out.count() == 5


def test_hashtag_export_parsing(spark, scratch_dir):
    # Made-up export lines, some deliberately malformed.
    lines = ["#a,3", " #B , 12 \r", "", "#a,b,3", "#x,12k", "#y,", ",5", "#été,-2", "#a,4", "   "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    q = f"{scratch_dir}/quarantine"
    got = [tuple(r) for r in hashtag_export.read_hashtag_export(df, q).collect()]
    assert sorted(got) == sorted([("#a", 3), ("#B", 12), ("#été", -2), ("#a", 4)])
    rejected = {r.line: r.reason for r in spark.read.parquet(q).collect()}
    assert rejected == {"#a,b,3": "comma_count", "#x,12k": "bad_count", "#y,": "bad_count", ",5": "empty_hashtag"}


def test_typed_posts_and_quarantine(spark):
    raw = tweets(
        spark,
        [
            {"tweet_id": 1, "retweet_count": "12.7", "place_lat": "95.0", "place_lon": "10", "hashtags": "a  b"},
            {"tweet_id": None},
            {"tweet_id": 3, "created_at": "Mon Oct 05 00:03:52 +0000 2020"},
            {"tweet_id": 4, "lang": "NA", "hashtags": None},
        ],
    )
    typed = {r.tweet_id: r for r in typed_posts.typed_posts(raw).collect()}
    assert set(typed) == {1, 4}
    assert typed[1].retweet_count == 12 and typed[1].place_lat is None and typed[1].place_lon == 10.0
    assert typed[1].hashtags == ["a", "b"] and typed[4].hashtags == [] and typed[4].lang is None
    reasons = sorted(r.reason for r in typed_posts.quarantined_posts(raw).collect())
    assert reasons == ["bad_created_at", "missing_tweet_id"]


def test_data_quality_report_counts(spark):
    raw = tweets(
        spark,
        [
            {"retweet_count": "NA", "created_at": "NA", "text": "  ", "place_lat": "north"},
            {"retweet_count": None, "created_at": "2020-10-01 10:00:00", "text": None, "place_lat": "95.0"},
            {"retweet_count": "1e3", "created_at": "Mon Oct 05 00:03:52 +0000 2020", "place_lat": "10"},
        ],
    )
    got = {r.column_name: tuple(r)[1:] for r in quality.data_quality_report(raw).collect()}
    assert len(got) == 14
    assert got["retweet_count"] == (3, 1, 1, 1)
    assert got["created_at"] == (3, 0, 1, 1)
    assert got["text"] == (3, 1, 0, 1)
    assert got["place_lat"] == (3, 0, 0, 2)
    assert got["tweet_id"] == (3, 0, 0, 0)
    assert raw.filter(F.col("text").isNull()).count() == 1


def test_post_dataset_reads_partitions_and_any_file_name(spark, scratch_dir):
    rows = [{"tweet_id": i, "lang": "en" if i % 2 else "de"} for i in range(4)]
    tweets(spark, rows).write.partitionBy("lang").option("compression", "gzip").parquet(f"{scratch_dir}/d")
    for path in glob.glob(f"{scratch_dir}/d/lang=*/*.parquet"):
        os.replace(path, path.removesuffix(".parquet") + ".data")
    found = post_files.read_post_dataset(spark, f"{scratch_dir}/d")
    assert sorted((r.tweet_id, r.lang) for r in found.collect()) == [(0, "de"), (1, "en"), (2, "de"), (3, "en")]
    with pytest.raises(post_files.InputError):
        post_files.read_post_dataset(spark, f"{scratch_dir}/none")
