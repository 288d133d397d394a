"""Approximate and random queries against their exact counterparts and bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chirpwork.operators import hashtags, posts, quality, timeline
from chirpwork.sources.tables import read_tweets
from tests.conftest import data_dir
from tests.helpers import assert_same_rows
from tests.rows import tweets


def check_top_bounds(exact_rows, approx_rows, k=10):
    exact = dict(exact_rows)
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    got = {h: e for _, h, e in approx_rows}
    assert len(got) <= k
    for h, e in got.items():
        assert abs(e - exact.get(h, 0)) <= 0.005 * n
        assert exact.get(h, 0) >= tenth - 0.01 * n
    for h, c in exact.items():
        if c > tenth + 0.01 * n:
            assert h in got


def test_approx_top_hashtags_on_the_tweets(spark):
    df = read_tweets(spark, data_dir("0.01"))
    exact = [tuple(r) for r in hashtags.hashtag_counts(df).collect()]
    approx = [tuple(r) for r in hashtags.approx_top_hashtags(df).collect()]
    check_top_bounds(exact, approx)


def test_approx_top_hashtags_with_few_counters_and_a_hot_tag(spark):
    texts = ["#hot"] * 3000 + [f"#t{i % 700} #u{i % 13}" for i in range(6000)]
    df = tweets(spark, [{"text": t} for t in texts]).repartition(6)
    exact = [tuple(r) for r in hashtags.hashtag_counts(df).collect()]
    approx = [tuple(r) for r in hashtags.approx_top_hashtags(df, counters=400).collect()]
    check_top_bounds(exact, approx)
    assert approx[0][1] == "#hot"


def test_approx_distinct_authors_within_five_percent(spark):
    df = read_tweets(spark, data_dir("0.1"))
    exact = {r.created_at: r.authors for r in timeline.daily_distinct_authors(df).collect()}
    approx = {r.created_at: r.authors_estimate for r in timeline.approx_daily_distinct_authors(df).collect()}
    assert exact.keys() == approx.keys()
    for d, a in exact.items():
        assert abs(approx[d] - a) <= 0.05 * a


def test_engagement_quantiles_rank_bounds(spark):
    df = read_tweets(spark, data_dir("0.01"))
    got = {r.lang: r for r in quality.engagement_quantiles_by_language(df).collect()}
    from chirpwork.functions.parsing import present, valid_count

    values = (
        df.filter(present("lang"))
        .select("lang", valid_count("retweet_count").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    for row in values:
        vs, n = row.vs, len(row.vs)
        assert got[row.lang].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[row.lang][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_daily_sample_bounds_and_repeatability(spark):
    df = read_tweets(spark, data_dir("0.01"))
    f = 0.2
    a = posts.daily_sample(df, f, seed=5)
    b = posts.daily_sample(df, f, seed=5)
    assert_same_rows(a.collect(), b.collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert_same_rows(posts.daily_sample(read_tweets(spark, data_dir("0.01")), f, seed=5).collect(), b.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    full = {r.post_date: r["count"] for r in posts.daily_sample(df, 1.0, seed=5).groupBy("post_date").count().collect()}
    got = {r.post_date: r["count"] for r in a.groupBy("post_date").count().collect()}
    for d, n in full.items():
        assert abs(got.get(d, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    with pytest.raises(ValueError):
        posts.daily_sample(df, 0.0, seed=1)
