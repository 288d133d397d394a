"""Coordinated accounts against a comparison of all posts, on made-up posts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from chirpwork.operators.coordination import coordinated_accounts
from chirpwork.sources.tables import TWEET_SCHEMA
from tests.rows import tweets

TAGS = ["#a", "#b", "#c", "#d"]


def expected(rows, window, repeats):
    uses = {}
    for r in rows:
        tags = frozenset(t for t in (r["text"] or "").lower().split() if t.startswith("#"))
        if len(tags) >= 2 and r["user_id_str"] and r["created_at"] != "soon":
            uses.setdefault(r["user_id_str"], {}).setdefault(tags, []).append(dt.datetime.fromisoformat(r["created_at"]))
    pairs = {}
    for a, b in combinations(sorted(uses), 2):
        near = [t for t in uses[a].keys() & uses[b].keys() if any(abs((x - y).total_seconds()) <= window for x, y in product(uses[a][t], uses[b][t]))]
        if len(near) >= repeats:
            pairs[a, b] = len(near)
    groups = {x: {x} for pair in pairs for x in pair}
    for a, b in pairs:
        joined = groups[a] | groups[b]
        groups.update(dict.fromkeys(joined, joined))
    return sorted((a, b, n, min(groups[a]), len(groups[a])) for (a, b), n in pairs.items())


@pytest.mark.parametrize("repeats", [1, 2, 3])
def test_pairs_and_groups_match_a_comparison_of_all_posts(spark, repeats):
    draw = random.Random(4)
    start = dt.datetime(2020, 10, 1)
    rows = [
        {
            "tweet_id": i,
            "user_id_str": draw.choice([None, *map(str, range(8, 30))]),
            "text": draw.choice([None, " ".join(draw.choice([t, t.upper()]) for t in draw.choices(TAGS, k=draw.randint(0, 3)))]),
            "created_at": draw.choice([str(start + dt.timedelta(seconds=60 * draw.randint(0, 600)))] * 20 + ["soon"]),
        }
        for i in range(500)
    ]
    want = expected(rows, 3600, repeats)
    assert len(want) > 0
    posts = tweets(spark, rows + rows[:50])
    assert sorted(map(tuple, coordinated_accounts(posts, repeats=repeats).collect())) == want


def test_the_window_includes_its_end(spark):
    at = ["2020-10-01 00:59:59", "2020-10-01 01:59:59", "2020-10-01 02:00:00"]
    rows = [
        {"tweet_id": 10 * i + j, "user_id_str": "xyz"[i], "text": text, "created_at": at[i]}
        for i in range(3)
        for j, text in enumerate(["#a #b", "#B #c"])
    ]
    found = coordinated_accounts(tweets(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [("x", "y", 2, "x", 3), ("y", "z", 2, "x", 3)]
    assert coordinated_accounts(tweets(spark, [])).collect() == []


def test_partners_of_a_very_busy_account_are_compared_by_what_they_share(spark):
    # One account posts 60,000 combinations, and 3,000 others share two of them each.
    at = F.date_format(F.timestamp_seconds(F.col("id") * 40 + 1_600_000_000), "yyyy-MM-dd HH:mm:ss")
    busy = spark.range(60_000).select("id", F.lit("0").alias("user"), F.col("id").alias("post"))
    others = spark.range(6_000).select("id", F.concat(F.lit("u"), F.floor(F.col("id") / 2)).alias("user"), (F.col("id") + 60_000).alias("post"))
    made_up = {"tweet_id": F.col("post"), "user_id_str": F.col("user"), "created_at": at, "text": F.concat(F.lit("#a #b"), F.col("id"))}
    posts = busy.union(others).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TWEET_SCHEMA])
    found = coordinated_accounts(posts)
    assert found.groupBy("account_a", "combinations", "group_id", "group_size").count().collect() == [("0", 2, "0", 3001, 3000)]
