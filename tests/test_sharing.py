"""Keyed pseudonyms against Python's own HMAC and published values, on made-up posts."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from chirpwork.functions.pseudonyms import hmac_key, hmac_sha256
from chirpwork.operators.sharing import pseudonymised_posts
from tests.rows import tweets


@pytest.mark.parametrize(
    ("secret", "message", "digest"),
    [
        ("Jefe", "what do ya want for nothing?", "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),  # RFC 4231, case 2
        ("k" * 200, "é", hmac.new(b"k" * 200, "é".encode(), hashlib.sha256).hexdigest()),
    ],
)
def test_hmac_matches_known_values(spark, secret, message, digest):
    df = spark.createDataFrame([(message,), (None,)], "m string").withColumn("key", hmac_key(spark, secret))
    assert [r[0] for r in df.select(hmac_sha256(F.col("key"), "m")).collect()] == [digest, None]


def test_replies_lead_to_their_target_and_mentions_are_masked(spark):
    rows = [
        {"tweet_id": 1, "user_id_str": "1", "screen_name": "Ann", "in_reply_to_screen_name": "NA", "text": "hi @Bo_1! a@b.c @ @é"},
        {"tweet_id": 2, "user_id_str": "2", "screen_name": "BO", "in_reply_to_screen_name": "ann", "text": None},
        {"tweet_id": 3, "user_id_str": None, "screen_name": None, "in_reply_to_screen_name": "bo", "text": "x"},
    ]
    posts = tweets(spark, rows)
    found = {r.text: r for r in pseudonymised_posts(posts, "made up").collect()}
    ann, bo, other = found["hi @user! a@user.c @ @user"], found[None], found["x"]
    assert bo.reply_to_key == ann.name_key and other.reply_to_key == bo.name_key and ann.reply_to_key is None
    assert other.author_key is None and other.name_key is None
    assert len({ann.post_key, bo.post_key, other.post_key, ann.author_key, bo.author_key}) == 5
    assert {r.post_key for r in pseudonymised_posts(posts, "another").collect()}.isdisjoint(r.post_key for r in found.values())
