"""Builders of small tweet tables for tests; every value is made up."""

from __future__ import annotations

import datetime as dt

from chirpwork.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA

DEFAULTS = {
    "tweet_id": 1,
    "user_id_str": "1",
    "screen_name": "User_1",
    "created_at": "2020-10-05 10:00:00",
    "text": "hello",
    "hashtags": "NA",
    "retweet_count": "0",
    "favorite_count": "0",
    "in_reply_to_screen_name": "NA",
    "lang": "en",
    "place_name": "NA",
    "place_lat": "NA",
    "place_lon": "NA",
    "collected_at": dt.datetime(2020, 10, 6, 0, 0, 0),
}


def tweet(**kw) -> tuple:
    row = dict(DEFAULTS)
    row.update(kw)
    return tuple(row[c] for c in TWEET_COLUMNS)


def tweets(spark, rows):
    return spark.createDataFrame([tweet(**r) for r in rows], TWEET_SCHEMA)
