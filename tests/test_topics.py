"""Topics planted in made-up posts are found again."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from chirpwork.operators.topics import PARTS, known_terms, post_topics, term_sums
from chirpwork.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA

PLANTED = ["tax budget debt spending income deficit", "school teacher lesson pupil exam class", "river forest climate storm flood heat"]


def posts(spark, texts):
    rows = [{"tweet_id": i, "text": t} for i, t in enumerate(texts)]
    return spark.createDataFrame([tuple(r.get(c) for c in TWEET_COLUMNS) for r in rows], TWEET_SCHEMA)


def test_planted_topics_are_found_and_every_post_gets_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(PLANTED[i % 3].split(), k=8)) + " the" for i in range(600)] + [None, "", "...", "the"]
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = {r.tweet_id: r for r in post_topics(posts(spark, texts), stop_words, topics=3, common=0.5).collect()}
    assert set(found) == set(range(604))
    main = [Counter(found[i].topic for i in range(n, 600, 3)).most_common(1)[0] for n in range(3)]
    assert len({topic for topic, _ in main}) == 3 and sum(n for _, n in main) > 0.95 * 600
    for n, (topic, _) in enumerate(main):
        words = next(r.words for r in found.values() if r.topic == topic)
        assert set(words[:4]) <= set(PLANTED[n].split())
    assert all(found[i].share is None for i in range(600, 604))


def test_posts_without_words_share_a_topic(spark):
    stop_words = spark.createDataFrame([], "word string")
    assert [tuple(r) for r in post_topics(posts(spark, ["", None]), stop_words).orderBy("tweet_id").collect()] == [(0, 0, None, []), (1, 0, None, [])]


def test_the_parts_of_the_fit_hold_every_known_word_once(spark):
    rng = random.Random(3)
    texts = [rng.choices("abcde", k=rng.randrange(12)) for _ in range(500)]
    terms = known_terms(spark.createDataFrame(list(enumerate(texts)), "tweet_id long, words array<string>"), list("abcd")).cache()
    weights = np.random.default_rng(1).random((3, 4), "float32")
    sums = sum(term_sums(terms.filter(f"part = {p}"), weights, 0.1).sum(0) for p in range(PARTS))
    assert np.allclose(sums, [sum(t.count(w) for t in texts) for w in "abcd"], rtol=1e-4)
