"""Search results against scores worked out by hand in Python, on made-up posts."""

from __future__ import annotations

from math import log

import pytest

from chirpwork.operators import search
from chirpwork.operators.search import build_search_index, search_posts
from tests.rows import tweets

TEXTS = ["Tax tax plan", "the plan", "the", None, "", "health, care! health", "Health plan for the long long long long road", "plan tax tax"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("search") / "index")
    rows = [{"tweet_id": i, "text": t} for i, t in enumerate(TEXTS)]
    build_search_index(tweets(spark, rows + rows[:2]), spark.createDataFrame([("the",), ("for",)], "word string"), folder)
    return folder


def expected(words):
    bags = {i: [w.strip(",!").lower() for w in (t or "").split()] for i, t in enumerate(TEXTS)}
    bags = {i: kept for i, b in bags.items() if (kept := [w for w in b if w not in ("the", "for")])}
    mean = sum(map(len, bags.values())) / len(bags)
    scores = {}
    for w in words:
        d = sum(w in b for b in bags.values())
        for i, b in bags.items():
            if f := b.count(w):
                scores[i] = scores.get(i, 0) + log(1 + (len(bags) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(b) / mean)
    order = sorted(scores, key=lambda i: (-round(scores[i], 9), i))
    return [(rank, i, pytest.approx(scores[i]), TEXTS[i]) for rank, i in enumerate(order, 1)]


@pytest.mark.parametrize(
    ("phrase", "words"),
    [("tax plan", ["tax", "plan"]), ("PLAN the tax, plan", ["tax", "plan"]), ("health", ["health"]), ("the", []), ("", []), ("unheard", [])],
)
def test_scores_follow_the_formula(spark, index, phrase, words):
    found = sorted(map(tuple, search_posts(spark, index, phrase).collect()))
    assert found == expected(words)
    assert sorted(map(tuple, search_posts(spark, index, phrase, n=2).collect())) == expected(words)[:2]


def test_an_empty_table_can_be_searched(spark, scratch_dir):
    build_search_index(tweets(spark, []), spark.createDataFrame([], "word string"), f"{scratch_dir}/index")
    assert search_posts(spark, f"{scratch_dir}/index", "tax").collect() == []


def test_the_index_is_the_same_however_many_tasks_count_its_words(spark, index, scratch_dir, monkeypatch):
    monkeypatch.setattr(search, "TASK_CHARACTERS", 1)
    posts = tweets(spark, [{"tweet_id": i, "text": t} for i, t in enumerate(TEXTS)])
    build_search_index(posts, spark.createDataFrame([("the",), ("for",)], "word string"), f"{scratch_dir}/index")
    words = [sorted(map(tuple, spark.read.parquet(f"{folder}/words").collect()), key=str) for folder in (index, f"{scratch_dir}/index")]
    assert words[0] == words[1]
