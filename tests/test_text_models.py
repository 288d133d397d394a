"""Rule-based scores, near-duplicate groups and the learned classifier."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpwork.operators import annotations, classifier, duplicates, posts, sentiment
from chirpwork.sources.tables import read_annotations, read_tweets
from tests.conftest import data_dir
from tests.rows import tweets


def scores(spark, texts):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("great", 3.1)], "token string, valence double")
    df = tweets(spark, [{"tweet_id": i, "text": t} for i, t in enumerate(texts)])
    return [r.sentiment for r in sentiment.rule_based_sentiment(df, lex).orderBy("tweet_id").collect()]


def test_rule_based_adjustments(spark):
    plain, negated, boosted, capital, contrast, bang, empty, null = scores(
        spark,
        ["it is good", "it is not good", "it is very good", "it is GOOD", "good but bad", "it is good!!", "", None],
    )
    assert plain > 0.05
    assert negated < 0
    assert boosted > plain
    assert capital > plain
    assert contrast < 0
    assert bang > plain
    assert empty == null == 0.0
    assert scores(spark, ["GOOD"])[0] == pytest.approx(plain)


def jaccard(a, b):
    sa, sb = set(a), set(b)
    return len(sa & sb) / len(sa | sb)


def shingle_set(text, k=3):
    words = text.split(" ")
    return [" ".join(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))]


def test_near_duplicate_groups_against_brute_force(spark):
    base = "the county board voted to extend early voting hours across all twelve districts tonight"
    texts = [
        base,
        base + " again",
        base.replace("tonight", "today"),
        "completely different words about the weather and rain in the hills this week",
        "another unrelated post on football scores from the weekend match in town",
        base,
    ]
    df = tweets(spark, [{"tweet_id": i, "text": t} for i, t in enumerate(texts)])
    got = {r.text_key: r.group_key for r in duplicates.near_duplicate_groups(df).collect()}
    keys = sorted(set(texts))
    for a, b in itertools.combinations(keys, 2):
        j = jaccard(shingle_set(a), shingle_set(b))
        if j >= 0.8:
            assert a in got and got.get(a) == got.get(b)
        if j < 0.3:
            assert got.get(a) is None or got.get(a) != got.get(b)
    assert len({g for g in got.values()}) == 1


def test_near_duplicate_groups_link_all_similar_texts_of_a_bucket(spark, monkeypatch):
    """Chains of texts in which each is similar to the next only, with buckets cut into many parts."""
    monkeypatch.setattr(duplicates, "PART_TEXTS", 3)
    chains = [[f"c{c}w{i}" for i in range(90)] for c in range(2)]
    texts = [" ".join(words[i : i + 60]) for words in chains for i in range(0, 30, 3)]
    df = tweets(spark, [{"tweet_id": i, "text": t} for i, t in enumerate([*texts, texts[0], "another text", None, " "])])
    got = {r.text_key: r for r in duplicates.near_duplicate_groups(df).collect()}
    assert set(got) == set(texts)
    assert {(got[t].group_key, got[t].group_texts) for t in texts} == {(min(texts[:10]), 10), (min(texts[10:]), 10)}
    assert got[texts[0]].posts == 2


def test_connected_sets_against_brute_force():
    rng = np.random.default_rng(5)
    bases = [rng.choice(1000, 20, replace=False) for _ in range(8)]
    sets = [np.unique(np.append(bases[i % 8][: 20 - i % 3], rng.integers(0, 1000, i % 4))) for i in range(60)]
    first = duplicates.connect_similar(sets, 0.8)
    group = list(range(60))
    for a, b in itertools.combinations(range(60), 2):
        if jaccard(set(sets[a].tolist()), set(sets[b].tolist())) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert first.tolist() == group


def test_classifier_beats_sixty_percent_on_held_out_posts(spark):
    folder = data_dir("0.1")
    gold = annotations.gold_labels(read_annotations(spark, folder))
    deduped = posts.dedupe_posts(read_tweets(spark, folder))
    predicted = classifier.sentiment_classifier(gold, deduped)
    test = classifier.labelled_posts(gold, deduped).filter(classifier.is_holdout(F.col("tweet_id")))
    joined = test.join(predicted, "tweet_id")
    n = joined.count()
    agreed = joined.filter(F.col("gold_label") == F.col("predicted_label")).count()
    assert n >= 200
    assert agreed / n >= 0.6
    usable = deduped.filter(F.col("text").isNotNull() & (F.trim("text") != "")).count()
    assert predicted.count() == usable


def brute_force_rule_score(text, lexicon, w=None):
    """The same rules, one text at a time in plain Python."""
    import math
    import re

    from chirpwork.functions.rules import BOOSTERS, DAMPENERS, NEGATIONS, RuleWeights

    w = w or RuleWeights()
    if text is None:
        return 0.0
    ws = "[\t-\r\x1c-\x1f\x85 \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    raw = re.split(ws, text)
    words = [re.sub(r"^[\W_]+|[\W_]+$", "", t).lower() for t in raw]

    def caps(t):
        return any(ch.isupper() for ch in t) and t == t.upper()

    mixed = any(caps(t) for t in raw) and any(any(ch.isalpha() for ch in t) and not caps(t) for t in raw)
    but_at = words.index("but") + 1 if "but" in words else 0

    def degree(x):
        return w.degree if x in BOOSTERS else -w.degree if x in DAMPENERS else 0.0

    def negates(x):
        return x is not None and (x in NEGATIONS or x.endswith("n't") or x.endswith("n’t"))

    base = caps_sum = 0.0
    for i, (r, word) in enumerate(zip(raw, words)):
        v = lexicon.get(word, 0.0)
        if v == 0:
            continue
        prev = [words[i - k] if i - k >= 0 else None for k in (1, 2, 3)]
        sign = math.copysign(1.0, v)
        boost = degree(prev[0]) + degree(prev[1]) * 0.95 + degree(prev[2]) * 0.9
        mult = w.negation if any(negates(p) for p in prev) else 1.0
        place = i + 1
        contrast = w.before_but if but_at and place < but_at else w.after_but if but_at and place > but_at else 1.0
        base += (v + sign * boost) * mult * contrast
        if caps(r):
            caps_sum += sign * w.caps * mult * contrast
    total = base + (caps_sum if mixed else 0.0)
    qs = text.count("?")
    emphasis = min(text.count("!"), w.max_exclamations) * w.exclamation + (0.0 if qs < 2 else qs * 0.18 if qs < 4 else 0.96)
    if total > 0:
        total += emphasis
    elif total < 0:
        total -= emphasis
    return total / math.sqrt(total * total + w.alpha)


def test_rule_based_scores_match_a_brute_force_version(spark):
    # Made-up texts exercising every rule.
    texts = [
        "it is good",
        "it is not good at all",
        "very very good!!! but the ending was BAD",
        "extremely bad, hardly great?? really??",
        "GOOD GOOD GOOD",
        "we don't love it, and it isn’t great",
        "slightly good but somewhat bad but great",
        "  good\tgreat\nbad  ",
        "",
        None,
        "nothing to see here",
    ]
    lex = {"good": 1.9, "bad": -2.5, "great": 3.1, "love": 3.2}
    lex_df = spark.createDataFrame(list(lex.items()), "token string, valence double")
    df = tweets(spark, [{"tweet_id": i, "text": t} for i, t in enumerate(texts)])
    got = [r.sentiment for r in sentiment.rule_based_sentiment(df, lex_df).orderBy("tweet_id").collect()]
    want = [brute_force_rule_score(t, lex) for t in texts]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("n", [1000, 2000, 4000])
def test_comparisons_grow_with_the_texts_of_a_bucket(spark, n):
    """All texts share a bucket and its finer cut, as the variations of one campaign text do."""
    banded = spark.range(n).selectExpr("id node", "50L size", "7L bucket", "8L finer")
    tasks = duplicates._comparisons(banded).groupBy("bucket", "part").count().collect()
    assert n <= sum(r["count"] for r in tasks) <= 1.2 * n and max(r["count"] for r in tasks) < 700


def test_texts_that_resemble_no_other_leave_no_band_values(spark):
    texts = spark.range(2_000).select(F.col("id").alias("node"), F.array(*[F.xxhash64("id", F.lit(i)) for i in range(9)]).alias("grams"))
    twin = texts.filter("node = 7").select(F.lit(-7).cast("long").alias("node"), "grams")
    found = duplicates._shared_bands(texts.union(twin), 16, 4)
    assert sorted(map(tuple, found.groupBy("node", "size").count().collect())) == [(-7, 9, 16), (7, 9, 16)]
