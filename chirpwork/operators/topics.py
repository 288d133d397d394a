"""Topics found in the posts' own words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.functions.text import WHITESPACE_RUN_PATTERN, hashtags_in_text
from chirpwork.operators.layout import spread_for_cpu
from chirpwork.operators.posts import dedupe_posts
from chirpwork.operators.text import remove_stop_words
from chirpwork.sources.sinks import new_state_dir, stored

#: A word: from the first to the last letter or digit between white space.
WORD_PATTERN = rf"[\p{{L}}\p{{N}}](?:[^{WHITESPACE_RUN_PATTERN[1:-2]}]*[\p{{L}}\p{{N}}])?"

#: The posts are dealt into this many parts; each step of the fit reads the next one.
PARTS = 10

#: How fast later steps weigh less, as in Hoffman et al. (2010): (DELAY + step) ** -DECAY.
DELAY, DECAY = 1024, 0.51

#: A post's topics are settled when they change by less than this in a step, on average.
SETTLED = 1e-3

#: Posts that a task holds at a time, and their words that it works on at once.
POSTS_HELD = 100_000
WORDS_AT_ONCE = 20_000


def topic_words(posts: DataFrame) -> DataFrame:
    """(tweet_id, words): the words and hashtags of each post, without mentions and links."""
    said = F.lower(F.regexp_replace("text", r"https?://\S+|[@#][\p{L}\p{N}_]+", " "))
    tags = F.transform(hashtags_in_text("text"), lambda t: F.substring(t, 2, 100))
    words = F.concat(F.regexp_extract_all(said, F.lit(WORD_PATTERN), 0), tags)
    return posts.select("tweet_id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))


def known_terms(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(tweet_id, terms, part): each post's words as places in the vocabulary, without unknown ones."""

    def rows(batches):
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            words = batch.column(1)
            post = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
            found = pc.index_in(words.flatten().cast(pa.string()), value_set=known)
            held = np.bincount(post[found.is_valid().to_numpy(zero_copy_only=False)], minlength=len(words))
            ends = pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, found.drop_null())], ["tweet_id", "terms"])

    terms = texts.mapInArrow(rows, "tweet_id long, terms array<int>")
    return terms.withColumn("part", F.pmod(F.xxhash64("tweet_id"), F.lit(PARTS)).cast("int"))


def many_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in large tables, which hold many posts of each length."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= POSTS_HELD:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def expected(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0, by its series from x + 3 on."""
    y = x + 3
    return y * np.exp(-(0.5 + 1 / (12 * y)) / y - (3 * x * x + 6 * x + 2) / (x * (x + 1) * (x + 2)))


def equally_long(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Posts with equally many terms: their places in the batch, and their terms, a column for each post."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    starts, terms = np.cumsum(sizes) - sizes, lists.flatten().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        posts = np.flatnonzero(sizes == size)
        for some in np.array_split(posts, min(len(posts), -(-len(posts) * int(size) // WORDS_AT_ONCE))):
            yield some, terms[starts[some] + np.arange(size)[:, None]]


def mixtures(held: np.ndarray, prior: float) -> np.ndarray:
    """Weight of every topic in posts, from their words' weights by (topic, word, post)."""
    found = np.ones((held.shape[0], held.shape[2]), held.dtype)
    left, now = np.arange(held.shape[2]), found
    while len(left):
        share = expected(now)
        new = prior + share * (held / (share[:, None] * held).sum(0)).sum(1)
        open_ = np.abs(new - now).mean(0) > SETTLED
        now = new
        if open_.mean() < 0.8:
            found[:, left] = now
            left, now, held = left[open_], now[:, open_], held[:, :, open_]
    return found


def term_sums(posts: DataFrame, weights: np.ndarray, prior: float) -> np.ndarray:
    """How often each term stands for each topic in the posts, by (topic, term)."""
    topics, size = weights.shape
    names = [f"t{k}" for k in range(topics)]

    def rows(batches):
        sums = np.zeros((topics, size))
        for table in many_rows(batches):
            for _, terms in equally_long(table["terms"].chunk(0)):
                held = weights[:, terms]
                said = expected(mixtures(held, prior))[:, None] * held
                said /= said.sum(0)
                for k in range(topics):
                    sums[k] += np.bincount(terms.ravel(), said[k].ravel(), size)
        used = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, sums[:, used])], ["term", *names])

    told = posts.select("terms").mapInArrow(rows, ", ".join(["term int", *(f"{n} double" for n in names)]))
    found = told.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((topics, size))
    sums[:, found["term"].to_numpy()] = [found[n].to_numpy() for n in names]
    return sums


def term_weights(counts: np.ndarray) -> np.ndarray:
    return (expected(counts) / expected(counts.sum(1, keepdims=True))).astype("float32") + np.float32(1e-30)


def fit_topics(posts: DataFrame, size: int, topics: int, iterations: int, seed: int) -> np.ndarray:
    """Counts by (topic, term) of a topic model over all posts (terms, part), by online variational Bayes."""
    held = {r.part: r.n for r in posts.filter(F.size("terms") > 0).groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = np.random.default_rng(seed).gamma(100, 0.01, (topics, size))
    for step in range(iterations):
        part = sorted(held)[step % len(held)]
        sums = term_sums(posts.filter(F.col("part") == part), term_weights(counts), 1 / topics)
        rate = (DELAY + step + 1) ** -DECAY
        counts = (1 - rate) * counts + rate * (1 / topics + sums * sum(held.values()) / held[part])
    return counts


def main_topics(posts: DataFrame, weights: np.ndarray, prior: float) -> DataFrame:
    """(tweet_id, topic, share): the topic with the largest share of each post, NULL without known words."""

    def rows(batches):
        for table in many_rows(batches):
            topic, share = np.full(table.num_rows, -1), np.zeros(table.num_rows)
            for some, terms in equally_long(table["terms"].chunk(0)):
                found = mixtures(weights[:, terms], prior)
                topic[some], share[some] = found.argmax(0), found.max(0) / found.sum(0)
            none = topic < 0
            columns = [table["tweet_id"].chunk(0), pa.array(topic, pa.int32(), mask=none), pa.array(share, mask=none)]
            yield pa.RecordBatch.from_arrays(columns, ["tweet_id", "topic", "share"])

    return posts.select("tweet_id", "terms").mapInArrow(rows, "tweet_id long, topic int, share double")


def post_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    topics: int = 10,
    iterations: int = 30,
    most_words: int = 20_000,
    common: float = 0.1,
    shown: int = 8,
    seed: int = 7,
) -> DataFrame:
    """The main topic of every post, from a topic model of word counts (latent Dirichlet allocation).

    The model is fitted to all posts, a tenth in each step (online variational
    Bayes), over the `most_words` most frequent words that at most a share of
    `common` of the posts hold: more common ones tell no topics apart.  Stop
    words and words without a letter don't count.  Returns tweet_id, topic, its
    share of the post, and the topic's `shown` heaviest words.  Posts without a
    known word get the topic that most posts have, with a share of NULL.
    """
    texts = stored(spread_for_cpu(topic_words(dedupe_posts(posts).select("tweet_id", "text"))))
    holding = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    telling = remove_stop_words(holding.filter(F.col("word").rlike(r"\p{L}")), stop_words, "word")
    most = common * texts.filter(F.size("words") > 0).count()
    vocabulary = [r.word for r in telling.filter(F.col("n") <= most).orderBy(F.col("n").desc(), "word").limit(most_words).collect()]
    if not vocabulary:
        none = F.array().cast("array<string>").alias("words")
        return texts.select("tweet_id", F.lit(0).alias("topic"), F.lit(None).cast("double").alias("share"), none)
    path = new_state_dir(posts.sparkSession, "topics")
    known_terms(texts, vocabulary).write.partitionBy("part").parquet(path)
    terms = posts.sparkSession.read.schema("tweet_id long, terms array<int>, part int").parquet(path)
    counts = fit_topics(terms, len(vocabulary), topics, iterations, seed)
    heaviest = np.argsort(-counts / counts.sum(1, keepdims=True), axis=1, kind="stable")[:, :shown]
    words = posts.sparkSession.createDataFrame([(t, [vocabulary[i] for i in row]) for t, row in enumerate(heaviest)], "topic int, words array<string>")
    main = stored(main_topics(terms, term_weights(counts), 1 / topics))
    usual = main.agg(F.mode("topic", deterministic=True)).first()[0]
    return main.withColumn("topic", F.coalesce("topic", F.lit(usual))).join(F.broadcast(words), "topic").select("tweet_id", "topic", "share", "words")


ship_with_tasks(__name__)
