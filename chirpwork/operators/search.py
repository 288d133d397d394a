"""Full-text search over the posts from a stored word index, ranked by BM25 (Robertson et al., 1995)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpwork.functions.text import lexicon_tokens
from chirpwork.operators.posts import dedupe_posts
from chirpwork.operators.ranking import top_k
from chirpwork.operators.text import remove_stop_words

#: Folders over which the index spreads its words; a search reads only those of its words.
WORD_FOLDERS = 64

#: Characters of the posts whose words one task counts, about.
TASK_CHARACTERS = 4_000_000

WORDS_SCHEMA = "tweet_id bigint, word string, times bigint, length bigint, leads boolean, folder int"

#: How soon repeats of a word stop to count, and how much long posts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: Spark passes lists of up to ten values to the Parquet reader as they are, and of longer ones only the range.
LISTED_VALUES = 10


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def build_search_index(posts: DataFrame, stop_words: DataFrame, index: str) -> None:
    """Store the word index of all posts in the new folder `index`.

    - `texts`: the posts' texts, sorted by id.
    - `words`: per word and post, how often the post has it (`times`), the post's
      number of words (`length`) and whether the row `leads` the post's rows, in
      folders by the word's hash and sorted by word.
    - `totals`: the number of posts with words and their mean length.

    Texts are dealt out by id before they are cut into words, so that counting
    the words of a post needs no shuffle.  The number of parts grows with the
    texts, since a task holds the words of its part in memory.
    """
    spark = posts.sparkSession
    texts = dedupe_posts(posts).select("tweet_id", "text").filter("text IS NOT NULL")
    texts.repartitionByRange("tweet_id").sortWithinPartitions("tweet_id").write.parquet(f"{index}/texts")
    written = spark.read.parquet(f"{index}/texts")
    characters = written.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, 1 + characters // TASK_CHARACTERS)
    dealt = written.repartition(parts, "tweet_id")
    tokens = dealt.select("tweet_id", F.explode(lexicon_tokens("text")).alias("word")).filter("word <> ''")
    counts = remove_stop_words(tokens, stop_words, "word").groupBy("tweet_id", "word").agg(F.count(F.lit(1)).alias("times"))
    post = Window.partitionBy("tweet_id")
    words = counts.select(
        "*",
        F.sum("times").over(post).alias("length"),
        (F.col("word") == F.min("word").over(post)).alias("leads"),
        _folder(F.col("word")).alias("folder"),
    )
    sorted_words = words.hint("rebalance", "folder").sortWithinPartitions("folder", "word", "tweet_id")
    sorted_words.write.partitionBy("folder").parquet(f"{index}/words")
    size = F.count_if("leads")
    stored = spark.read.schema(WORDS_SCHEMA).parquet(f"{index}/words")
    totals = stored.agg(size.alias("posts"), F.try_divide(F.sum("times"), size).alias("mean_length"))
    totals.write.parquet(f"{index}/totals")


def search_posts(spark: SparkSession, index: str, phrase: str, n: int = 100) -> DataFrame:
    """The `n` posts that fit the phrase best: rank, tweet_id, score, text.

    Case, order and repetition of the phrase's words don't matter, and its stop
    words are not in the index.  Only the phrase's words are read from it, and
    then the parts of the texts that hold the posts found.
    """
    asked = spark.createDataFrame([(phrase,)], "phrase string").select(F.explode(F.array_distinct(lexicon_tokens("phrase"))).alias("word"))
    listed = asked.select("word", _folder(F.col("word")).alias("folder")).collect()
    hits = spark.read.schema(WORDS_SCHEMA).parquet(f"{index}/words").filter(
        F.col("folder").isin([r.folder for r in listed]) & F.col("word").isin([r.word for r in listed])
    )
    totals = spark.read.parquet(f"{index}/totals")
    every, mean = totals.select("posts").scalar(), totals.select("mean_length").scalar()
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.ln(1 + (every - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    # At most one row for each word of the phrase.
    scored = hits.join(F.broadcast(holders), "word").groupBy("tweet_id").agg(F.sum(part).alias("score"))
    best = top_k(scored, [F.round("score", 9).desc(), F.col("tweet_id")], n).select("rank", "tweet_id", "score").collect()
    ids = sorted(r.tweet_id for r in best)
    chosen = [F.col("tweet_id").isin(ids[i : i + LISTED_VALUES]) for i in range(0, len(ids), LISTED_VALUES)]
    texts = spark.read.parquet(f"{index}/texts").filter(reduce(or_, chosen, F.lit(False)))
    ranked = spark.createDataFrame([tuple(r) for r in best], "rank int, tweet_id bigint, score double")
    return texts.join(F.broadcast(ranked), "tweet_id").select("rank", "tweet_id", "score", "text")
