"""Lexicon sentiment of posts, and its breakdowns by keyword, candidate, day and language.

Scoring is a projection: the lexicon is folded into one value that Spark ships
with the plan, and each text's tokens are looked up inside the task.  No post
is shuffled to be scored.  From a lexicon above the size bound, each text gets
the entries of its own tokens by a join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.parsing import present
from chirpwork.functions.lookup import DEFAULT_MAX_LOOKUP_ROWS, fits_lookup, lookup_value
from chirpwork.functions.rules import RuleWeights, rule_score, text_facts
from chirpwork.functions.sentiment import (
    DEFAULT_ALPHA,
    DEFAULT_THRESHOLD,
    LABELS,
    LEXICON_PARTS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    lexicon_part,
    lexicon_score,
    sentiment_label,
)
from chirpwork.functions.text import contains_any, lexicon_tokens
from chirpwork.operators.filters import DEFAULT_END, DEFAULT_START, match_keywords
from chirpwork.operators.keyword_join import containing_rows
from chirpwork.operators.layout import spread_for_cpu
from chirpwork.operators.timeline import dated_posts
from chirpwork.sources.sinks import reliable_checkpoint


def inlined_lexicon(lexicon: DataFrame) -> Column:
    """The lexicon as one value: an array of small maps, found by the token's hash."""
    entries = F.map_from_entries(F.collect_list(F.struct("token", "valence"))).alias("entries")
    parts = lexicon.groupBy(lexicon_part(F.col("token"), F.lit(LEXICON_PARTS)).alias("part")).agg(entries)
    every = lexicon.sparkSession.range(LEXICON_PARTS).select(F.col("id").cast("int").alias("part"))
    in_order = F.array_sort(F.collect_list(F.struct("part", "entries")), lambda a, b: a["part"] - b["part"])
    value = F.transform(in_order, lambda p: p["entries"])
    return every.join(parts, "part", "left").agg(value.alias("value")).scalar()


def with_lexicon(
    posts: DataFrame, lexicon: DataFrame, text: str, tokens: Column, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS
) -> DataFrame:
    """Every row with `_lexicon`, which holds the valences of all `tokens` of its text.

    Up to `max_rows` entries travel with the plan as a whole.  From a larger
    lexicon, each distinct text gets the entries of its own tokens by a join;
    they are stored without a partitioning by key, so that Spark can split a
    text that very many rows repeat.  A stream needs a lexicon within the bound.
    """
    if fits_lookup(lexicon, max_rows):
        return posts.withColumn("_lexicon", inlined_lexicon(lexicon))
    key = F.xxhash64(text)
    texts = posts.filter(F.col(text).isNotNull()).groupBy(key.alias("_key")).agg(F.first(text).alias(text))
    found = texts.select("_key", F.explode(F.array_distinct(tokens)).alias("token")).join(lexicon, "token")
    entries = F.map_from_entries(F.collect_list(F.struct("token", "valence")))
    own = found.groupBy("_key").agg(F.array(entries).alias("_lexicon"))
    stored = reliable_checkpoint(own.repartition(posts.sparkSession.sparkContext.defaultParallelism))
    return posts.withColumn("_key", key).join(stored, "_key", "left").drop("_key")


def score_posts(
    posts: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    alpha: float = DEFAULT_ALPHA,
    threshold: float = DEFAULT_THRESHOLD,
    max_lexicon_rows: int = DEFAULT_MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Every row with `sentiment` (compound lexicon score) and `sentiment_label`."""
    with_lex = with_lexicon(posts, lexicon, text, lexicon_tokens(text), max_lexicon_rows)
    scored = with_lex.withColumn("sentiment", lexicon_score(F.col(text), F.col("_lexicon"), alpha)).drop("_lexicon")
    return scored.withColumn("sentiment_label", sentiment_label("sentiment", threshold))


def tweet_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of every row, repeated rows kept."""
    return score_posts(spread_for_cpu(posts.select("tweet_id", "collected_at", "text")), lexicon).select(
        "tweet_id", "collected_at", "sentiment", "sentiment_label"
    )


def _label_counts() -> list[Column]:
    lab = F.col("sentiment_label")
    return [F.count_if(lab == F.lit(v)).alias(v) for v in LABELS]


def _percent(part: str, total: str) -> Column:
    return F.when(F.col(total) > 0, F.lit(100.0) * F.col(part) / F.col(total)).otherwise(F.lit(0.0))


def sentiment_counts(posts: DataFrame, keywords: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """Rows per label among rows naming any keyword; all three labels listed."""
    scored = score_posts(match_keywords(posts.select("text"), keywords), lexicon)
    one = scored.agg(*_label_counts())
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("sentiment_label"), F.col(v).alias("count")) for v in LABELS])
        ).alias("r")
    ).select("r.sentiment_label", "r.count")


def sentiment_share(posts: DataFrame, keywords: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """Matched rows and unrounded label percentages; no row when nothing matches."""
    scored = score_posts(match_keywords(posts.select("text"), keywords), lexicon)
    one = scored.agg(F.count(F.lit(1)).alias("matched"), *_label_counts())
    return one.filter(F.col("matched") > 0).select(
        "matched", *[_percent(v, "matched").alias(v) for v in (POSITIVE, NEUTRAL, NEGATIVE)]
    )


def candidate_list(candidates: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> Column:
    """All candidates as one array of (entity, aliases), ordered by entity."""
    return lookup_value(
        candidates,
        F.array_sort(F.collect_list(F.struct(F.col("entity").alias("entity"), F.col("aliases").alias("aliases")))),
        max_rows,
    )


def named_entities(text: Column, cands: Column) -> Column:
    """Entities whose aliases occur in the lower-cased text, as an array.

    The text is lower-cased once and bound to a lambda variable, so the
    alias checks reuse it instead of lower-casing it again for every alias.
    """

    def hits(lowered: Column) -> Column:
        named = F.filter(cands, lambda c: contains_any(lowered, c["aliases"]))
        return F.transform(named, lambda c: c["entity"])

    once = F.get(F.transform(F.array(F.lower(text)), hits), 0)
    return F.when(text.isNotNull(), once).otherwise(F.array().cast("array<string>"))


def with_entities(posts: DataFrame, candidates: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The kept columns and `_entities`, the candidates each row names."""
    with_cands = spread_for_cpu(posts).select(*keep, "text", candidate_list(candidates).alias("_cands"))
    return with_cands.select(*keep, named_entities(F.col("text"), F.col("_cands")).alias("_entities"))


def entity_mentions(
    posts: DataFrame, candidates: DataFrame, keep: Sequence[str] = (), max_rows: int = DEFAULT_MAX_LOOKUP_ROWS
) -> DataFrame:
    """One row per (row, named candidate) with `entity` and the kept columns.

    Up to `max_rows` candidates travel with the plan.  More are joined to the
    texts on short pieces of their aliases, with the same result.
    """
    if fits_lookup(candidates, max_rows):
        with_names = with_entities(posts, candidates, keep)
        return with_names.filter(F.size("_entities") > 0).select(*keep, F.explode("_entities").alias("entity"))
    aliases = candidates.select("entity", "aliases", F.posexplode("aliases").alias("_place", "_alias"))
    lowered = posts.select(*keep, F.lower("text").alias("_text"))
    # A text may hold several aliases of a candidate; the first of them counts.
    earlier = F.slice("aliases", F.lit(1), F.col("_place"))
    repeated = F.coalesce(contains_any(F.col("_text"), earlier), F.lit(False))
    return containing_rows(lowered, "_text", aliases, "_alias").filter(~repeated).select(*keep, "entity")


def scored_mentions(
    posts: DataFrame,
    candidates: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str] = (),
    max_rows: int = DEFAULT_MAX_LOOKUP_ROWS,
) -> DataFrame:
    """`entity_mentions` with the score and label of the row; each row is scored once."""
    scores = ["sentiment", "sentiment_label"]
    if not fits_lookup(candidates, max_rows):
        scored = score_posts(posts.select(*keep, "text"), lexicon)
        return entity_mentions(scored, candidates, [*keep, *scores], max_rows).select(*keep, "entity", *scores)
    named = with_entities(posts, candidates, [*keep, "text"]).filter(F.size("_entities") > 0)
    return score_posts(named, lexicon).select(*keep, F.explode("_entities").alias("entity"), *scores)


def _zero_filled(per_entity: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every candidate, with the per-entity aggregate or zeros."""
    base = candidates.select("entity")
    j = base.join(per_entity, "entity", "left")
    return j.select(
        "entity",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        *[F.coalesce(v, F.lit(0)).cast("bigint").alias(v) for v in LABELS],
    )


def sentiment_by_candidate(posts: DataFrame, candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Label percentages per candidate in one pass; zeros for a candidate never named.

    A row is scored once, then counted for every candidate it names.
    """
    mentions = scored_mentions(posts, candidates, lexicon)
    per_entity = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("posts"), *_label_counts())
    filled = _zero_filled(per_entity, candidates)
    return filled.select(
        "entity", "posts", *[_percent(v, "posts").alias(v) for v in (POSITIVE, NEUTRAL, NEGATIVE)]
    )


def candidate_mentions_daily(
    posts: DataFrame, candidates: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Rows naming each candidate per post date."""
    d = dated_posts(posts, start, end)
    m = entity_mentions(d, candidates, keep=["post_date"])
    return m.groupBy(F.col("post_date").alias("created_at"), "entity").agg(F.count(F.lit(1)).alias("posts"))


def candidate_sentiment_daily(
    posts: DataFrame, candidates: DataFrame, lexicon: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per (post date, candidate): rows, mean score and positive and negative shares."""
    d = dated_posts(posts, start, end).select("post_date", "text")
    mentions = scored_mentions(d, candidates, lexicon, ["post_date"])
    agg = mentions.groupBy(F.col("post_date").alias("created_at"), "entity").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment").alias("avg_sentiment"),
        *_label_counts(),
    )
    return agg.select(
        "created_at",
        "entity",
        "posts",
        "avg_sentiment",
        _percent(POSITIVE, "posts").alias("positive"),
        _percent(NEGATIVE, "posts").alias("negative"),
    )


def sentiment_by_language(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per language: rows, mean score and label shares."""
    kept = spread_for_cpu(posts.filter(present("lang")).select("lang", "text"))
    scored = score_posts(kept, lexicon)
    agg = scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("avg_sentiment"), *_label_counts()
    )
    return agg.select(
        "lang", "posts", "avg_sentiment", *[_percent(v, "posts").alias(v) for v in (POSITIVE, NEUTRAL, NEGATIVE)]
    )


def candidate_cooccurrence(
    posts: DataFrame, candidates: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS
) -> DataFrame:
    """Rows naming both candidates of an unordered pair (entity_a < entity_b)."""
    if fits_lookup(candidates, max_rows):
        named = with_entities(posts, candidates, []).select(F.array_sort("_entities").alias("e"), F.lit(1).alias("n"))
    else:
        texts = posts.groupBy("text").agg(F.count(F.lit(1)).alias("n")).withColumn("_key", F.xxhash64("text"))
        mentions = entity_mentions(texts, candidates, ["_key", "n"], max_rows)
        named = mentions.groupBy("_key", "n").agg(F.array_sort(F.collect_list("entity")).alias("e"))
    named = named.filter(F.size("e") >= 2)
    pairs = named.select(
        F.explode(
            F.flatten(
                F.transform(
                    "e",
                    lambda a, i: F.transform(
                        F.slice("e", i + 2, F.size("e")),
                        lambda b: F.struct(a.alias("entity_a"), b.alias("entity_b")),
                    ),
                )
            )
        ).alias("p"),
        "n",
    )
    return pairs.groupBy(F.col("p.entity_a").alias("entity_a"), F.col("p.entity_b").alias("entity_b")).agg(
        F.sum("n").alias("posts")
    )


def entity_aliases(candidates: DataFrame) -> DataFrame:
    """Search keywords per candidate: the lower-cased name and its second word."""
    lowered = F.lower(F.trim("entity"))
    second = F.get(F.split(lowered, " +"), 1)
    return candidates.select("entity", F.array_compact(F.array(lowered, second)).alias("aliases"))


def rule_based_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    weights: RuleWeights = RuleWeights(),
    max_lexicon_rows: int = DEFAULT_MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Rule-adjusted score and label of every row, repeated rows kept.

    Valences are adjusted for capitals, degree words, negation, a
    contrastive "but" and exclamation and question marks before scaling.
    Each row is scored by itself: only its words that are in the lexicon are
    adjusted, each with its three predecessors.
    """
    facts = ["tweet_id", "collected_at", "text", *text_facts(F.col("text"))]
    rows = spread_for_cpu(posts.select("tweet_id", "collected_at", "text")).select(*facts)
    with_lex = with_lexicon(rows, lexicon, "text", lexicon_tokens("text"), max_lexicon_rows)
    scored = with_lex.select("tweet_id", "collected_at", rule_score(F.col("_lexicon"), weights).alias("sentiment"))
    return scored.withColumn("sentiment_label", sentiment_label("sentiment"))


def hashtag_sentiment(posts: DataFrame, lexicon: DataFrame, min_posts: int = 5) -> DataFrame:
    """Per hashtag in the texts: posts using it, mean score and label shares.

    A post counts once for each distinct hashtag it contains; hashtags used
    in fewer than `min_posts` rows are left out.  Each row is scored once.
    """
    from chirpwork.functions.text import hashtags_in_text

    texts = spread_for_cpu(posts.filter(F.col("text").isNotNull()).select("text"))
    scored = score_posts(texts, lexicon)
    tagged = scored.select(
        F.explode(F.array_distinct(hashtags_in_text("text"))).alias("hashtag"), "sentiment", "sentiment_label"
    )
    agg = tagged.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("avg_sentiment"), *_label_counts()
    )
    return agg.filter(F.col("posts") >= min_posts).select(
        "hashtag", "posts", "avg_sentiment", *[_percent(v, "posts").alias(v) for v in (POSITIVE, NEUTRAL, NEGATIVE)]
    )


def candidate_reach(posts: DataFrame, candidates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per (post date, candidate): rows naming it, distinct authors, and how many are replies.

    Many rows from few authors point to one account's volume; many authors
    to a broad discussion.
    """
    d = dated_posts(posts, start, end).withColumn("_reply", present("in_reply_to_screen_name"))
    m = entity_mentions(d, candidates, keep=["post_date", "user_id_str", "_reply"])
    return m.groupBy(F.col("post_date").alias("created_at"), "entity").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id_str").alias("authors"),
        F.count_if("_reply").alias("replies"),
    )
