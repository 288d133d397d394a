"""Taking accounts, their posts and every mention of them out of a data set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column
from chirpwork.functions.parsing import present
from chirpwork.operators.sharing import ANY_MENTION_PATTERN
from chirpwork.sources.sinks import stored

#: What a mention of an erased account becomes.
DELETED = "deleted"


class PostData(NamedTuple):
    """The tables that hold data about accounts."""

    tweets: DataFrame
    user_snapshots: DataFrame
    sentiment_annotations: DataFrame


def _account(c) -> Column:
    """The mark of an account id; NULL for NULL."""
    return F.concat(F.lit("id:"), as_column(c))


def _name(c) -> Column:
    """The mark of a screen name, whatever its case; NULL where there is none."""
    c = as_column(c)
    return F.when(present(c) & (c != ""), F.concat(F.lit("name:"), F.lower(c)))


def _without_mentions(text: Column, marks: Column) -> Column:
    """The text with `@deleted` for each mention of a name in `marks`."""

    def masked(piece: Column, i: Column) -> Column:
        name = F.regexp_extract(piece, f"^{ANY_MENTION_PATTERN[1:]}", 0)
        rest = F.substr(piece, F.length(name) + 1)
        return F.when((i > 0) & F.array_contains(marks, _name(name)), F.concat(F.lit(DELETED), rest)).otherwise(piece)

    return F.array_join(F.transform(F.split(text, "@", -1), masked), "@")


def erase_accounts(data: PostData, accounts: DataFrame) -> PostData:
    """`data` without the accounts in `accounts` (user_id_str).

    - Their posts go, as do posts without an author id under one of their names,
      every other version of these posts, and the annotations of all of them.
    - Their snapshots go.
    - Remaining posts stay as they are, repeated rows included, but a reply to
      an erased name loses its target and a mention becomes `@deleted`.

    Erased names are all that the accounts ever had in posts or snapshots, also
    where another account used one too.  Erasing again changes nothing.

    Neither the accounts nor their names need to fit in memory: each post's
    author, reply target and mentions are looked up in one join, and whole posts
    are joined once, with what was found.  The erased names
    stay in the session's checkpoint folder until that is cleared.
    """
    tweets = data.tweets
    listed = accounts.select("user_id_str").filter("user_id_str IS NOT NULL").distinct()
    known = tweets.select("user_id_str", "screen_name").union(data.user_snapshots.select("user_id_str", "screen_name"))
    names = known.distinct().join(listed, "user_id_str", "left_semi").select(_name("screen_name").alias("mark"))
    erased = stored(listed.select(_account("user_id_str").alias("mark")).union(names.filter("mark IS NOT NULL")).distinct())

    # One row per post holds the marks of all its versions, which does no harm: each version only asks for its own.
    # Rows without a post id go by their contents.
    contents = F.xxhash64("user_id_str", "screen_name", "in_reply_to_screen_name", "text")
    post = [F.coalesce("tweet_id", contents).alias("_post"), F.col("tweet_id").isNull().alias("_nameless")]
    mentions = F.transform(F.regexp_extract_all("text", F.lit(ANY_MENTION_PATTERN), 0), lambda m: _name(F.substr(m, F.lit(2))))
    author = F.coalesce(_account("user_id_str"), _name("screen_name"))
    marks = F.array_compact(F.array_union(F.array(author, _name("in_reply_to_screen_name")), F.coalesce(mentions, F.array().cast("array<string>"))))
    asked = tweets.select(*post, author.alias("author"), F.explode(marks).alias("mark"))
    held = asked.select("_post", "_nameless", "mark", F.coalesce(F.col("mark") == F.col("author"), F.lit(False)).alias("by")).join(erased, "mark", "left_semi")
    found = stored(held.groupBy("_post", "_nameless").agg(F.collect_set("mark").alias("_marks"), F.bool_or("by").alias("_gone")))
    gone = found.filter("_gone AND NOT _nameless").select(F.col("_post").alias("tweet_id"))

    marked = tweets.select("*", *post).join(found, ["_post", "_nameless"], "left")
    reply = _name("in_reply_to_screen_name")
    answers_erased = F.coalesce(F.array_contains("_marks", reply), F.lit(False))
    changed = {
        "in_reply_to_screen_name": F.when(~answers_erased, F.col("in_reply_to_screen_name")),
        "text": F.when(F.col("_marks").isNull(), F.col("text")).otherwise(_without_mentions(F.col("text"), F.col("_marks"))),
    }
    remaining = marked.filter("_gone IS NOT TRUE")
    return PostData(
        remaining.select(*[changed.get(c, F.col(c)).alias(c) for c in tweets.columns]),
        data.user_snapshots.join(listed, "user_id_str", "left_anti").select(data.user_snapshots.columns),
        data.sentiment_annotations.join(gone, "tweet_id", "left_anti").select(data.sentiment_annotations.columns),
    )
