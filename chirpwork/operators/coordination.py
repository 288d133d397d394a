"""Accounts that push the same hashtags at the same time, and the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.parsing import post_time
from chirpwork.functions.text import hashtags_in_text
from chirpwork.operators.graph import connected_components
from chirpwork.operators.posts import dedupe_posts
from chirpwork.sources.sinks import stored


def _slots(posts: DataFrame, window: int) -> DataFrame:
    """(combination, account, slot, first, last): when each account posted exactly that set of hashtags.

    Time is cut into slots as long as the window; `first` and `last` are the
    account's earliest and latest post in a slot, in seconds.
    """
    kept = dedupe_posts(posts).filter(F.col("user_id_str").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, post_time("created_at"))
    tagged = kept.select(
        F.array_sort(F.array_distinct(hashtags_in_text("text"))).alias("tags"),
        F.col("user_id_str").alias("account"),
        seconds.alias("at"),
    ).filter((F.size("tags") >= 2) & F.col("at").isNotNull())
    slot = F.floor(F.col("at") / window).alias("slot")
    return tagged.groupBy(F.array_join("tags", " ").alias("combination"), "account", slot).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )


def _with_rarity(slots: DataFrame, repeats: int) -> DataFrame:
    """The slots of combinations that several accounts used; all but an account's `repeats` - 1 commonest ones are `rare`."""
    uses = slots.select("combination", "account").distinct()
    common = uses.groupBy("combination").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    order = Window.partitionBy("account").orderBy(F.col("n").desc(), "combination")
    marked = uses.join(common, "combination").select("combination", "account", (F.row_number().over(order) >= repeats).alias("rare"))
    return slots.join(marked, ["combination", "account"])


def _within(one: DataFrame, other: DataFrame, on: list[str], window: int) -> DataFrame:
    """Slots of `one` and `other` that agree in the columns `on` and have posts at most `window` seconds apart."""
    near = F.explode(F.array(*[F.col("slot") + step for step in (-1, 0, 1)]))
    later = other.withColumnsRenamed({"first": "_first", "last": "_last"})
    close = F.greatest(F.col("_first") - F.col("last"), F.col("first") - F.col("_last")) <= window
    return one.withColumn("slot", near).join(later, [*on, "slot"]).filter(close)


def _counted(shared: DataFrame) -> DataFrame:
    """(account_a, account_b, combinations) from rows with the account, its partner and a combination they share."""
    pair = [F.least("account", "partner").alias("account_a"), F.greatest("account", "partner").alias("account_b")]
    return shared.select(*pair, "combination").distinct().groupBy("account_a", "account_b").agg(F.count(F.lit(1)).alias("combinations"))


def account_pairs(posts: DataFrame, window: int = 3600, repeats: int = 2) -> DataFrame:
    """(account_a, account_b, combinations) for accounts that share at least `repeats` hashtag combinations.

    Two accounts share a combination if both posted exactly that set of two or
    more hashtags within `window` seconds.  Such posts lie in the same slot or in
    neighbouring ones, so an account counts once per slot, however much it posts.

    Accounts that share enough combinations also share one that is `rare` for at
    least one of them.  So pairs are found and counted where one side is rare, and
    hashtags that everybody uses don't make a pair of everybody.  The combinations
    common for both, at most `repeats` - 1 of them, are then added for the pairs
    found, looked up from the account that used them less.
    """
    slots = stored(_with_rarity(_slots(posts, window), repeats))
    partners = slots.withColumnsRenamed({"account": "partner", "rare": "_rare"})
    found = _within(slots.filter("rare"), partners, ["combination"], window).filter("account < partner OR NOT _rare")
    pairs = stored(_counted(found))

    common = slots.filter("NOT rare").drop("rare")
    held = common.groupBy("account").agg(F.collect_set("combination").alias("names"), F.count(F.lit(1)).alias("uses"))
    held_a, held_b = (held.select(*[F.col(c).alias(f"{c}_{side}") for c in held.columns]) for side in "ab")
    both = pairs.join(held_a, "account_a").join(held_b, "account_b").filter(F.arrays_overlap("names_a", "names_b"))
    a, b, a_less = F.col("account_a"), F.col("account_b"), F.col("uses_a") <= F.col("uses_b")
    asked = both.select(F.when(a_less, a).otherwise(b).alias("account"), F.when(a_less, b).otherwise(a).alias("partner"))
    added = _within(asked.join(common, "account"), common.withColumnRenamed("account", "partner"), ["combination", "partner"], window)

    every = pairs.unionByName(_counted(added)).groupBy("account_a", "account_b").agg(F.sum("combinations").alias("combinations"))
    return every.filter(F.col("combinations") >= repeats)


def coordinated_accounts(posts: DataFrame, window: int = 3600, repeats: int = 2) -> DataFrame:
    """`account_pairs` with the group that each pair belongs to: all accounts connected through such pairs.

    `group_id` is the smallest account of the group, `group_size` its number of accounts.
    """
    pairs = stored(account_pairs(posts, window, repeats))
    groups = connected_components(pairs.select(F.col("account_a").alias("a"), F.col("account_b").alias("b")))
    named = groups.select(F.col("name").alias("account_a"), F.col("component").alias("group_id"), F.col("size").alias("group_size"))
    return pairs.join(named, "account_a").select("account_a", "account_b", "combinations", "group_id", "group_size")
