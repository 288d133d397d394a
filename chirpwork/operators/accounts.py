"""Account profiles from crawl snapshots: the latest profile and the version history.

Both need only the snapshots of an account, so stored results can be built
again for those accounts that have new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = [
    "user_id_str",
    "snapshot_at",
    "screen_name",
    "display_name",
    "description",
    "location",
    "followers_count",
    "friends_count",
    "verified",
    "account_created_at",
]
VERSIONED = ["screen_name", "display_name", "location", "verified"]


def current_accounts(snapshots: DataFrame) -> DataFrame:
    """Latest distinct snapshot of every account, and its number of distinct snapshots.

    Exact copies are removed by a distinct (a grouped aggregate on all columns), then the
    latest per account is the maximum of a struct led by the snapshot time
    and the screen name.  Both aggregates are partial per map task, so an
    account with a third of all snapshots does not land whole in one task.
    """
    distinct = snapshots.select(*ACCOUNT_COLUMNS).distinct()
    rest = [c for c in ACCOUNT_COLUMNS if c not in ("user_id_str", "snapshot_at", "screen_name")]
    key = F.struct("snapshot_at", "screen_name", *rest)
    latest = distinct.groupBy("user_id_str").agg(F.max(key).alias("_v"), F.count(F.lit(1)).alias("snapshots"))
    return latest.select(
        "user_id_str", *[F.col(f"_v.{c}").alias(c) for c in ACCOUNT_COLUMNS if c != "user_id_str"], "snapshots"
    )


def _version_order() -> list[F.Column]:
    return [F.col("snapshot_at").asc(), *[F.col(c).asc_nulls_first() for c in VERSIONED]]


def _order_key() -> F.Column:
    """The version order as one comparable struct (NULL fields sort first)."""
    return F.struct("snapshot_at", *VERSIONED)


def account_history(snapshots: DataFrame, bucket: str = "hour") -> DataFrame:
    """Validity periods of each account's handle, name, location and verified flag.

    Distinct snapshots are ordered per account by time, then screen name; a
    version starts where any versioned attribute differs from the previous
    snapshot (NULL equals NULL).  `valid_to` is the next version's start.

    Ordering is done in two levels so that no task holds a whole account:
    rows are compared with their predecessor inside (account, hour) windows,
    and the first row of each hour is compared with the last version of the
    account's previous hour, found from one summary row per (account, hour).
    """
    d = snapshots.select("user_id_str", "snapshot_at", *VERSIONED).distinct().withColumn(
        "_b", F.date_trunc(bucket, "snapshot_at")
    )
    attrs = F.struct(*VERSIONED)
    in_bucket = Window.partitionBy("user_id_str", "_b").orderBy(*_version_order())
    per_account = Window.partitionBy("user_id_str").orderBy("_b")

    last_of_bucket = d.groupBy("user_id_str", "_b").agg(F.max_by(attrs, _order_key()).alias("_last"))
    prev_bucket = last_of_bucket.select(
        "user_id_str", "_b", F.lag("_last").over(per_account).alias("_prev_bucket_last")
    )
    rows = d.select(
        "*",
        F.lag(attrs).over(in_bucket).alias("_prev_in_bucket"),
        (F.row_number().over(in_bucket) == 1).alias("_first_in_bucket"),
    ).join(prev_bucket, ["user_id_str", "_b"])
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket"))
    changed = prev.isNull()
    for c in VERSIONED:
        changed = changed | ~F.col(c).eqNullSafe(prev[c])
    starts = rows.filter(changed).select("user_id_str", "_b", "snapshot_at", *VERSIONED)

    first_start = starts.groupBy("user_id_str", "_b").agg(F.min("snapshot_at").alias("_first"))
    next_bucket = first_start.select(
        "user_id_str", "_b", F.lead("_first").over(per_account).alias("_next_bucket_first")
    )
    versions = starts.select(
        "*", F.lead("snapshot_at").over(in_bucket).alias("_next_in_bucket")
    ).join(next_bucket, ["user_id_str", "_b"])
    valid_to = F.coalesce("_next_in_bucket", "_next_bucket_first")
    return versions.select(
        "user_id_str",
        *VERSIONED,
        F.col("snapshot_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def account_growth(snapshots: DataFrame) -> DataFrame:
    """Follower and friend counts at each account's first and last snapshot, and their change.

    Each count is taken over the account's snapshots where it is known: the
    earliest one (on a tie of times, the smaller count) and the latest one (on
    a tie, the larger count).  One grouped aggregate, partial per map task.
    """
    aggs = []
    for c in ("followers_count", "friends_count"):
        name = c.replace("_count", "")
        known = F.col(c).isNotNull()
        key = F.when(known, F.struct("snapshot_at", c))
        aggs += [
            F.min_by(c, key).alias(f"{name}_first"),
            F.max_by(c, key).alias(f"{name}_last"),
        ]
    grown = snapshots.groupBy("user_id_str").agg(F.count(F.lit(1)).alias("snapshots"), *aggs)
    return grown.select(
        "user_id_str",
        "snapshots",
        "followers_first",
        "followers_last",
        (F.col("followers_last") - F.col("followers_first")).alias("followers_change"),
        "friends_first",
        "friends_last",
        (F.col("friends_last") - F.col("friends_first")).alias("friends_change"),
    )
