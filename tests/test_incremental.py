"""Continuous and incremental jobs end equal to their batch counterparts.

The inputs are small made-up tweet files written into a landing folder in
several deliveries; a second run over the same checkpoint stands for a
restarted job.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chirpwork.operators import accounts, hashtags, posts, sentiment, timeline, users
from chirpwork.plans import accounts as plans
from chirpwork.sources import posts_store as store
from chirpwork.streaming import jobs
from tests.helpers import assert_same_rows
from tests.rows import tweets


def made_up_rows():
    rows = []
    for i in range(60):
        rows.append(
            {
                "tweet_id": i % 40 if i != 13 else None,
                "user_id_str": str(i % 7) if i % 11 else None,
                "created_at": f"2020-10-{1 + i % 5:02d} {i % 24:02d}:10:00" if i % 17 else "NA",
                "text": f"Lee says #vote{i % 3} good" if i % 4 else ("bad port news #Vote0" if i % 8 else None),
                "retweet_count": str(i % 9) if i % 10 else "1e3",
                "collected_at": dt.datetime(2020, 10, 1) + dt.timedelta(hours=3 * i),
            }
        )
    rows.append(dict(rows[5]))  # an exact repeated row
    rows.append({"tweet_id": 70, "user_id_str": "dot", "retweet_count": "12.", "collected_at": dt.datetime(2020, 10, 9)})
    return rows


def deliver(spark, rows, landing, scratch, parts):
    """Write the rows as `parts` files, in fetch order, into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    rows = sorted(rows, key=lambda r: r["collected_at"])
    size = -(-len(rows) // parts)
    for p in range(parts):
        chunk = rows[p * size : (p + 1) * size]
        if not chunk:
            continue
        out = f"{scratch}/delivery-{p}"
        tweets(spark, chunk).coalesce(1).write.parquet(out)
        for i, f in enumerate(sorted(glob.glob(f"{out}/part-*.parquet"))):
            os.replace(f, f"{landing}/{os.path.basename(scratch)}-{p:03d}-{i}.parquet")


def run_twice(spark, scratch_dir, parts, job):
    """Deliver half the files, run, deliver the rest, run again from the same checkpoint."""
    rows = made_up_rows()
    landing = f"{scratch_dir}/landing"
    half = len(rows) // 2
    deliver(spark, rows[:half], landing, f"{scratch_dir}/s1", parts)
    job(jobs.tweet_stream(spark, landing, max_files_per_trigger=1))
    deliver(spark, rows[half:], landing, f"{scratch_dir}/s2", parts)
    job(jobs.tweet_stream(spark, landing, max_files_per_trigger=1))
    return tweets(spark, rows)


@pytest.mark.parametrize("parts", [1, 3])
def test_ingest_equals_dedupe(spark, scratch_dir, parts):
    table, ckpt = f"{scratch_dir}/posts", f"{scratch_dir}/ckpt"
    everything = run_twice(spark, scratch_dir, parts, lambda s: jobs.ingest_posts(s, table, ckpt))
    assert_same_rows(jobs.posts_table(spark, table).collect(), posts.dedupe_posts(everything).collect())


def test_ingest_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    table, ckpt = f"{scratch_dir}/posts", f"{scratch_dir}/ckpt"
    everything = run_twice(spark, scratch_dir, 2, lambda s: jobs.ingest_posts(s, table, ckpt))
    # A batch written again, as after a crash before its commit, adds only copies.
    store.append_posts(everything.limit(20), table)
    assert_same_rows(jobs.posts_table(spark, table).collect(), posts.dedupe_posts(everything).collect())


def compacted(spark, rows, table, parts, each_time):
    """Append the rows in so many deliveries and compact the table, after each or at the end."""
    rows = sorted(rows, key=lambda r: r["collected_at"])
    for p in range(parts):
        store.append_posts(tweets(spark, rows[p::parts]), table)
        if each_time or p == parts - 1:
            store.compact_posts(spark, table)
    return store.stored_rows(spark, table)


def test_compaction_leaves_the_latest_posts_in_few_files(spark, scratch_dir):
    rows = made_up_rows()
    # A post whose date changes with its last fetch, and which was the only one of its old date.
    rows.append({"tweet_id": 900, "created_at": "2020-10-20 10:00:00", "collected_at": dt.datetime(2020, 10, 20)})
    rows.append({"tweet_id": 900, "created_at": "2020-10-03 10:00:00", "collected_at": dt.datetime(2020, 10, 21)})
    want = posts.dedupe_posts(tweets(spark, rows)).withColumn("post_date", F.to_date(F.expr("try_cast(created_at AS timestamp_ntz)"))).collect()
    for parts, each_time in ((1, False), (3, True), (3, False)):
        table = f"{scratch_dir}/{parts}{each_time}"
        assert_same_rows(compacted(spark, rows, table, parts, each_time).collect(), want)
        files = sorted(glob.glob(f"{table}/*/part-*"))
        assert len(files) == len(glob.glob(f"{table}/post_date=*"))
        store.compact_posts(spark, table)
        assert sorted(glob.glob(f"{table}/*/part-*")) == files


def test_a_stopped_compaction_loses_no_post(spark, scratch_dir, monkeypatch):
    table, rows = f"{scratch_dir}/posts", made_up_rows()
    replace = store._replace_dates

    def stopped(session, folder, path):
        # The old rows of a date are gone and the new ones are not there yet.
        shutil.rmtree(glob.glob(f"{path}/post_date=2020-10-02")[0])
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_replace_dates", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        compacted(spark, rows[:50], table, 2, False)
    monkeypatch.setattr(store, "_replace_dates", replace)
    assert_same_rows(
        compacted(spark, rows[50:], table, 1, False).drop("post_date").collect(), posts.dedupe_posts(tweets(spark, rows)).collect()
    )


@pytest.fixture()
def half_hour_zone(spark):
    """A session zone whose hours start at half past the UTC hour."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_streams_count_utc_hours_in_any_session_zone(spark, scratch_dir, half_hour_zone):
    landing, midnight = f"{scratch_dir}/landing", dt.datetime(2020, 10, 1)
    rows = [{"tweet_id": i, "created_at": f"2020-10-01 0{i}:10:00", "collected_at": midnight} for i in (0, 1, 5)]
    deliver(spark, rows, landing, f"{scratch_dir}/s1", 1)
    hours, windows = f"{scratch_dir}/hours", f"{scratch_dir}/windows"
    jobs.run_running_counts(jobs.hourly_volume_stream(jobs.tweet_stream(spark, landing)), hours, f"{scratch_dir}/c1")
    jobs.run_closed_windows(jobs.windowed_volume_stream(jobs.tweet_stream(spark, landing)), windows, f"{scratch_dir}/c2")
    got = jobs.running_counts_result(spark, hours, "hour_start timestamp_ntz, count bigint", ["hour_start"]).collect()
    assert sorted(r.hour_start for r in got) == [midnight.replace(hour=h) for h in (0, 1, 5)]
    closed = jobs.closed_windows_result(spark, windows).collect()
    assert sorted(r.hour_start for r in closed) == [midnight, midnight.replace(hour=1)]


def test_hourly_volume_counts_late_rows(spark, scratch_dir):
    table, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    everything = run_twice(
        spark, scratch_dir, 3, lambda s: jobs.run_running_counts(jobs.hourly_volume_stream(s), table, ckpt)
    )
    got = jobs.running_counts_result(spark, table, "hour_start timestamp_ntz, count bigint", ["hour_start"])
    from chirpwork.functions.parsing import post_time

    want = (
        everything.select(F.date_trunc("hour", post_time("created_at")).alias("hour_start"))
        .filter(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .count()
    )
    assert_same_rows(got.collect(), want.collect())


def test_running_hashtag_counts_equal_batch(spark, scratch_dir):
    table, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    everything = run_twice(
        spark, scratch_dir, 2, lambda s: jobs.run_running_counts(jobs.hashtag_count_stream(s), table, ckpt)
    )
    got = jobs.running_counts_result(spark, table, "hashtag string, count bigint", ["hashtag"])
    assert_same_rows(got.collect(), hashtags.hashtag_counts(everything).collect())


def test_running_candidate_sentiment_equals_batch(spark, scratch_dir):
    cands = spark.createDataFrame(
        [("Ann Lee", ["ann lee", "lee"]), ("Bo Port", ["bo port", "port"]), ("Cy Never", ["cy never", "never"])],
        "entity string, aliases array<string>",
    )
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    table, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    everything = run_twice(
        spark,
        scratch_dir,
        2,
        lambda s: jobs.run_running_counts(jobs.candidate_label_stream(s, cands, lex), table, ckpt),
    )
    got = jobs.candidate_sentiment_result(spark, table, cands)
    assert_same_rows(got.collect(), sentiment.sentiment_by_candidate(everything, cands, lex).collect())


def test_user_activity_incremental_equals_summary(spark, scratch_dir):
    table, ckpt = f"{scratch_dir}/ua", f"{scratch_dir}/ckpt"
    everything = run_twice(spark, scratch_dir, 3, lambda s: jobs.ingest_user_activity(s, table, ckpt))
    summary = users.user_activity_summary(everything)
    assert_same_rows(jobs.user_activity_table(spark, table).collect(), summary.collect())
    for shown in (summary, users.user_activity_page(summary), users.user_activity_preview(summary)):
        assert shown.filter("user_id_str = 'dot'").first().max_retweet_count == 12


def test_windows_close_and_drop_rows_later_than_the_allowance(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    base = dt.datetime(2020, 10, 1)
    first = [{"tweet_id": i, "created_at": f"2020-10-01 0{i}:30:00", "collected_at": base} for i in range(6)]
    late = [{"tweet_id": 99, "created_at": "2020-10-01 01:45:00", "collected_at": base + dt.timedelta(days=2)}]
    table, ckpt = f"{scratch_dir}/w", f"{scratch_dir}/ckpt"
    deliver(spark, first, landing, f"{scratch_dir}/s1", 1)
    jobs.run_closed_windows(jobs.windowed_volume_stream(jobs.tweet_stream(spark, landing), "1 hour"), table, ckpt)
    deliver(spark, late, landing, f"{scratch_dir}/s2", 1)
    jobs.run_closed_windows(jobs.windowed_volume_stream(jobs.tweet_stream(spark, landing), "1 hour"), table, ckpt)
    got = {r.hour_start.hour: r["count"] for r in jobs.closed_windows_result(spark, table).collect()}
    # The watermark trails the latest post time (05:30) by an hour, so windows
    # ending by 04:30 are closed and emitted, and the late 01:45 post is dropped.
    assert got == {0: 1, 1: 1, 2: 1, 3: 1}


def test_daily_volume_backfill_replaces_only_listed_dates(spark, scratch_dir):
    rows = [{"created_at": f"2020-10-{d:02d} 10:00:00"} for d in (1, 1, 2, 3)]
    df = tweets(spark, rows)
    path = f"{scratch_dir}/daily"
    days = [dt.date(2020, 10, d) for d in (1, 2, 3, 4)]
    timeline.backfill_daily_volume(df, days, path)
    fewer = tweets(spark, rows[:1] + rows[3:])
    got = timeline.backfill_daily_volume(fewer, [dt.date(2020, 10, 2), dt.date(2020, 10, 1)], path)
    assert {r.created_at.day: r["count"] for r in got.collect()} == {1: 1, 3: 1}
    again = timeline.backfill_daily_volume(fewer, [dt.date(2020, 10, 2), dt.date(2020, 10, 1)], path)
    assert {r.created_at.day: r["count"] for r in again.collect()} == {1: 1, 3: 1}


def snapshots(spark, rows):
    schema = (
        "user_id_str string, snapshot_at timestamp_ntz, screen_name string, display_name string, description string, "
        "location string, followers_count bigint, friends_count bigint, verified boolean, account_created_at timestamp_ntz"
    )
    full = [(u, t, s, d, None, loc, 1, 1, v, None) for u, t, s, d, loc, v in rows]
    return spark.createDataFrame(full, schema)


def snapshot_rows():
    t = [dt.datetime(2020, 10, d) for d in range(1, 8)]
    return [
        ("1", t[0], "a", "A", "x", False),
        ("1", t[1], "a", "A", "x", False),
        ("1", t[1], "a", "A", "x", False),
        ("1", t[2], "b", "A", "x", None),
        ("1", t[3], "a", "A", "x", False),
        ("2", t[0], "c", None, None, True),
        ("2", t[4], "d", None, None, True),
        ("2", t[4], "c", None, None, True),
    ]


def test_account_history_versions(spark):
    got = sorted(
        (r.user_id_str, r.screen_name, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
        for r in accounts.account_history(snapshots(spark, snapshot_rows())).collect()
    )
    assert got == [
        ("1", "a", 1, 3, False),
        ("1", "a", 4, None, True),
        ("1", "b", 3, 4, False),
        ("2", "c", 1, 5, False),
        ("2", "d", 5, None, True),
    ]


def test_current_accounts(spark):
    got = {r.user_id_str: (r.screen_name, r.snapshot_at.day, r.snapshots) for r in accounts.current_accounts(snapshots(spark, snapshot_rows())).collect()}
    assert got == {"1": ("a", 4, 4), "2": ("d", 5, 3)}


@pytest.mark.parametrize("job", ["current_accounts", "account_history"])
def test_snapshots_merge_into_a_stored_table(spark, scratch_dir, job):
    rows, table = snapshot_rows() + [(None, dt.datetime(2020, 10, d), "n", None, None, True) for d in (1, 2)], f"{scratch_dir}/{job}"
    for i, part in enumerate([rows[:5] + rows[-2:-1], rows[5:], rows[5:]]):
        snapshots(spark, part).write.parquet(f"{scratch_dir}/in{i}/user_snapshots.parquet")
        stored = getattr(plans, job)(spark, f"{scratch_dir}/in{i}", table)
    assert_same_rows(stored.collect(), getattr(accounts, job)(snapshots(spark, rows)).collect())


def test_daily_volume_backfill_of_dates_without_posts(spark, scratch_dir):
    df = tweets(spark, [{"created_at": "2020-10-01 10:00:00"}])
    assert timeline.backfill_daily_volume(df, ["2020-10-09"], f"{scratch_dir}/days").count() == 0


@pytest.mark.parametrize("held", [0, 100])
def test_compaction_compares_only_posts_with_several_rows(spark, scratch_dir, monkeypatch, held):
    monkeypatch.setattr(store, "REPEATED_POSTS", held)
    compared = []
    monkeypatch.setattr(store, "dedupe_posts", lambda rows: compared.append(rows.count()) or posts.dedupe_posts(rows))
    rows = [{"tweet_id": i % 30, "created_at": f"2020-10-0{i % 3 + 1} 10:00:00", "collected_at": dt.datetime(2020, 10, 6, 0, i)} for i in range(35)]
    found = compacted(spark, rows, f"{scratch_dir}/posts", 2, False).drop("post_date")
    assert_same_rows(found.collect(), posts.dedupe_posts(tweets(spark, rows)).collect())
    assert compared == [10]


def test_compaction_reads_changed_dates_once_and_leaves_the_others(spark, scratch_dir, monkeypatch):
    table, plans, write = f"{scratch_dir}/posts", [], DataFrameWriter.parquet
    rows = [{"tweet_id": i, "created_at": f"2020-10-0{i % 4 + 1} 10:00:00" if i % 5 else "NA", "text": "a", "collected_at": dt.datetime(2020, 10, 6)} for i in range(20)]
    rows.append({"tweet_id": None, "created_at": "2020-10-09 10:00:00", "collected_at": dt.datetime(2020, 10, 6)})
    compacted(spark, rows, table, 2, False)
    before = set(glob.glob(f"{table}/*/part-*"))

    def noted(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    again = [dict(rows[i], text="b", collected_at=dt.datetime(2020, 10, 7)) for i in (0, 1)]
    found = compacted(spark, again, table, 1, False).drop("post_date")
    assert_same_rows(found.collect(), posts.dedupe_posts(tweets(spark, rows + again)).collect())
    replaced = {os.path.basename(os.path.dirname(f)) for f in before - set(glob.glob(f"{table}/*/part-*"))}
    assert replaced == {"post_date=2020-10-02", "post_date=__HIVE_DEFAULT_PARTITION__"}
    # The rows set aside beside the table have one more column.
    assert max(len(re.findall(r"post_date#\d+\] parquet", plan)) for plan in plans) == 1
