"""Warehouse maintenance: refreshes, upserts, incremental hours and ingest."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skerry.operators import engagement as eng
from skerry.operators import messages as msg
from skerry.plans import warehouse as whm
from skerry.plans.ingest import topic_reactions
from skerry.sources import tables, topic
from skerry.streaming import ingest as stream_ingest
from tests.compare import spark_rows
from tests.test_plans import plan


def _fresh(spark, seed_events=None, seed_posts=None):
    return whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), seed_events, seed_posts)


def _write(df, name):
    path = os.path.join(tempfile.mkdtemp(prefix="seed-", dir="/tmp"), name)
    df.write.parquet(path)
    return path


def test_full_refresh_equals_batch_and_is_repeatable(spark, sf001):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"),
                       tables.table_path(sf001, "stored_events"), tables.table_path(sf001, "stored_posts"))
    expected_users = spark_rows(eng.hourly_user_stats(tables.stored_events(spark, sf001),
                                                      tables.stored_posts(spark, sf001)))
    expected_posts = spark_rows(eng.hourly_post_stats(tables.stored_events(spark, sf001)))
    assert spark_rows(whm.full_refresh(spark, wh)) == expected_users
    assert spark_rows(wh.post_stats(spark)) == expected_posts
    assert spark_rows(whm.full_refresh(spark, wh)) == expected_users


def _stats_frame(spark, rows):
    return spark.createDataFrame(rows, "hour_start timestamp_ntz, post_id string, likes_count bigint, "
                                       "reposts_count bigint")


def test_upsert_replaces_counts_and_keeps_other_rows(spark):
    wh = _fresh(spark)
    h1, h2, h3 = (dt.datetime(2024, 1, 1, h) for h in (9, 10, 11))
    d2 = dt.datetime(2024, 1, 2, 9)
    whm.upsert_facts(spark, wh, "post_stats", _stats_frame(spark, [(h1, "p", 1, 0), (h2, "p", 2, 0), (d2, "q", 5, 5)]),
                     whm.POST_KEYS)
    new = _stats_frame(spark, [(h2, "p", 7, 1), (h3, "r", 1, 1)])
    whm.upsert_facts(spark, wh, "post_stats", new, whm.POST_KEYS)
    whm.upsert_facts(spark, wh, "post_stats", new, whm.POST_KEYS)
    got = sorted(tuple(r) for r in wh.post_stats(spark).collect())
    assert got == [(h1, "p", 1, 0), (h2, "p", 7, 1), (h3, "r", 1, 1), (d2, "q", 5, 5)]
    with pytest.raises(whm.KeyConflictError):
        whm.upsert_facts(spark, wh, "post_stats", new, whm.POST_KEYS, strict=True)
    assert sorted(tuple(r) for r in wh.post_stats(spark).collect()) == got


def test_incremental_update_over_all_hours_equals_full_refresh(spark, sf001):
    events, posts = tables.stored_events(spark, sf001), tables.stored_posts(spark, sf001)
    cut = F.col("created_at") < F.lit("2025-01-31 00:00:00").cast("timestamp_ntz")
    early = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"),
                          _write(events.filter(cut), "events"), _write(posts.filter(cut), "posts"))
    whm.full_refresh(spark, early)
    full = whm.Warehouse(early.root, tables.table_path(sf001, "stored_events"),
                         tables.table_path(sf001, "stored_posts"))
    latest = eng.latest_hour(events, posts).first()["latest_hour"]
    once = spark_rows(whm.incremental_update(spark, full))
    twice = spark_rows(whm.incremental_update(spark, full))
    assert once == twice
    expected = eng.hourly_user_stats(events, posts)
    before = spark_rows(eng.hourly_user_stats(events.filter(cut), posts.filter(cut))
                        .filter(F.col("hour_start") != F.lit(latest)))
    latest_rows = spark_rows(expected.filter(F.col("hour_start") == F.lit(latest)))
    assert sorted(once, key=str) == sorted(before + latest_rows, key=str)


def test_incremental_update_without_data_is_noop(spark):
    wh = _fresh(spark)
    assert whm.incremental_update(spark, wh).count() == 0


def test_ingest_and_refresh_equals_recompute_over_merged(spark, sf001):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"),
                       tables.table_path(sf001, "stored_events"), tables.table_path(sf001, "stored_posts"))
    whm.full_refresh(spark, wh)
    messages = topic.read_topic(spark, tables.table_path(sf001, "feed_messages"))
    got = spark_rows(whm.ingest_and_refresh(spark, wh, messages))
    merged_events = msg.append_events(tables.stored_events(spark, sf001), topic_reactions(spark, sf001))
    parsed = msg.accepted(msg.parse_messages(messages))
    merged_posts = msg.insert_posts(tables.stored_posts(spark, sf001), msg.announcements(parsed))
    assert got == spark_rows(eng.hourly_user_stats(merged_events, merged_posts))
    assert spark_rows(wh.post_stats(spark)) == spark_rows(eng.hourly_post_stats(merged_events))
    quarantined = wh.quarantine(spark)
    assert quarantined.count() == msg.parse_messages(messages).filter("reject_reason is not null").count()


def test_two_ingest_batches_equal_recompute(spark, sf001):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"),
                       tables.table_path(sf001, "stored_events"), tables.table_path(sf001, "stored_posts"))
    whm.full_refresh(spark, wh)
    messages = topic.read_topic(spark, tables.table_path(sf001, "feed_messages"))
    # Later partitions first, so the second batch holds earlier positions of
    # some repeated post announcements.
    first = messages.filter(F.col("partition") >= 2)
    second = messages.filter(F.col("partition") < 2)
    whm.ingest_and_refresh(spark, wh, first, "one")
    got = spark_rows(whm.ingest_and_refresh(spark, wh, second, "two"))
    merged_events = msg.append_events(tables.stored_events(spark, sf001), topic_reactions(spark, sf001))
    parsed = msg.accepted(msg.parse_messages(messages))
    merged_posts = msg.insert_posts(tables.stored_posts(spark, sf001), msg.announcements(parsed))
    assert got == spark_rows(eng.hourly_user_stats(merged_events, merged_posts))
    assert spark_rows(wh.post_stats(spark)) == spark_rows(eng.hourly_post_stats(merged_events))


@pytest.fixture
def no_broadcasts(spark):
    """Joins run as they do when no table is small enough to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _made_up_messages(spark, rows):
    """Messages invented for a test, from (offset, type, user, post, hour)."""
    texts = [(0, at, dt.datetime(2025, 1, 1), None, json.dumps({
        "event_type": kind, "user_id": user, "post_id": post, "timestamp": f"2025-01-01T{hour:02d}:30:00"}).encode())
        for at, kind, user, post, hour in rows]
    return spark.createDataFrame(texts, "partition int, offset long, timestamp timestamp, key binary, value binary")


LATE_POSTS = [[(5, "new_post", "ann", "p", 9), (6, "like", "bob", "p", 10), (7, "like", "bob", "q", 11), (8, "new_post", "eve", "s", 8)],
              [(1, "new_post", "cid", "p", 7), (9, "new_post", "dan", "q", 12), (10, "new_post", "fay", "s", 6)]]


def _stored_post(spark):
    return _write(spark.createDataFrame([("s", "gil", dt.datetime(2025, 1, 1, 5))],
                                        "post_id string, author_id string, created_at timestamp_ntz"), "posts")


def test_late_posts_refresh_their_hours_in_tables_too_large_to_broadcast(spark, tmp_path, no_broadcasts):
    """The second batch gives post p another author and q its first; s is stored already."""
    wh = whm.Warehouse(str(tmp_path / "wh"), None, _stored_post(spark))
    whm.full_refresh(spark, wh)
    for n, rows in enumerate(LATE_POSTS):
        got = whm.ingest_and_refresh(spark, wh, _made_up_messages(spark, rows), f"b{n}")
        assert spark_rows(got) == spark_rows(eng.hourly_user_stats(wh.events(spark), wh.posts(spark)))
    hours = {r.hour_start.hour for r in whm.affected_hours(spark, wh, "b1").collect()}
    assert hours == {7, 9, 10, 11, 12}


def test_streamed_late_posts_refresh_their_hours_in_tables_too_large_to_broadcast(spark, tmp_path, no_broadcasts):
    wh, source = whm.Warehouse(str(tmp_path / "wh"), None, _stored_post(spark)), str(tmp_path / "topic")
    for rows in LATE_POSTS:
        _made_up_messages(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream_ingest.run_ingest(spark, wh, source, refresh_facts=True)
        assert spark_rows(wh.user_stats(spark)) == spark_rows(eng.hourly_user_stats(wh.events(spark), wh.posts(spark)))


def test_refreshed_hours_without_rows_are_cleared(spark, tmp_path):
    wh = whm.Warehouse(str(tmp_path / "wh"), None, None)
    h1, h2, d2 = (dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 2, 9))
    whm.upsert_facts(spark, wh, "post_stats", _stats_frame(spark, [(h1, "p", 1, 0), (h2, "q", 2, 0), (d2, "p", 5, 5)]), whm.POST_KEYS)
    # Post p moved from h1 and d2 to h2; d2 was all of its date.
    hours = spark.createDataFrame([(h1,), (h2,), (d2,)], "hour_start timestamp_ntz")
    whm.upsert_facts(spark, wh, "post_stats", _stats_frame(spark, [(h2, "p", 6, 5)]), whm.POST_KEYS, refreshed=hours)
    assert [tuple(r) for r in wh.post_stats(spark).collect()] == [(h2, "p", 6, 5)]


def test_a_failed_publish_leaves_the_old_table(spark, tmp_path):
    wh = whm.Warehouse(str(tmp_path / "wh"), None, None)
    h1, d2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2, 9)
    whm.upsert_facts(spark, wh, "post_stats", _stats_frame(spark, [(h1, "p", 1, 0), (d2, "p", 5, 5)]), whm.POST_KEYS)
    new = _stats_frame(spark, [(d2, "p", 6, 6)]).withColumn("hour_date", F.to_date("hour_start"))
    broken = new.withColumn("likes_count", F.raise_error(F.lit("lost")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        whm._publish(spark, wh, "post_stats", broken)
    assert wh.post_stats(spark).count() == 2
    whm._publish(spark, wh, "post_stats", new)
    assert [tuple(r) for r in wh.post_stats(spark).collect()] == [(d2, "p", 6, 6)]


def test_a_late_reaction_reads_only_its_day(spark, tmp_path):
    """Made-up reactions on 400 days; one more arrives a year late."""
    wh = whm.Warehouse(str(tmp_path / "wh"))
    first = dt.datetime(2024, 1, 1, 10)

    def messages(days, user):
        texts = [json.dumps({"event_type": "like", "user_id": user, "post_id": "p",
                             "timestamp": (first + dt.timedelta(days=d)).isoformat()}) for d in days]
        return spark.createDataFrame([(0, i, first, None, t.encode()) for i, t in enumerate(texts)],
                                     "partition int, offset long, timestamp timestamp, key binary, value binary")

    for n in range(4):
        whm.store_batch(spark, wh, messages(range(n * 100, n * 100 + 100), "u"), f"b{n}")
    whm.full_refresh(spark, wh)
    whm.ingest_and_refresh(spark, wh, messages([3, 399], "late"), "b4")
    assert spark_rows(wh.user_stats(spark)) == spark_rows(eng.hourly_user_stats(wh.events(spark), wh.posts(spark)))
    some = wh.events(spark, {first.date() + dt.timedelta(days=d) for d in (3, 4, 399)})
    assert some.count() == 5
    pushed = [line for line in plan(some).splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThanOrEqual(event_date,2024-01-04)" in line and "LessThanOrEqual(event_date,2024-01-05)" in line
                          for line in pushed)
