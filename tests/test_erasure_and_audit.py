"""Deletion requests and the audit of the fact tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skerry.operators import engagement as eng
from skerry.plans import audit, erasure
from skerry.plans import warehouse as whm
from skerry.sources import tables, topic
from tests.compare import spark_rows


def _warehouse(spark, base, root):
    wh = whm.Warehouse(str(root), tables.table_path(base, "stored_events"), tables.table_path(base, "stored_posts"))
    whm.full_refresh(spark, wh)
    return wh


def _contents(spark, wh):
    tables_ = [wh.events(spark), wh.posts(spark), wh.announcements(spark), wh.quarantine(spark), wh.post_stats(spark), wh.user_stats(spark)]
    return [sorted(map(str, t.collect())) for t in tables_]


def test_no_table_keeps_an_erased_user(spark, sf0001, tmp_path):
    wh = _warehouse(spark, sf0001, tmp_path)
    messages = topic.read_topic(spark, tables.table_path(sf0001, "feed_messages"))
    whm.ingest_and_refresh(spark, wh, messages.where("offset % 2 = 0"), "even")
    # One batch holds nothing but messages of one user.
    single = messages.where(F.col("value").cast("string").contains('"like"')).limit(1).cache()
    whm.ingest_and_refresh(spark, wh, single, "single")
    eng.hourly_leaderboards(wh.user_stats(spark)).write.parquet(wh.path("leaderboards"))
    only = wh.appended_events(spark).where("batch = 'single'").select("user_id")
    some = wh.events(spark).select("user_id").distinct().orderBy(F.xxhash64("user_id")).limit(15)
    writers = wh.announcements(spark).select(F.col("author_id").alias("user_id")).distinct().orderBy("user_id").limit(5)
    ids = sorted({r.user_id for r in only.union(some).union(writers).collect()})
    requests = spark.createDataFrame([(i,) for i in ids] + [(None,), ("nobody",), (ids[0],)], "user_id string")
    events, posts = wh.events(spark), wh.posts(spark)
    left_events, left_posts = events.where(~F.col("user_id").isin(ids)), posts.where(~F.col("author_id").isin(ids))
    want = [spark_rows(t) for t in (left_events, left_posts, eng.hourly_post_stats(left_events), eng.hourly_user_stats(left_events, left_posts))]

    after = erasure.erase_users(spark, wh, requests)
    assert [spark_rows(t) for t in (after.events(spark), after.posts(spark), after.post_stats(spark), after.user_stats(spark))] == want
    assert after.quarantine(spark).where(F.col("value").cast("string").rlike("|".join(ids))).isEmpty()
    assert whm.leaderboards(spark, after).where(F.col("user_id").isin(ids)).isEmpty()
    assert not os.listdir(tmp_path / "_staging")
    before = _contents(spark, after)
    assert erasure.erase_users(spark, after, requests) == after
    assert erasure.erase_users(spark, after, requests.limit(0)) == after
    assert _contents(spark, after) == before


def test_messages_that_name_a_user(spark):
    """Made-up messages, broken ones included."""
    values = [b'{"user_id":"ab-1"', b'{"user_id":"ab-12"}', b"ab-1 \xff", None, b'{"user_id":"a b"}', b'{"user_id":"c"}']
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    users = spark.createDataFrame([("ab-1",), ("a b",)], "user_id string")
    assert sorted(r.offset for r in erasure.named_in(rows, users).collect()) == [0, 2, 4]


def test_audit_finds_planted_gaps(spark, odd, tmp_path):
    wh = _warehouse(spark, odd, tmp_path)
    assert audit.audit(spark, wh).isEmpty()
    facts = wh.post_stats(spark).collect()
    one, two = facts[0], next(f for f in facts if f.hour_start.date() != facts[0].hour_start.date())
    nowhere = dt.datetime(1999, 1, 1, 5)
    changed = spark.createDataFrame([(one.hour_start, one.post_id, 99, 0), (one.hour_start, "unknown", 1, 1), (nowhere, "unknown", 1, 1)], wh.post_stats(spark).schema)
    whm.upsert_facts(spark, wh, "post_stats", changed, whm.POST_KEYS)
    hour = spark.createDataFrame([(two.hour_start,)], "hour_start timestamp_ntz")
    whm.upsert_facts(spark, wh, "post_stats", changed.limit(0), whm.POST_KEYS, refreshed=hour)
    lost = sum(f.hour_start == two.hour_start for f in facts)
    table = "f_hourly_post_stats"
    assert sorted(map(tuple, audit.audit(spark, wh).collect())) == sorted(
        [(table, one.hour_start, 0, 1, 1), (table, nowhere, 0, 1, 0), (table, two.hour_start, lost, 0, 0)])
    whm.full_refresh(spark, wh)
    assert audit.audit(spark, wh).isEmpty()
