"""Streaming jobs give the batch results, also after restarts."""

import tempfile

from skerry.operators import engagement as eng
from skerry.operators import messages as msg
from skerry.plans import ingest, warehouse as whm
from skerry.sources import tables, topic
from skerry.streaming import ingest as stream_ingest
from skerry.streaming import post_stats, source
from tests.compare import spark_rows


def test_topic_capture_is_exact(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cap-", dir="/tmp")
    path = tables.table_path(sf0001, "feed_messages")
    got = source.capture_topic(spark, path, out)
    assert spark_rows(got) == spark_rows(topic.read_topic(spark, path))
    again = source.capture_topic(spark, path, out)
    assert again.count() == got.count()


def test_stream_ingest_equals_batch_and_restart_changes_nothing(spark, sf001):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), tables.table_path(sf001, "stored_events"),
                       tables.table_path(sf001, "stored_posts"))
    path = tables.table_path(sf001, "feed_messages")
    ckpt = wh.root + "/_ckpt"
    got = spark_rows(stream_ingest.run_ingest(spark, wh, path, ckpt))
    assert got == spark_rows(ingest.topic_reactions(spark, sf001))
    assert spark_rows(stream_ingest.run_ingest(spark, wh, path, ckpt)) == got
    parsed = msg.parse_messages(topic.read_topic(spark, path))
    assert wh.quarantine(spark).count() == parsed.filter("reject_reason is not null").count()
    assert spark_rows(wh.posts(spark)) == spark_rows(ingest.posts_insert(spark, sf001))


def test_stream_post_stats_equal_batch(spark, sf001):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    path = tables.table_path(sf001, "feed_messages")
    ckpt = wh.root + "/_ckpt"
    got = spark_rows(post_stats.run_post_stats(spark, wh, path, ckpt))
    assert got == spark_rows(eng.hourly_post_stats(ingest.topic_reactions(spark, sf001)))
    assert spark_rows(post_stats.run_post_stats(spark, wh, path, ckpt)) == got


def test_stream_with_fact_refresh_equals_recompute(spark, sf001):
    from skerry.plans import warehouse
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), tables.table_path(sf001, "stored_events"),
                       tables.table_path(sf001, "stored_posts"))
    warehouse.full_refresh(spark, wh)
    path = tables.table_path(sf001, "feed_messages")
    stream_ingest.run_ingest(spark, wh, path, wh.root + "/_ckpt", min_partitions=4, refresh_facts=True)
    merged_events = msg.append_events(tables.stored_events(spark, sf001), ingest.topic_reactions(spark, sf001))
    parsed = msg.accepted(msg.parse_messages(topic.read_topic(spark, path)))
    merged_posts = msg.insert_posts(tables.stored_posts(spark, sf001), msg.announcements(parsed))
    assert spark_rows(wh.user_stats(spark)) == spark_rows(eng.hourly_user_stats(merged_events, merged_posts))
    assert spark_rows(wh.post_stats(spark)) == spark_rows(eng.hourly_post_stats(merged_events))
