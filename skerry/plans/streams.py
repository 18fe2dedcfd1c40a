"""Streaming jobs over a folder of stored tables, whose ``feed_messages``
dump stands in for the topic: each job streams it from the start to the end
and returns the stored result. The dump is one file, so each micro-batch is
spread over enough tasks before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.plans import warehouse as whm
from skerry.session import work_dir
from skerry.sources import tables, topic
from skerry.streaming import ingest, notifications, post_stats, sessions, source


def _tasks(spark: SparkSession, base: str) -> int:
    return topic.parse_tasks(spark, tables.table_path(base, "feed_messages"))


def event_stream_source(spark: SparkSession, base: str) -> DataFrame:
    """Every topic message, exactly once, with its envelope unchanged."""
    return source.capture_topic(spark, tables.table_path(base, "feed_messages"), work_dir(spark, "topic"))


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into a warehouse seeded with the stored tables and
    return the stored reactions with their positions."""
    wh = whm.for_tables(spark, base, "stream-ingest")
    return ingest.run_ingest(spark, wh, tables.table_path(base, "feed_messages"),
                             min_partitions=_tasks(spark, base))


def stream_hourly_post_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic and keep the hourly post facts current; return them."""
    wh = whm.Warehouse(work_dir(spark, "stream-post-stats"))
    return post_stats.run_post_stats(spark, wh, tables.table_path(base, "feed_messages"),
                                     min_partitions=_tasks(spark, base))


def stream_hourly_user_stats(spark: SparkSession, base: str) -> DataFrame:
    """Build the facts of the stored tables, then stream the topic in while
    each batch refreshes the hours it affects; return the user facts."""
    wh = whm.for_tables(spark, base, "stream-user-stats")
    whm.full_refresh(spark, wh)
    ingest.run_ingest(spark, wh, tables.table_path(base, "feed_messages"),
                      min_partitions=_tasks(spark, base), refresh_facts=True)
    return wh.user_stats(spark)


def stream_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic and keep every user's activity sessions current; return them."""
    return sessions.run_sessions(spark, work_dir(spark, "stream-sessions"), tables.table_path(base, "feed_messages"),
                                 min_partitions=_tasks(spark, base))


def stream_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic and tell authors once who reacted to their posts; return the notifications."""
    return notifications.run_notifications(spark, work_dir(spark, "stream-notifications"), tables.table_path(base, "feed_messages"),
                                           tables.stored_posts(spark, base), min_partitions=_tasks(spark, base))
