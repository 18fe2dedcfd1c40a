"""Notifications: any order of arrival, resends and restarts give the same table."""

import pytest
from pyspark.sql import functions as F

from skerry.plans import ingest, streams
from skerry.sources import tables, topic
from skerry.streaming import notifications


def expected(spark, base) -> list:
    authors = {r.post_id: r.author_id for r in tables.stored_posts(spark, base).collect()}
    events = sorted(ingest.event_parse(spark, base).distinct().collect(), key=lambda r: (r.partition, r.offset))
    for r in events:
        if r.event_type == "new_post":
            authors.setdefault(r.post_id, r.user_id)
    first = {}
    for r in events:
        if r.event_type in ("like", "repost") and authors.get(r.post_id, r.user_id) != r.user_id:
            key = (authors[r.post_id], r.post_id, r.user_id, r.event_type)
            first[key] = min(first.get(key, r.created_at), r.created_at)
    return sorted((*k, t) for k, t in first.items())


def of(table) -> list:
    return sorted(map(tuple, table.collect()))


def test_stored_topic(spark, odd):
    assert of(streams.stream_notifications(spark, odd)) == expected(spark, odd)


def test_arrival_order_and_restarts_change_nothing(spark, sf0001, tmp_path, monkeypatch):
    want = expected(spark, sf0001)
    source, root = str(tmp_path / "topic"), str(tmp_path / "out")
    messages, posts = topic.read_topic(spark, tables.table_path(sf0001, "feed_messages")), tables.stored_posts(spark, sf0001)
    # Messages arrive in a random order, and all of them once more in the second wave.
    for wave in range(2):
        some = messages if wave else messages.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(2)) == 0)
        some.repartition(3).write.mode("append").parquet(source)
        if wave:
            real, calls = notifications.first_posts, []

            def fail_once(rows):
                calls.append(1)
                if len(calls) == 3:
                    raise RuntimeError("stopped within a batch")
                return real(rows)

            monkeypatch.setattr(notifications, "first_posts", fail_once)
            with pytest.raises(Exception, match="stopped within a batch"):
                notifications.run_notifications(spark, root, source, posts, max_per_trigger=1)
        got = of(notifications.run_notifications(spark, root, source, posts, max_per_trigger=1))
    assert got == want


def test_a_post_announced_late_and_again_from_an_earlier_position(spark, tmp_path):
    """The messages are made up for the test."""
    source, root = str(tmp_path / "topic"), str(tmp_path / "out")
    none = spark.createDataFrame([], "post_id string, author_id string, created_at timestamp_ntz")
    # What arrives, and then the author told, the user who reacted and the hour of the reaction.
    waves = [([(0, 5, "like", "ann", 3), (0, 6, "like", "bob", 3)], []),
             ([(0, 7, "new_post", "bob", 1)], [("bob", "ann", 3)]),
             ([(0, 8, "like", "ann", 2)], [("bob", "ann", 2)]),
             ([(0, 1, "new_post", "ann", 1)], [("ann", "bob", 3)])]
    for rows, told in waves:
        made = [(p, o, f'{{"event_type":"{kind}","user_id":"{user}","post_id":"p","timestamp":"2025-02-01T0{hour}:00:00Z"}}') for p, o, kind, user, hour in rows]
        spark.createDataFrame(made, "partition int, offset long, value string").selectExpr(
            "partition", "offset", "timestamp'2025-02-02 00:00:00' AS timestamp", "CAST('p' AS BINARY) AS key", "CAST(value AS BINARY) AS value").coalesce(
            1).write.mode("append").parquet(source)
        got = notifications.run_notifications(spark, root, source, none).collect()
        assert [(r.author_id, r.user_id, r.created_at.hour) for r in got] == told
