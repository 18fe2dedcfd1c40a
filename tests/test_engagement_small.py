"""End to end on a small topic built here: parse, route, store, hourly facts,
leaderboards and incremental updates, with exact expected rows."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from skerry.operators import engagement as eng
from skerry.plans import warehouse as whm

# Made-up events on one day: (offset, type, user, post, time text).
EVENTS = [
    (0, "new_post", "u1", "p1", "2024-01-01T09:59:59Z"),   # hour with only a post
    (1, "like", "u2", "p1", "2024-01-01T10:00:00Z"),       # lower bound is inclusive
    (2, "like", "u2", "p1", "2024-01-01T10:00:00Z"),       # repeat, counted twice
    (3, "repost", "u3", "p1", "2024-01-01T10:30:00"),      # no Z
    (4, "like", "u1", "p1", "2024-01-01T10:59:59.999999Z"),  # self-like at the last instant
    (5, "like", "u3", "p9", "2024-01-01T10:15:00Z"),       # unknown post
    (6, "new_post", "u4", "p2", "2024-01-01T10:20:00Z"),   # author without reactions
    (7, "repost", "u2", "p3", "2024-01-01T11:00:00Z"),     # precedes its post
    (8, "new_post", "u5", "p3", "2024-01-01T13:05:00Z"),   # late post, hour 12 empty
    (9, "new_post", "u6", "p1", "2024-01-01T13:10:00Z"),   # repeated post id, skipped
    (10, "comment", "u2", "p1", "2024-01-01T10:05:00Z"),   # unknown type, dropped
]

H = {h: dt.datetime(2024, 1, 1, h) for h in (9, 10, 11, 13)}

USER_STATS = sorted([
    (H[9], "u1", 0, 0, 0, 0, 0),
    (H[10], "u1", 1, 3, 0, 1, 3),
    (H[10], "u2", 2, 0, 0, 0, 6),
    (H[10], "u3", 1, 0, 1, 0, 40),
    (H[10], "u4", 0, 0, 0, 0, 0),
    (H[11], "u2", 0, 0, 1, 0, 37),
    (H[11], "u5", 0, 0, 0, 1, 0),
    (H[13], "u5", 0, 0, 0, 0, 0),
])

POST_STATS = sorted([(H[10], "p1", 3, 1), (H[10], "p9", 1, 0), (H[11], "p3", 0, 1)])


def _messages(spark, events):
    rows = []
    for off, kind, user, post, ts in events:
        value = json.dumps({"event_type": kind, "user_id": user, "post_id": post, "timestamp": ts}).encode()
        rows.append((0, off, dt.datetime(2024, 1, 2), bytearray(post.encode()), bytearray(value)))
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary, value binary")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_topic_end_to_end(spark):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    whm.store_batch(spark, wh, _messages(spark, EVENTS), "all")
    events, posts = wh.events(spark), wh.posts(spark)
    assert events.count() == 6 and posts.count() == 3
    assert _rows(posts.filter(F.col("post_id") == "p1").select("author_id")) == [("u1",)]
    assert [r.hour_start for r in eng.hour_spine(events, posts).collect()] == [H[9], H[10], H[11], H[13]]
    assert eng.latest_hour(events, posts).first()["latest_hour"] == H[13]
    assert _rows(eng.hourly_post_stats(events)) == POST_STATS
    stats = eng.hourly_user_stats(events, posts)
    assert _rows(stats) == USER_STATS
    liked = eng.most_liked_users(stats, H[10], 2)
    engaged = eng.most_engaged_users(stats, H[10], 2)
    assert [(r["rank"], r["user_id"]) for r in liked.collect()] == [(1, "u1"), (2, "u2")]
    assert [(r["rank"], r["user_id"]) for r in engaged.collect()] == [(1, "u3"), (2, "u2")]
    boards = eng.hourly_leaderboards(stats, 10)
    assert boards.filter(F.col("hour_start") == H[10]).count() == 8


def test_small_topic_incremental(spark):
    wh = whm.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    whm.store_batch(spark, wh, _messages(spark, EVENTS[:8]), "first")
    whm.full_refresh(spark, wh)
    whm.store_batch(spark, wh, _messages(spark, EVENTS[8:]), "second")
    whm.incremental_update(spark, wh, "2024-01-01 11:30:00")
    got = whm.incremental_update(spark, wh)
    assert _rows(got) == USER_STATS
    assert _rows(wh.post_stats(spark)) == POST_STATS
