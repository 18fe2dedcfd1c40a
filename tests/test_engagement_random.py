"""Hourly facts and leaderboards against a plain-Python computation on
generated events: one post takes a third of all reactions, some reactions are
self-likes, repeats or on unknown posts, and many users tie."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from skerry.operators import engagement as eng
from skerry.sources import tables


def _generate(seed=5, n_events=3000):
    rnd = random.Random(seed)
    users = [f"u{i:02d}" for i in range(30)]
    start = dt.datetime(2025, 1, 1)
    posts = [(f"p{i:02d}", rnd.choice(users), start + dt.timedelta(minutes=rnd.randint(0, 4000)))
             for i in range(40)]
    events = []
    for i in range(n_events):
        post = "p00" if rnd.random() < 1 / 3 else rnd.choice([p[0] for p in posts] + ["zz1", "zz2"])
        kind = rnd.choice(["like", "like", "repost"])
        when = start + dt.timedelta(seconds=rnd.randint(0, 3 * 86400))
        events.append((i, kind, rnd.choice(users), post, when))
        if rnd.random() < 0.02:
            events.append((n_events + i, kind, events[-1][2], post, when))
    return events, posts


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def py_user_stats(events, posts):
    author = {p: a for p, a, _ in posts}
    stats = collections.defaultdict(lambda: [0, 0, 0, 0])
    for _, kind, user, post, when in events:
        h = _hour(when)
        s = stats[(h, user)]
        s[0 if kind == "like" else 2] += 1
        if post in author:
            r = stats[(h, author[post])]
            r[1 if kind == "like" else 3] += 1
    for _, a, when in posts:
        stats[(_hour(when), a)]
    return sorted((h, u, lg, lr, rm, rr, 37 * rm + 3 * lg) for (h, u), (lg, lr, rm, rr) in stats.items())


def test_user_stats_and_boards_match_python(spark):
    events, posts = _generate()
    ev = spark.createDataFrame(events, "event_id bigint, event_type string, user_id string, post_id string, "
                                       "created_at timestamp_ntz")
    po = spark.createDataFrame(posts, "post_id string, author_id string, created_at timestamp_ntz")
    expected = py_user_stats(events, posts)
    stats = eng.hourly_user_stats(ev.repartition(7), po)
    assert sorted(tuple(r) for r in stats.collect()) == expected
    post_counts = collections.Counter((_hour(w), p, k) for _, k, _, p, w in events)
    got_posts = {(r.hour_start, r.post_id): (r.likes_count, r.reposts_count)
                 for r in eng.hourly_post_stats(ev).collect()}
    assert got_posts == {(h, p): (post_counts[(h, p, "like")], post_counts[(h, p, "repost")])
                         for h, p, _ in post_counts}
    by_hour = collections.defaultdict(list)
    for row in expected:
        by_hour[row[0]].append(row)
    boards = collections.defaultdict(list)
    for r in eng.hourly_leaderboards(stats, 3).collect():
        boards[(r.hour_start, r.board)].append((r["rank"], r.user_id))
    for h, rows in by_hour.items():
        liked = sorted(rows, key=lambda x: (-x[3], x[1]))[:3]
        engaged = sorted(rows, key=lambda x: (-x[6], x[1]))[:3]
        assert sorted(boards[(h, "most_liked")]) == [(i + 1, x[1]) for i, x in enumerate(liked)]
        assert sorted(boards[(h, "most_engaged")]) == [(i + 1, x[1]) for i, x in enumerate(engaged)]


def test_hourly_invariants(spark, sf001):
    events, posts = tables.stored_events(spark, sf001), tables.stored_posts(spark, sf001)
    users = eng.hourly_user_stats(events, posts).groupBy("hour_start").agg(
        F.sum("likes_given").alias("given"), F.sum("likes_received").alias("received"))
    post_likes = eng.hourly_post_stats(events).groupBy("hour_start").agg(F.sum("likes_count").alias("likes"))
    joined = users.join(post_likes, "hour_start", "left").fillna(0, ["likes"]).collect()
    assert all(r.likes == r.given and r.received <= r.given for r in joined)
    assert eng.hourly_user_stats(events.repartition(5), posts.repartition(3)).exceptAll(
        eng.hourly_user_stats(events, posts)).count() == 0
