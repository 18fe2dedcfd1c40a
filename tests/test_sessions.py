"""User sessions: any order of arrival, batch size and restart give the same table."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skerry.operators.sessions import merge_sessions, session_parts
from skerry.plans import ingest, streams
from skerry.sources import tables, topic
from skerry.streaming import sessions


def expected(events) -> list:
    out, gap = [], dt.timedelta(minutes=30)
    kinds = ["new_post", "like", "repost"]
    rows = sorted((u, t, k) for u, k, t in events if k in kinds)
    for user, own in groupby(rows, key=lambda r: r[0]):
        last = None
        for _, time, kind in own:
            if last is None or time - last >= gap:
                out.append([user, time, time, 0, 0, 0])
            out[-1][2] = last = time
            out[-1][3 + kinds.index(kind)] += 1
    return sorted(map(tuple, out))


def of(table) -> list:
    return sorted(map(tuple, table.collect()))


def test_sessions_end_after_exactly_half_an_hour_and_merge_in_any_grouping(spark):
    draw, start = random.Random(9), dt.datetime(2025, 1, 1)
    steps = [0, 1, 899, 900, 1799, 1800, 1801, 5000]
    events = [("edge", "like", start), ("edge", "repost", start + dt.timedelta(seconds=1800)), ("edge", "Like", start + dt.timedelta(seconds=900))]
    for user in "ab":
        time = start
        for _ in range(300):
            time += dt.timedelta(seconds=draw.choice(steps), microseconds=draw.choice([0, 0, 1]))
            events.append((user, draw.choice(["new_post", "like", "repost"]), time))
    draw.shuffle(events)
    frame = lambda some: spark.createDataFrame(some, "user_id string, event_type string, created_at timestamp_ntz")
    assert of(merge_sessions(session_parts(frame(events)))) == expected(events)
    merged = None
    for i in range(3):
        part = session_parts(frame(events[i::3]))
        merged = merge_sessions(part if merged is None else part.unionByName(merged))
    assert of(merged) == expected(events)


def test_late_batches_and_restarts_change_nothing(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(sessions, "SNAPSHOT_EVERY", 3)
    want = expected([(r.user_id, r.event_type, r.created_at) for r in ingest.event_parse(spark, sf0001).collect()])
    source, root = str(tmp_path / "topic"), str(tmp_path / "out")
    messages = topic.read_topic(spark, tables.table_path(sf0001, "feed_messages"))
    # Messages arrive in a random order, in two waves of files.
    for wave in range(2):
        messages.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(2)) == wave).repartition(5).write.mode("append").parquet(source)
        if wave:
            real, failed = sessions.merge_sessions, []

            def fail_once(parts, gap):
                if not failed:
                    failed.append(1)
                    raise RuntimeError("stopped within a batch")
                return real(parts, gap)

            monkeypatch.setattr(sessions, "merge_sessions", fail_once)
            with pytest.raises(Exception, match="stopped within a batch"):
                sessions.run_sessions(spark, root, source, max_per_trigger=1)
        got = of(sessions.run_sessions(spark, root, source, max_per_trigger=1))
    assert got == want
    # A batch that was stored but not committed is replayed over its own folder.
    last = max(int(p.name) for p in (tmp_path / "out/_checkpoints/sessions/commits").iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (tmp_path / "out/_checkpoints/sessions/commits" / name).unlink(missing_ok=True)
    assert of(sessions.run_sessions(spark, root, source, max_per_trigger=1)) == want


def test_stored_topic(spark, odd):
    want = expected([(r.user_id, r.event_type, r.created_at) for r in ingest.event_parse(spark, odd).collect()])
    assert of(streams.stream_user_sessions(spark, odd)) == want
