"""Message decoding, validation and parsing against a plain-Python version of
the same rules, over the topic with its dirty messages, plus small built cases."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skerry.functions.time import in_usual_form, parse_iso_time, usual_iso_time
from skerry.operators import messages as msg
from skerry.plans import ingest

ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[\s\S](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{6}|\d{3}))?)?)?)?"
    r"(?:([+-])(\d{2}):(\d{2}))?\Z")


def py_time(text):
    s = text[:-1] if text.endswith("Z") else text
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, sign, oh, om = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                        int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if sign:
        if int(oh) >= 24 or int(om) >= 60:
            return None
        off = dt.timedelta(hours=int(oh), minutes=int(om))
        t = t - off if sign == "+" else t + off
    return t


def py_field(o, name):
    if name not in o or o[name] is None:
        return None
    v = o[name]
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def py_parse(value, broker):
    if value is None:
        return "malformed", None
    try:
        s = value.decode("utf-8")
        o = json.loads(s)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(o, dict):
        return "malformed", None
    et, uid, pid = (py_field(o, k) for k in ("event_type", "user_id", "post_id"))
    if et is None or uid is None or pid is None:
        return "missing_field", None
    ts = py_field(o, "timestamp")
    if ts is not None and ts != "":
        t = py_time(ts)
        if t is None:
            return "bad_timestamp", None
    else:
        t = broker.replace(tzinfo=None)
    if len(uid) > 21 or len(pid) > 21:
        return "too_long", None
    return None, (et, uid, pid, t)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_parse_matches_python_rules(spark, data_root, which):
    base = os.path.join(data_root, which)
    table = pq.read_table(os.path.join(base, "feed_messages.parquet")).to_pylist()
    expected = {}
    for r in table:
        broker = r["timestamp"].astimezone(dt.timezone.utc)
        expected[(r["partition"], r["offset"])] = py_parse(r["value"], broker)
    got = {}
    for r in msg.parse_messages(ingest._messages(spark, base)).collect():
        fields = None if r.reject_reason else (r.event_type, r.user_id, r.post_id, r.created_at)
        got[(r.partition, r.offset)] = (r.reject_reason, fields)
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:5]
    reasons = {v[0] for v in expected.values()}
    if which == "odd":
        assert {"malformed", "missing_field", "bad_timestamp"} <= reasons


def _envelopes(spark, values):
    broker = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(0, i, broker, None, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_reject_reasons_and_times(spark):
    # Made-up messages covering each rule.
    values = [
        b'{not json', b'[1,2]', b"{'event_type': 'like'}", b'\xff\xfe', None, b'{"a":1} trailing',
        b'{"event_type":"like","user_id":"u1"}',
        b'{"event_type":"like","user_id":null,"post_id":"p"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"yesterday!"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"2024"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"10:00:00"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"2025-02-30T10:00:00Z"}',
        b'{"event_type":"like","user_id":"uuuuuuuuuuuuuuuuuuuuuu","post_id":"p"}',
        b'{"event_type":"like","user_id":"u","post_id":"p"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":null}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":""}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"2024-01-01T10:00:00+03:00"}',
        b'{"event_type":"like","user_id":"u","post_id":"p","timestamp":"2024-01-01T10:59:59.999999Z"}',
        b'{"event_type":"like","user_id":12345,"post_id":"p","timestamp":"2024-01-01 10"}',
    ]
    rows = {r.offset: r for r in msg.parse_messages(_envelopes(spark, values)).collect()}
    reasons = [rows[i].reject_reason for i in range(len(values))]
    assert reasons[:6] == ["malformed"] * 6
    assert reasons[6:8] == ["missing_field"] * 2
    assert reasons[8:12] == ["bad_timestamp"] * 4
    assert reasons[12] == "too_long"
    assert reasons[13:] == [None] * 6
    broker = dt.datetime(2024, 1, 1, 12, 0, 0)
    assert [rows[i].created_at for i in (13, 14, 15)] == [broker] * 3
    assert rows[16].created_at == dt.datetime(2024, 1, 1, 7, 0, 0)
    assert rows[17].created_at == dt.datetime(2024, 1, 1, 10, 59, 59, 999999)
    assert rows[18].user_id == "12345" and rows[18].created_at == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_route_keeps_exact_types(spark):
    values = [b'{"event_type":"%s","user_id":"u","post_id":"p"}' % t
              for t in (b"new_post", b"like", b"repost", b"Like", b"like ", b"comment")]
    routed = msg.route(msg.accepted(msg.parse_messages(_envelopes(spark, values))))
    assert sorted((r.offset, r.route) for r in routed.collect()) == [(0, "post"), (1, "reaction"), (2, "reaction")]


def test_first_announcement_wins(spark):
    cand = spark.createDataFrame(
        [(1, 5, "p1", "a", dt.datetime(2024, 1, 1, 1)), (0, 9, "p1", "b", dt.datetime(2024, 1, 1, 2)),
         (0, 3, "p2", "c", dt.datetime(2024, 1, 1, 3)), (0, 4, "p0", "d", dt.datetime(2024, 1, 1, 4))],
        "partition int, offset bigint, post_id string, author_id string, created_at timestamp_ntz")
    stored = spark.createDataFrame([("p0", "z", dt.datetime(2023, 1, 1))],
                                   "post_id string, author_id string, created_at timestamp_ntz")
    out = sorted(tuple(r) for r in msg.insert_posts(stored, cand).collect())
    assert out == [("p0", "z", dt.datetime(2023, 1, 1)), ("p1", "b", dt.datetime(2024, 1, 1, 2)),
                   ("p2", "c", dt.datetime(2024, 1, 1, 3))]


def test_quarantine_summary_counts_every_reject(spark, data_root):
    base = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(base, "feed_messages.parquet")).to_pylist()
    expected = {}
    for r in table:
        reason, _ = py_parse(r["value"], r["timestamp"].astimezone(dt.timezone.utc))
        if reason:
            key = (r["timestamp"].astimezone(dt.timezone.utc).date(), reason)
            expected[key] = expected.get(key, 0) + 1
    got = {(r.day, r.reject_reason): r.messages for r in ingest.quarantine_summary(spark, base).collect()}
    assert got == expected


def test_append_and_insert_jobs_store_the_batch(spark, sf001):
    from tests.compare import spark_rows
    from skerry.sources import tables
    parsed = msg.accepted(msg.parse_messages(ingest._messages(spark, sf001)))
    appended = msg.append_events(tables.stored_events(spark, sf001), msg.reactions(parsed))
    assert spark_rows(ingest.events_append(spark, sf001)) == spark_rows(appended)
    inserted = msg.insert_posts(tables.stored_posts(spark, sf001), msg.announcements(parsed))
    assert spark_rows(ingest.posts_insert(spark, sf001)) == spark_rows(inserted)
    assert ingest.event_validate(spark, sf001).filter("reject_reason is null").count() == parsed.count()


def test_arrival_delay_matches_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "feed_messages.parquet")).to_pylist()
    per_day = {}
    for r in table:
        broker = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        reason, fields = py_parse(r["value"], r["timestamp"].astimezone(dt.timezone.utc))
        if reason is None and fields[0] in ("like", "repost"):
            per_day.setdefault(broker.date(), []).append((broker - fields[3]).total_seconds())
    got = {r.day: r for r in ingest.arrival_delay(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        row = got[day]
        assert row.reactions == len(delays)
        assert abs(row.max_seconds - max(delays)) < 1e-6
        assert abs(row.late_share - sum(d > 3600 for d in delays) / len(delays)) < 1e-9
        ordered = sorted(delays)
        assert ordered[0] <= row.median_seconds <= ordered[-1]


def test_exactly_one_json_object(spark):
    accepted = {'{"event_type":"a","event_type":"b"}': "b", '{"event_type":1.0}': "1.0", ' {"event_type":true} ': "true"}
    refused = ['{"event_type":"a"} {"x":1}', '{"event_type":"a"} junk}', '{"event_type":"a"},{"x":1}', "[1]", "null", "",
               '{"event_type":"a"}}]}', "{'event_type':'a'}", '{"event_type":"a",}']
    rows = spark.createDataFrame([(t,) for t in [*accepted, *refused]], "t string").select("t", msg.json_object(F.col("t")).alias("v")).collect()
    assert {r.t: r.v and r.v.event_type for r in rows} == accepted | dict.fromkeys(refused)
    assert spark.range(1).select(parse_iso_time(F.lit("0000-01-01")).isNull(), parse_iso_time(F.lit("0001-01-01T00:30:00+01:00")).isNull()).first() == (True, True)


def test_nothing_can_follow_the_object(spark):
    """Made-up messages that try to look like the end of the text."""
    good = '{"event_type":"like","user_id":"u","post_id":"p"}'
    texts = [good, good + ' {"event_type":"~end"}', good + ',{"event_type":"~end"}] {}', good + ',{"event_type":"like"}']
    rows = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                 "partition int, offset long, timestamp timestamp, value binary")
    reasons = {r.offset: r.reject_reason for r in msg.validate(msg.parse_messages(rows)).collect()}
    assert reasons == {0: None, 1: "malformed", 2: "malformed", 3: "malformed"}


def test_numbers_keep_their_text(spark):
    """Made-up ids in forms of a number that a parser would rewrite."""
    texts = ["1.50", "1e3", "-0", "12E-1", "7", "0.10", "1.0", '"1.50"', '"-0"', "true", "123456789012345678901"]
    values = [f'{{"post_id" : {t},"note":"\\"post_id\\":2.50","event_type":"like","user_id":"u"}}'.encode() for t in texts]
    rows = {r.offset: r.post_id for r in msg.parse_messages(_envelopes(spark, values)).collect()}
    assert [rows[i] for i in range(len(texts))] == [t.strip('"') for t in texts]


def test_validation_fills_the_quarantine(spark, odd, tmp_path):
    judged = ingest.event_validate(spark, odd, str(tmp_path / "quarantine"))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    raw = ingest._messages(spark, odd).join(judged.where("reject_reason is not null"), ["partition", "offset"])
    columns = ["partition", "offset", "timestamp", "key", "value", "reject_reason"]
    assert rejected.count() > 0
    assert sorted(map(str, rejected.select(*columns).collect())) == sorted(map(str, raw.select(*columns).collect()))


def test_usual_times_are_read_by_a_cast_and_agree_with_the_full_parser(spark):
    usual = ["2025-02-01T00:00:02.059761Z", "0001-01-01T00:00:00.000000Z", "9999-12-31T23:59:59.999999Z", "2024-02-29T12:00:00.000001Z"]
    none = ["2025-02-29T00:00:00.000000Z", "2025-13-01T00:00:00.000000Z", "2025-01-01T24:00:00.000000Z", "2025-01-01T23:60:00.000000Z",
            "2025-01-01T23:59:60.000000Z", "0000-01-01T00:00:00.000000Z"]
    other = ["2025-02-01", "2025-02-01T00:00:02.059761", "2025-02-01T00:00:02.059761ZZ", "2025-02-01T00:00:02.059761+01:00Z", "2025-02-01Z"]
    rows = spark.createDataFrame([(t,) for t in usual + none + other], "t string").select(
        "t", usual_iso_time(F.col("t")).alias("quick"), parse_iso_time("t").alias("full")).collect()
    assert all(r.quick == r.full and r.full is not None for r in rows if r.t in usual)
    assert all(r.quick is None and r.full is None for r in rows if r.t in none)
    assert [r.full is not None for r in rows if r.t in other] == [True, True, False, True, True]
    assert all(r.quick is None for r in rows if r.t in other)


def test_shorter_times_are_read_by_the_same_cast_and_agree_with_the_full_parser(spark):
    shorter = ["2025-02-01T00:00:02", "2025-02-01T00:00:02Z", "2025-02-01T00:00:02.059", "2025-02-01T00:00:02.059Z", "2025-02-01T00:00:02.059761"]
    none = ["2025-02-29T00:00:00", "0000-01-01T00:00:00Z", "2025-01-01T24:00:00", "2025-01-01T23:59:60.000"]
    other = ["2025-02-01", "2025-02-01T00:00", "2025-02-01 00:00:02", "2025-02-01T00:00:02ZZ", "2025-02-01T00:00:02.05", "2025-02-01T00:00:02+01:00", ""]
    rows = spark.createDataFrame([(t,) for t in shorter + none + other], "t string").select(
        "t", usual_iso_time(in_usual_form(F.col("t"))).alias("quick"), parse_iso_time("t").alias("full")).collect()
    assert all(r.quick == r.full and r.full is not None for r in rows if r.t in shorter)
    assert all(r.quick is None and r.full is None for r in rows if r.t in none)
    assert all(r.quick is None for r in rows if r.t in other)


def test_each_message_is_parsed_once(spark):
    parsed = msg.parse_messages(_envelopes(spark, [b"{}"]))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
