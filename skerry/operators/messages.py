"""Event messages: decoding, validation, parsing and routing.

A message is a topic envelope ``(partition, offset, timestamp, key, value)``
whose value is UTF-8 JSON with ``event_type``, ``user_id``, ``post_id`` and an
optional ISO-8601 ``timestamp``. Every step is a column expression, so a batch
or a streaming micro-batch is parsed in one projection inside whole-stage
code generation, and bad messages become rows with a reason instead of errors.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import decode_utf8, utf8_flag
from skerry.functions.time import in_usual_form, iso_time_from_parts, iso_time_parts, usual_iso_time

MAX_ID_LENGTH = 21
NEW_POST = "new_post"
REACTION_TYPES = ("like", "repost")

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
TOO_LONG = "too_long"

ENVELOPE = ["partition", "offset"]
PARSE_METRICS = "message_parse"
_parse_ids = itertools.count(1)
EVENT_COLUMNS = ["partition", "offset", "event_type", "user_id", "post_id", "created_at"]


def decode_messages(msgs: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (null when null or invalid) and a flag
    telling whether the value is valid UTF-8."""
    return msgs.select(*ENVELOPE, decode_utf8(F.col("key")).alias("key_text"),
                       decode_utf8(F.col("value")).alias("value_text"),
                       utf8_flag(F.col("value")).alias("valid_utf8"))


# The fields that are read from a message. A JSON string gives its value; any other
# value gives its JSON text.
FIELDS = "struct<event_type:string,user_id:string,post_id:string,timestamp:string>"


def json_pair(text: Column) -> tuple[Column, str]:
    """The text as the first of two array elements, and the name of the second one."""
    end = uuid.uuid4().hex
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"event_type":"{end}"}}]')), f"array<{FIELDS}>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}), end


def first_of(pair: Column, end: str) -> Column:
    """The first element of a ``json_pair``; null if it is not followed by the second alone."""
    return F.when((F.size(pair) == 2) & (F.get(pair, 1)["event_type"] == end), F.get(pair, 0))


def json_object(text: Column) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    The text is read as the first of two array elements, with a known one behind it:
    anything after the object, or a second one, moves or breaks that element. Its name is
    random, so that no message can bring it along. Of a repeated key the last value counts."""
    return first_of(*json_pair(text))


def as_written(field: str, value: Column, text: Column) -> Column:
    """``value``, or the number as the message writes it. The JSON parser gives numbers
    such as ``1.50``, ``1e3`` or ``-0`` in another form of equal value."""
    number = r"^-?(?:0|[0-9]+\.[0-9]+(?:E-?[0-9]+)?)$"
    written = F.try_element_at(F.regexp_extract_all(
        text, F.lit(rf'(?<!\\)"{field}"[ \t\n\r]*+:[ \t\n\r]*+(-?[0-9][0-9.eE+-]*+)'), F.lit(1)), F.lit(-1))
    # Comparing with the character after 9 rules out most other values without the expression.
    return F.when((value < ":") & value.rlike(number), F.when(written.try_cast("double") == value.try_cast("double"), written)
                  .otherwise(value)).otherwise(value)


def parse_messages(msgs: DataFrame, keep_raw: bool = False, metrics_name: str | None = None) -> DataFrame:
    """Envelope plus the parsed fields, the event time and a reject reason.

    ``reject_reason`` is the first that applies: ``malformed`` (null value,
    not UTF-8, or not one complete JSON object), ``missing_field`` (a required
    field absent or null), ``bad_timestamp`` (a timestamp given but not
    accepted), ``too_long`` (an id over 21 characters); null when accepted.
    ``created_at`` is the parsed time in UTC, or the broker time when the
    message gives none. ``keep_raw`` also keeps the broker timestamp, key and
    value bytes (for the quarantine). Counts of parsed and rejected messages
    are observed under ``metrics_name`` (default: a name unique to the call,
    since one plan may parse several inputs)."""
    raw = ["_timestamp", "_key", "_value"] if keep_raw else []
    text = decode_utf8(F.col("value"))
    staged = msgs.select(*ENVELOPE, "timestamp", text.alias("_text"),
                         *([F.col("timestamp").alias("_timestamp"), F.col("key").alias("_key"),
                            F.col("value").alias("_value")] if keep_raw else []))
    space = F.lit(" \t\n\r")
    shaped = F.ltrim(F.col("_text"), space).startswith("{") & F.rtrim(F.col("_text"), space).endswith("}")
    # The pair is a column of its own: within a condition it would be parsed anew for each use.
    pair, end = json_pair(F.col("_text"))
    staged = staged.withColumn("_pair", F.when(shaped, pair)).withColumn("_v", first_of(F.col("_pair"), end))
    malformed = F.col("_v").isNull()
    v = F.col("_v")
    fields = staged.select(
        *ENVELOPE, "timestamp", *raw,
        malformed.alias("_malformed"),
        *[as_written(name, v[name], F.col("_text")).alias(name) for name in ("event_type", "user_id", "post_id")],
        v["timestamp"].alias("_ts_text"))
    # Each stage is its own projection; the optimizer keeps them apart rather
    # than repeat the JSON parse and the time parse in every later use.
    timed = fields.withColumn("_usual_ts", F.coalesce(usual_iso_time(F.col("_ts_text")),
                                                      usual_iso_time(in_usual_form(F.col("_ts_text")))))
    timed = timed.withColumn("_ts_parts", F.when(F.col("_usual_ts").isNull(), iso_time_parts(F.col("_ts_text"))))
    timed = timed.withColumn("_parsed_ts", F.coalesce("_usual_ts", iso_time_from_parts(F.col("_ts_parts"))))
    ts_given = F.col("_ts_text").isNotNull() & (F.col("_ts_text") != "")
    missing = F.col("event_type").isNull() | F.col("user_id").isNull() | F.col("post_id").isNull()
    too_long = (F.length("user_id") > MAX_ID_LENGTH) | (F.length("post_id") > MAX_ID_LENGTH)
    reason = (F.when(F.col("_malformed"), F.lit(MALFORMED))
              .when(missing, F.lit(MISSING_FIELD))
              .when(ts_given & F.col("_parsed_ts").isNull(), F.lit(BAD_TIMESTAMP))
              .when(too_long, F.lit(TOO_LONG)))
    broker_time = F.col("timestamp").cast("timestamp_ntz")
    out = timed.select(
        *ENVELOPE, "event_type", "user_id", "post_id",
        F.when(ts_given, F.col("_parsed_ts")).otherwise(broker_time).alias("created_at"),
        reason.alias("reject_reason"),
        *[F.col(c).alias(c[1:]) for c in raw])
    # Parse counts as observed metrics (reported with each batch or stream
    # progress). Filters on the result stay above this point, so the parse
    # above runs once per message instead of being copied into each filter.
    name = metrics_name or f"{PARSE_METRICS}_{next(_parse_ids)}"
    return out.observe(name, F.count(F.lit(1)).alias("messages"),
                       F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))


def validate(parsed: DataFrame) -> DataFrame:
    return parsed.select(*ENVELOPE, "reject_reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """Event rows of accepted messages, of any event type."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their reason (and raw bytes when parsed with
    ``keep_raw``), for the quarantine table."""
    raw = [c for c in ("timestamp", "key", "value") if c in parsed.columns]
    return parsed.filter(F.col("reject_reason").isNotNull()).select(*ENVELOPE, *raw, "reject_reason")


def route(events: DataFrame) -> DataFrame:
    """``post`` for new posts, ``reaction`` for likes and reposts; other types
    (case and white space matter) are dropped."""
    r = (F.when(F.col("event_type") == NEW_POST, F.lit("post"))
         .when(F.col("event_type").isin(*REACTION_TYPES), F.lit("reaction")))
    return events.select(*ENVELOPE, r.alias("route"), "event_type").filter(F.col("route").isNotNull())


def reactions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").isin(*REACTION_TYPES))


def announcements(events: DataFrame) -> DataFrame:
    """New-post messages as candidate posts with their topic position."""
    return events.filter(F.col("event_type") == NEW_POST).select(
        *ENVELOPE, "post_id", F.col("user_id").alias("author_id"), "created_at")


def first_announcements(candidates: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """One post per id not already stored: the announcement first in
    (partition, offset) order. Later announcements of the id are skipped,
    whoever sent them. Order-independent, so a stream and a batch agree."""
    fresh = candidates.join(stored_posts.select("post_id"), "post_id", "left_anti")
    first = fresh.groupBy("post_id").agg(
        F.min_by(F.struct("author_id", "created_at"), F.struct(*ENVELOPE)).alias("p"))
    return first.select("post_id", "p.author_id", "p.created_at")


def insert_posts(stored_posts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The post table after inserting the first announcement of each new id."""
    return stored_posts.select("post_id", "author_id", "created_at").unionByName(
        first_announcements(candidates, stored_posts))


def append_events(stored_events: DataFrame, new_reactions: DataFrame) -> DataFrame:
    """The event table after appending reactions; nothing is deduplicated."""
    cols = ["event_type", "user_id", "post_id", "created_at"]
    return stored_events.select(*cols).unionByName(new_reactions.select(*cols))


def topic_sample(msgs: DataFrame, n: int = 100) -> DataFrame:
    """The first n messages in (partition, offset) order, decoded."""
    return decode_messages(msgs.orderBy("partition", "offset").limit(n)).select(
        *ENVELOPE, "key_text", "value_text")
