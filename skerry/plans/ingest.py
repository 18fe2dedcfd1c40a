"""Message jobs over the event topic (``feed_messages``) and the stored
tables: decoding, validation, parsing, routing, and the batch forms of the
event append and post insert that the streaming ingest performs per
micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import messages as msg
from skerry.plans import warehouse
from skerry.session import join_path, stored, work_dir
from skerry.sources import tables, topic

SAMPLE_SIZE = 100


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return topic.read_topic(spark, tables.table_path(base, "feed_messages"))


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return msg.parse_messages(_messages(spark, base))


def topic_sample(spark: SparkSession, base: str, n: int = SAMPLE_SIZE) -> DataFrame:
    return msg.topic_sample(_messages(spark, base), n)


def message_decode(spark: SparkSession, base: str) -> DataFrame:
    return msg.decode_messages(_messages(spark, base))


def event_validate(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """A reject reason (or null) for every message; rejected messages, with
    their raw bytes and reason, are written to a quarantine table."""
    parsed = msg.parse_messages(_messages(spark, base), keep_raw=True)
    # Stored once, so that the topic is parsed once; accepted messages keep no bytes there.
    raw = [F.when(F.col("reject_reason").isNotNull(), F.col(c)).alias(c) for c in ("timestamp", "key", "value")]
    judged = stored(spark, parsed.select(*msg.ENVELOPE, *raw, "reject_reason"), "validated")
    quarantine = quarantine or join_path(work_dir(spark, "quarantine"), "quarantine")
    msg.rejected(judged).write.mode("overwrite").parquet(quarantine)
    return msg.validate(judged)


def event_timestamp(spark: SparkSession, base: str) -> DataFrame:
    return msg.accepted(_parsed(spark, base)).select("partition", "offset", "created_at")


def event_parse(spark: SparkSession, base: str) -> DataFrame:
    return msg.accepted(_parsed(spark, base))


def event_route(spark: SparkSession, base: str) -> DataFrame:
    return msg.route(msg.accepted(_parsed(spark, base)))


def topic_reactions(spark: SparkSession, base: str) -> DataFrame:
    """Accepted like and repost messages, as the ingest stores them."""
    return msg.reactions(msg.accepted(_parsed(spark, base)))


def posts_insert(spark: SparkSession, base: str) -> DataFrame:
    """Store the topic as one batch in a warehouse seeded with the stored
    tables and return its post table: stored posts plus the first
    announcement of each new post id."""
    wh = warehouse.for_tables(spark, base, "posts-insert")
    warehouse.store_batch(spark, wh, _messages(spark, base), "topic")
    return wh.posts(spark)


def events_append(spark: SparkSession, base: str) -> DataFrame:
    """Store the topic as one batch in a warehouse seeded with the stored
    tables and return its event table: stored events plus every accepted
    like and repost, duplicates kept."""
    wh = warehouse.for_tables(spark, base, "events-append")
    warehouse.store_batch(spark, wh, _messages(spark, base), "topic")
    return wh.events(spark)


def arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per broker day, how long accepted likes and reposts took from their
    event time to the broker: count, share later than one hour, median and
    99th percentile (approximate, fixed memory per day) and maximum, in
    seconds. The late tail tells how far back a refresh has to reach."""
    parsed = msg.parse_messages(_messages(spark, base), keep_raw=True)
    reactions = msg.reactions(parsed.filter(F.col("reject_reason").isNull()))
    broker = F.col("timestamp").cast("timestamp_ntz")
    delay = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / 1e6
    rows = reactions.select(F.to_date(broker).alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.avg((F.col("delay") > 3600).cast("double")).alias("late_share"),
        F.percentile_approx("delay", 0.5, 10000).alias("median_seconds"),
        F.percentile_approx("delay", 0.99, 10000).alias("p99_seconds"),
        F.max("delay").alias("max_seconds"))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected topic messages per broker day and reject reason: how healthy
    the producers are, and which rule rejects them."""
    rejected = msg.rejected(msg.parse_messages(_messages(spark, base), keep_raw=True))
    day = F.to_date(F.col("timestamp").cast("timestamp_ntz"))
    return rejected.groupBy(day.alias("day"), "reject_reason").agg(F.count(F.lit(1)).alias("messages"))


# --- reference SQL ----------------------------------------------------------

TOPIC_SAMPLE_SQL = """
SELECT "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM feed_messages ORDER BY "partition", "offset" LIMIT 100
"""

MESSAGE_DECODE_SQL = """
SELECT "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS valid_utf8
FROM feed_messages
"""
