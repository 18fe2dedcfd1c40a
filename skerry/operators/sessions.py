"""Activity sessions of users: runs of messages that follow each other within a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skerry.operators.messages import NEW_POST

GAP_MINUTES = 30
COUNTS = {"posts": NEW_POST, "likes": "like", "reposts": "repost"}
SESSION_COLUMNS = ["user_id", "session_start", "session_end", *COUNTS]


def session_parts(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Messages summed up by user and half a gap of time. Those of one part are in one
    session for certain, so a very active user costs a row per part, not per message."""
    width = 30 * gap_minutes
    part = F.floor(F.unix_seconds(F.col("created_at").cast("timestamp")) / width)
    kept = events.where(F.col("event_type").isin(*COUNTS.values()))
    return kept.groupBy("user_id", part.alias("part")).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in COUNTS.items()]).select(SESSION_COLUMNS)


def merge_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Joins parts of sessions that overlap or follow by less than the gap.

    Sessions are themselves parts of sessions: merging stored sessions with new parts, in
    any order and grouping, gives the sessions of all messages together."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("session_start") >= F.max("session_end").over(before) + F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS]).select(SESSION_COLUMNS)
