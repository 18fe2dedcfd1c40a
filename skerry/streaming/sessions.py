"""User sessions kept current while the topic streams in.

Every micro-batch merges its messages with the stored sessions of the users in it and
writes these users' sessions anew, under ``batch=<id>``. A user's latest batch counts.
So late messages extend, join or add sessions however late they arrive, without a
watermark. A batch only reads earlier ones and overwrites its own folder: replaying it
after a restart gives the same rows.

Every ``SNAPSHOT_EVERY`` batches the sessions of all users are written. Older folders
are no longer read, so the cost of a read stays bounded; they can be archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skerry.operators import messages as msg
from skerry.operators.sessions import GAP_MINUTES, SESSION_COLUMNS, merge_sessions, session_parts
from skerry.plans.warehouse import read_if_exists
from skerry.session import join_path
from skerry.sources import topic

SNAPSHOT_EVERY = 20  # stored tables depend on it: only change it together with a new folder


def sessions_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The sessions as they stood before this batch; None if none were stored."""
    stored = read_if_exists(spark, table)
    if stored is None or batch_id < 1:
        return None
    snapshot = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    latest = F.max("batch").over(Window.partitionBy("user_id"))
    read = stored.where((F.col("batch") >= snapshot) & (F.col("batch") < batch_id))
    return read.withColumn("latest", latest).where("batch = latest").select(SESSION_COLUMNS)


def start_sessions(spark: SparkSession, root: str, source: str | dict, max_per_trigger: int | None = None, available_now: bool = True,
                   min_partitions: int | None = None, gap_minutes: int = GAP_MINUTES) -> StreamingQuery:
    """Starts the query; its sessions and its checkpoint live under ``root``."""
    events = msg.accepted(msg.parse_messages(topic.stream_topic(spark, source, max_per_trigger, min_partitions)))
    table = join_path(root, "sessions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = session_parts(batch, gap_minutes)
        old = sessions_before(session, table, batch_id)
        if old is not None:
            new = new.persist()
            if batch_id % SNAPSHOT_EVERY:
                old = old.join(new.select("user_id").distinct(), "user_id", "left_semi")
            merged = new.unionByName(old)
        else:
            merged = new
        merge_sessions(merged, gap_minutes).write.mode("overwrite").parquet(join_path(table, f"batch={batch_id}"))
        new.unpersist()

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", join_path(root, "_checkpoints", "sessions"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current sessions of all users."""
    table = join_path(root, "sessions")
    stored = read_if_exists(spark, table)
    last = None if stored is None else stored.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, posts bigint, likes bigint, reposts bigint")
    return sessions_before(spark, table, last + 1)


def run_sessions(spark: SparkSession, root: str, source: str | dict, max_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Consumes everything available, then returns the current sessions."""
    start_sessions(spark, root, source, max_per_trigger, True, min_partitions).awaitTermination()
    return stored_sessions(spark, root)
