"""Streaming ingest of the event topic into the warehouse.

Each micro-batch is parsed and validated; reactions, new-post announcements
and rejected messages are written under ``batch=stream-<id>`` folders in
overwrite mode. The query's checkpoint records consumed positions; a batch
that was written but not committed is replayed with the same id after a
restart and replaces its own earlier output, so nothing is lost or stored
twice. Messages the producer sent twice are separate positions and are kept.
``availableNow`` processes everything available, flushing the last partial
batch, and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skerry.plans import warehouse as whm
from skerry.session import join_path
from skerry.sources import topic
from skerry.streaming.compaction import Compactor


def start_ingest(spark: SparkSession, wh: whm.Warehouse, source: str | dict, checkpoint: str | None = None,
                 max_per_trigger: int | None = None, available_now: bool = True,
                 after_batch: Callable[[int], None] | None = None,
                 min_partitions: int | None = None, refresh_facts: bool = False, fan_in: int = 8) -> StreamingQuery:
    """Start the ingest query. ``after_batch`` is called with the batch id once
    a batch is stored and before its progress is committed (monitoring hook).

    With ``refresh_facts`` each stored batch also refreshes both hourly fact
    tables for exactly the hours it affects (late reactions and late posts
    included), so the facts stay current while the topic streams in. A
    replayed batch recomputes the same hours from the same stored rows.
    Fact tables that do not exist yet are first built from all stored rows.

    Old batches are merged as soon as ``fan_in`` of the same span exist, so that the
    stored files stay few."""
    if refresh_facts and any(wh.facts(spark, name) is None for name in ("post_stats", "user_stats")):
        whm.full_refresh(spark, wh)
    compactor = Compactor(spark, wh, fan_in)
    stream = topic.stream_topic(spark, source, max_per_trigger, min_partitions)
    checkpoint = checkpoint or join_path(wh.root, "_checkpoints", "ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = whm.stream_batch(batch_id)
        whm.store_batch(session, wh, batch, name)
        if refresh_facts:
            whm.refresh_hours(session, wh, whm.affected_hours(session, wh, name))
        compactor.stored(batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, wh: whm.Warehouse, source: str | dict, checkpoint: str | None = None,
               max_per_trigger: int | None = None,
               after_batch: Callable[[int], None] | None = None,
               min_partitions: int | None = None, refresh_facts: bool = False, fan_in: int = 8) -> DataFrame:
    """Consume everything available, then return the stored reactions."""
    query = start_ingest(spark, wh, source, checkpoint, max_per_trigger, True, after_batch, min_partitions,
                         refresh_facts, fan_in)
    query.awaitTermination()
    return whm.stored_reactions(spark, wh)
