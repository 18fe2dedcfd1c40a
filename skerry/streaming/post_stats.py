"""Hourly post facts kept current while the topic streams in.

Accepted likes and reposts are counted per ``(hour_start, post_id)`` in a
stateful streaming aggregation. There is no watermark: a late reaction is
counted in the hour of its own event time however late it arrives, so the
state keeps one row per post and hour (use the RocksDB state store provider
for large state). Each micro-batch emits the groups it changed (update mode),
and ``foreachBatch`` upserts them into the post fact table, replacing counts.
Replaying a batch after a restart emits the same totals and upserts them
again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skerry.operators import engagement as eng
from skerry.operators import messages as msg
from skerry.plans import warehouse as whm
from skerry.session import join_path
from skerry.sources import topic


def start_post_stats(spark: SparkSession, wh: whm.Warehouse, source: str | dict, checkpoint: str | None = None,
                     max_per_trigger: int | None = None, available_now: bool = True,
                     min_partitions: int | None = None) -> StreamingQuery:
    stream = topic.stream_topic(spark, source, max_per_trigger, min_partitions)
    counts = eng.hourly_post_stats(msg.reactions(msg.accepted(msg.parse_messages(stream))))
    checkpoint = checkpoint or join_path(wh.root, "_checkpoints", "post_stats")

    def handle(batch: DataFrame, batch_id: int) -> None:
        whm.upsert_facts(batch.sparkSession, wh, "post_stats", batch, whm.POST_KEYS)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_post_stats(spark: SparkSession, wh: whm.Warehouse, source: str | dict, checkpoint: str | None = None,
                   max_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Consume everything available, then return the post fact table."""
    start_post_stats(spark, wh, source, checkpoint, max_per_trigger, True, min_partitions).awaitTermination()
    return wh.post_stats(spark)
