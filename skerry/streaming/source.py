"""Capture of the raw topic: every message with its envelope, unparsed, in a
Parquet table written by the file sink. The sink's own commit log makes the
capture exactly-once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.session import join_path
from skerry.sources import topic


def capture_topic(spark: SparkSession, source: str | dict, out_dir: str,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Copy everything available in the topic into ``out_dir/messages`` and
    return the captured table."""
    stream = topic.stream_topic(spark, source, max_per_trigger)
    table = join_path(out_dir, "messages")
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start(table))
    query.awaitTermination()
    return spark.read.parquet(table).select(*topic.ENVELOPE_COLUMNS)
