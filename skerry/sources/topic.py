"""The event topic as a batch or a stream.

In production the topic is Kafka: ``kafka`` options (``kafka.bootstrap.servers``,
``subscribe``) read it from the earliest offsets. The same envelope columns
can also come from Parquet files holding ``(partition, offset, timestamp,
key, value)``, which is how stored topic dumps and tests feed the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import prepare

ENVELOPE_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
ENVELOPE_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


TASK_BYTES = 16 << 20  # of a dump's files that one task parses; as rows in memory they are many times larger


def parse_tasks(spark: SparkSession, source: str) -> int:
    """Over how many tasks to spread the parsing of a dump: the default parallelism, or
    more for a large one, so that the share of a task does not grow with the dump."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def _envelope(df: DataFrame) -> DataFrame:
    # Rows without a position are not messages (error records of the reader).
    return (df.select(*ENVELOPE_COLUMNS)
            .filter(F.col("partition").isNotNull() & F.col("offset").isNotNull()))


def read_topic(spark: SparkSession, source: str | dict, min_partitions: int | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame.

    Parsing is CPU-bound, so the read is spread over at least
    ``min_partitions`` tasks (default: the session's default parallelism, for
    a dump ``parse_tasks``): Kafka splits its partitions itself; a dump with
    fewer file splits than that is redistributed once."""
    prepare(spark)
    if isinstance(source, dict):
        wanted = min_partitions or spark.sparkContext.defaultParallelism
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", "minPartitions": str(wanted), **source}
        return _envelope(spark.read.format("kafka").options(**opts).load())
    wanted = min_partitions or parse_tasks(spark, source)
    df = _envelope(spark.read.schema(ENVELOPE_SCHEMA).parquet(source))
    if df.rdd.getNumPartitions() < wanted:
        df = df.repartition(wanted)
    return df


def stream_topic(spark: SparkSession, source: str | dict, max_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame from its earliest position.

    For Kafka, ``max_per_trigger`` caps offsets per micro-batch and
    ``min_partitions`` (default: the default parallelism) splits topic
    partitions into more tasks. For a folder of files, ``max_per_trigger``
    caps files per micro-batch, and ``min_partitions``, when given,
    redistributes each micro-batch over that many tasks (for dumps made of
    few large files)."""
    prepare(spark)
    if isinstance(source, dict):
        opts = {"startingOffsets": "earliest",
                "minPartitions": str(min_partitions or spark.sparkContext.defaultParallelism), **source}
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return _envelope(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = _envelope(reader.parquet(as_stream_path(source)))
    return df.repartition(min_partitions) if min_partitions else df


def as_stream_path(path: str) -> str:
    # The file stream source needs a directory or a glob; a one-element glob
    # over the last path component accepts a single dump file as well.
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}" if last else path
