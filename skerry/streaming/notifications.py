"""Notifications for authors, kept current while the topic streams in.

A reaction notifies the author of its post once, however often it is resent. One whose
post is not known yet waits for the announcement, without a time limit.

Every micro-batch writes three tables under ``batch=<id>``:

* ``posts``: ids announced for the first time, or with an earlier position than known;
* ``waiting``: reactions without a known post;
* ``notices``: reactions joined with their post's author: the batch's own, those that
  waited for a post of this batch, and older ones whose post got another author.

A batch only reads earlier batches and overwrites its own folders, so replaying it after
a restart gives the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skerry.operators import messages as msg
from skerry.plans.warehouse import read_if_exists
from skerry.session import join_path
from skerry.sources import topic

KEY = ["post_id", "user_id", "event_type"]
POSITION = "struct<partition:int,offset:bigint>"
POSTS = f"post_id string, author_id string, position {POSITION}"
REACTIONS = "post_id string, user_id string, event_type string, created_at timestamp_ntz"
NOTICES = f"{REACTIONS}, author_id string, position {POSITION}"


def before(spark: SparkSession, root: str, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The rows that batches before ``batch_id`` stored, or all."""
    rows = read_if_exists(spark, join_path(root, table))
    if rows is None:
        return spark.createDataFrame([], schema)
    return (rows if batch_id is None else rows.where(F.col("batch") < batch_id)).drop("batch")


def first_posts(posts: DataFrame) -> DataFrame:
    """One author per post: that of the announcement with the first position."""
    return posts.groupBy("post_id").agg(F.min_by("author_id", "position").alias("author_id"), F.min("position").alias("position"))


def start_notifications(spark: SparkSession, root: str, source: str | dict, stored_posts: DataFrame, max_per_trigger: int | None = None,
                        available_now: bool = True, min_partitions: int | None = None) -> StreamingQuery:
    """Starts the query; its tables and its checkpoint live under ``root``. Announcements of
    posts in ``stored_posts`` are ignored."""
    events = msg.accepted(msg.parse_messages(topic.stream_topic(spark, source, max_per_trigger, min_partitions)))
    # Stored posts come before every position of the topic.
    settled = stored_posts.select("post_id", "author_id", F.struct(F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset")).alias("position"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def keep(rows: DataFrame, table: str) -> DataFrame:
            path = join_path(root, table, f"batch={batch_id}")
            rows.write.mode("overwrite").parquet(path)
            return session.read.schema(rows.schema).parquet(path)

        batch = batch.persist()
        known = first_posts(settled.unionByName(before(session, root, "posts", POSTS, batch_id)))
        announced = first_posts(msg.announcements(batch).select("post_id", "author_id", F.struct(
            F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset")).alias("position")))
        old = known.select("post_id", F.col("position").alias("_known"))
        new = announced.join(old, "post_id", "left").where("_known is null or position < _known")
        moved = not new.where("_known is not null").isEmpty()
        new = keep(new.drop("_known"), "posts")

        reactions = msg.reactions(batch).groupBy(KEY).agg(F.min("created_at").alias("created_at"))
        authors = first_posts(known.unionByName(new))
        matched = reactions.join(authors, "post_id", "left").persist()
        keep(matched.where("author_id is null").select(*KEY, "created_at"), "waiting")
        held = before(session, root, "waiting", REACTIONS, batch_id)
        if moved:
            held = held.unionByName(before(session, root, "notices", NOTICES, batch_id).select(held.columns))
        keep(matched.where("author_id is not null").unionByName(held.join(new, "post_id")), "notices")
        matched.unpersist()
        batch.unpersist()

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", join_path(root, "_checkpoints", "notifications"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def notifications(spark: SparkSession, root: str) -> DataFrame:
    """One row per post, reacting user and type of reaction, with the time of the earliest.
    Reactions of authors to their own posts notify nobody."""
    rows = before(spark, root, "notices", NOTICES).groupBy(KEY).agg(
        F.min_by("author_id", "position").alias("author_id"), F.min("created_at").alias("created_at"))
    return rows.where("author_id <> user_id").select("author_id", *KEY, "created_at")


def run_notifications(spark: SparkSession, root: str, source: str | dict, stored_posts: DataFrame, max_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Consumes everything available, then returns the current notifications."""
    start_notifications(spark, root, source, stored_posts, max_per_trigger, True, min_partitions).awaitTermination()
    return notifications(spark, root)
