"""Deletion requests: users vanish from every table of the warehouse.

Reactions by the users, posts that they wrote and rejected messages that name them are
deleted, then the hourly facts that depended on those rows are computed anew. Reactions
of other users on deleted posts stay, as reactions on unknown posts."""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.time import hour_start
from skerry.operators import engagement as eng
from skerry.plans.warehouse import Warehouse, leaderboards, refresh_hours, staging
from skerry.session import join_path

POSITION = ["partition", "offset"]


def named_in(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Positions of raw messages that hold one of the ids, broken messages included."""
    text = F.col("value").cast("string")
    ids = F.concat(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9_-]+"), F.lit(0)),
                   F.array(F.get_json_object(F.when(F.is_valid_utf8(text), text), "$.user_id")))
    return messages.select(*POSITION, F.explode(ids).alias("user_id")).join(users, "user_id", "left_semi").select(*POSITION).distinct()


def _delete(spark: SparkSession, wh: Warehouse, stage, name: str, rows: DataFrame, gone: DataFrame) -> None:
    """Rewrites the stored batches that hold one of these positions. The rest of them is
    staged first and then replaces them in one commit; a batch without a rest is
    overwritten by an empty one."""
    gone = stage(gone, f"{name}-gone", partitioned=False)
    touched = {r["batch"] for r in rows.join(gone, POSITION, "left_semi").select("batch").distinct().collect()}
    if not touched:
        return
    rest = stage(rows.where(F.col("batch").isin(sorted(touched))).join(gone, POSITION, "left_anti").select(rows.columns), f"{name}-rest", partitioned=False)
    left = {r["batch"] for r in rest.select("batch").distinct().collect()}
    for batch in sorted(touched - left):
        rest.limit(0).drop("batch").write.mode("overwrite").parquet(join_path(wh.path(name), f"batch={batch}"))
    if left:
        (rest.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(wh.path(name)))


def erase_users(spark: SparkSession, wh: Warehouse, users: DataFrame) -> Warehouse:
    """Deletes the users in column ``user_id`` and returns the warehouse to use from now on.

    The event and post tables that a warehouse was seeded with belong to somebody else and
    are not changed. If they hold a user, the warehouse gets its own copy without; deleting
    the old tables is left to their owner. Run this between ingest batches: a batch that
    is replayed later brings its rows back. Repeating a request changes nothing, as do an
    empty list and ids that are not stored."""
    with staging(spark, wh) as stage:
        users = stage(users.select("user_id").where("user_id is not null").distinct(), "erased-users", partitioned=False)
        authors = users.withColumnRenamed("user_id", "author_id")
        events, posts = wh.events(spark), wh.posts(spark)
        lost = stage(posts.join(authors, "author_id", "left_semi"), "lost-posts", partitioned=False)
        lost_ids = lost.select("post_id").distinct()
        changed = (events.join(users, "user_id", "left_semi").select("created_at")
                   .unionByName(events.join(lost_ids, "post_id", "left_semi").select("created_at"))
                   .unionByName(lost.select("created_at")))
        hours = stage(changed.select(hour_start("created_at").alias("hour_start")).distinct(), "erased-hours", partitioned=False)

        appended, announced, rejected = wh.appended_events(spark), wh.announcements(spark), wh.quarantine(spark)
        if appended is not None:
            _delete(spark, wh, stage, "events", appended, appended.join(users, "user_id", "left_semi").select(*POSITION))
        if announced is not None:
            # A lost post must not come back through a later announcement of its id.
            named = announced.join(authors, "author_id", "left_semi").select(*POSITION)
            again = announced.join(lost_ids, "post_id", "left_semi").select(*POSITION)
            _delete(spark, wh, stage, "announcements", announced, named.unionByName(again).distinct())
        if rejected is not None:
            _delete(spark, wh, stage, "quarantine", rejected, named_in(rejected, users))

        for name, rows in (("events", appended), ("announcements", announced), ("quarantine", rejected)):
            # Batches that a merged one covers are not read any more, but may hold a user.
            for batch in wh.batches(spark, name)[1]:
                rows.limit(0).drop("batch").write.mode("overwrite").parquet(join_path(wh.path(name), f"batch={batch}"))

        seeds = {}
        for field, key in (("seed_events", "user_id"), ("seed_posts", "author_id")):
            path = getattr(wh, field)
            if path is None:
                continue
            rows, own = spark.read.parquet(path), users.withColumnRenamed("user_id", key)
            if not rows.join(own, key, "left_semi").isEmpty():
                seeds[field] = wh.path(f"{field}-{uuid.uuid4().hex[:12]}")
                rows.join(own, key, "left_anti").select(rows.columns).write.parquet(seeds[field])
        wh = dataclasses.replace(wh, **seeds)
        refresh_hours(spark, wh, hours)
        boards = leaderboards(spark, wh)
        if boards is not None and not boards.join(users, "user_id", "left_semi").isEmpty():
            eng.hourly_leaderboards(wh.user_stats(spark)).write.mode("overwrite").parquet(wh.path("leaderboards"))
    return wh
