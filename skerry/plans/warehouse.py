"""The engagement warehouse on Parquet: stored reactions and posts, a
quarantine for rejected messages, and the hourly post and user fact tables.

Layout under ``root``::

    events/batch=<id>/         reactions appended by ingest batches, in order of time
    announcements/batch=<id>/  new-post messages (resolved to posts on read)
    quarantine/batch=<id>/     rejected messages with their reason
    post_stats/hour_date=<d>/  hourly post facts
    user_stats/hour_date=<d>/  hourly user facts
    leaderboards/              top-k lists per hour
    _staging/<id>/             intermediate tables, removed when their step ends

Existing event and post tables (``seed_events``, ``seed_posts``) are read in
place and never rewritten. Every batch writes its own ``batch=<id>`` folder in
overwrite mode, so a replayed batch replaces its earlier attempt instead of
adding rows. Posts are resolved when read: the first announcement per post id
in (partition, offset) order wins unless the id is already stored, so the
result does not depend on the order batches arrived in. A stream merges its old
batches (``skerry.streaming.compaction``); readers skip what a merged batch covers.

Fact tables are partitioned by the date of ``hour_start``. An upsert stages
the new rows, then rewrites only the dates they touch (dynamic partition
overwrite, swapped in at commit); other dates are not read or written. Parquet
has no multi-table transactions: readers may briefly see one fact table
updated before the other, and rerunning the same step repairs that.
"""

from __future__ import annotations

import datetime as dt
import operator
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skerry.functions.time import hour_start, in_range
from skerry.operators import engagement as eng
from skerry.operators import messages as msg
from skerry.session import join_path, work_dir
from skerry.sources import tables, topic

POST_KEYS = ["hour_start", "post_id"]
USER_KEYS = ["hour_start", "user_id"]
EVENT_COLUMNS = ["event_type", "user_id", "post_id", "created_at"]
POST_COLUMNS = ["post_id", "author_id", "created_at"]


class KeyConflictError(RuntimeError):
    """A strict write found keys that already exist; nothing was written."""


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def on_days(day: Column, days: set[dt.date]) -> Column:
    """Whether ``day`` is one of these, as ranges of neighbouring days: a scan compares
    ranges with the smallest and largest value of each file and page."""
    runs: list[list[dt.date]] = []
    for one in sorted(days):
        if runs and one - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = one
        else:
            runs.append([one, one])
    return reduce(operator.or_, [day.between(first, last) for first, last in runs], F.lit(False))


def stream_batch(first: int, last: int | None = None) -> str:
    """The name of a stream's batch, or of one merged from a range of them."""
    return f"stream-{first:012d}" + ("" if last is None else f"-to-{last:012d}")


def span_of(batch: str) -> tuple[int, int] | None:
    """The first and last batch id that a stream's batch holds; None for other batches."""
    found = re.fullmatch(r"stream-(\d{12})(?:-to-(\d{12}))?", batch)
    return found and (int(found[1]), int(found[2] or found[1]))


@dataclass(frozen=True)
class Warehouse:
    root: str
    seed_events: str | None = None
    seed_posts: str | None = None

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def staging(self, name: str) -> str:
        return join_path(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")

    # --- stored rows -------------------------------------------------------

    def batches(self, spark: SparkSession, name: str) -> tuple[list[str], list[str]]:
        """The stored batches of a table that count, and those that a merged one covers."""
        root = spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        names = sorted(f.removeprefix("batch=") for f in found if f.startswith("batch="))
        spans = [s for s in map(span_of, names) if s]
        covered = {n for n in names if (own := span_of(n)) and any(s != own and s[0] <= own[0] and own[1] <= s[1] for s in spans)}
        return [n for n in names if n not in covered], sorted(covered)

    def appended(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The rows of all batches of a table; None without any."""
        live, covered = self.batches(spark, name)
        if not covered:
            return read_if_exists(spark, self.path(name))
        return spark.read.option("basePath", self.path(name)).parquet(*[join_path(self.path(name), f"batch={b}") for b in live])

    def appended_events(self, spark: SparkSession) -> DataFrame | None:
        return self.appended(spark, "events")

    def events(self, spark: SparkSession, days: set[dt.date] | None = None) -> DataFrame:
        """All stored reactions: the seed table plus every appended batch. With ``days``,
        those of other days are left out, and little of the appended batches is read."""
        parts = []
        if self.seed_events:
            parts.append(spark.read.parquet(self.seed_events).select(*EVENT_COLUMNS))
        appended = self.appended_events(spark)
        if appended is not None:
            # Parquet scans skip data by dates, but not by times without a zone.
            if days is not None and "event_date" in appended.columns:
                appended = appended.filter(F.col("event_date").isNull() | on_days(F.col("event_date"), days))
            parts.append(appended.select(*EVENT_COLUMNS))
        if not parts:
            return spark.createDataFrame([], "event_type string, user_id string, post_id string, "
                                             "created_at timestamp_ntz")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out if days is None else out.filter(on_days(F.to_date("created_at"), days))

    def announcements(self, spark: SparkSession) -> DataFrame | None:
        return self.appended(spark, "announcements")

    def seed_post_table(self, spark: SparkSession) -> DataFrame:
        if self.seed_posts:
            return spark.read.parquet(self.seed_posts).select(*POST_COLUMNS)
        return spark.createDataFrame([], "post_id string, author_id string, created_at timestamp_ntz")

    def posts(self, spark: SparkSession) -> DataFrame:
        """Stored posts plus the first announcement of every new post id."""
        stored = self.seed_post_table(spark)
        ann = self.announcements(spark)
        return stored if ann is None else msg.insert_posts(stored, ann)

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        return self.appended(spark, "quarantine")

    # --- fact tables -------------------------------------------------------

    def facts(self, spark: SparkSession, name: str) -> DataFrame | None:
        df = read_if_exists(spark, self.path(name))
        return None if df is None else df.filter(F.col("hour_start").isNotNull()).drop("hour_date")

    def post_stats(self, spark: SparkSession) -> DataFrame:
        df = self.facts(spark, "post_stats")
        if df is None:
            return spark.createDataFrame([], "hour_start timestamp_ntz, post_id string, likes_count bigint, "
                                             "reposts_count bigint")
        return df.select(*eng.POST_STATS_COLUMNS)

    def user_stats(self, spark: SparkSession) -> DataFrame:
        df = self.facts(spark, "user_stats")
        if df is None:
            return spark.createDataFrame([], ", ".join(
                ["hour_start timestamp_ntz", "user_id string"]
                + [f"{c} bigint" for c in eng.USER_STATS_COLUMNS[2:]]))
        return df.select(*eng.USER_STATS_COLUMNS)


def for_tables(spark: SparkSession, base: str, name: str = "warehouse") -> Warehouse:
    """A fresh warehouse in the shared work folder, seeded with the stored
    event and post tables of ``base`` (read in place)."""
    return Warehouse(work_dir(spark, name), tables.table_path(base, "stored_events"),
                     tables.table_path(base, "stored_posts"))


# --- writing batches of messages ----------------------------------------------

def store_batch(spark: SparkSession, wh: Warehouse, messages: DataFrame, batch_id: str) -> None:
    """Parse one batch of messages and store its reactions, announcements and
    rejects under ``batch=<batch_id>``, replacing an earlier attempt of the
    same batch. An empty batch writes empty folders and changes no result."""
    parsed = msg.parse_messages(messages, keep_raw=True)
    # Only the quarantine needs the bytes, so those of accepted messages are not kept.
    raw = {c: F.when(F.col("reject_reason").isNotNull(), F.col(c)) for c in ("timestamp", "key", "value")}
    parsed = parsed.withColumns(raw).persist()
    try:
        good = msg.accepted(parsed)
        (msg.reactions(good).select("partition", "offset", *EVENT_COLUMNS, F.to_date("created_at").alias("event_date"))
         .sortWithinPartitions("created_at").write.mode("overwrite").parquet(join_path(wh.path("events"), f"batch={batch_id}")))
        (msg.announcements(good)
         .write.mode("overwrite").parquet(join_path(wh.path("announcements"), f"batch={batch_id}")))
        (msg.rejected(parsed).write.mode("overwrite").parquet(join_path(wh.path("quarantine"), f"batch={batch_id}")))
    finally:
        parsed.unpersist()


# --- fact maintenance ---------------------------------------------------------

def _by_date(df: DataFrame) -> DataFrame:
    # Rows of one date go to few tasks, so each date gets few files; AQE's
    # rebalance splits a date that is much larger than the others.
    return df.hint("rebalance", "hour_date")


@contextmanager
def staging(spark: SparkSession, wh: Warehouse) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function that writes a table to a staging folder and reads it back: the plan
    is cut there, so later steps and retries never recompute it. The folders go when the
    block ends, so the tables must not be used after it."""
    made = []

    def stage(df: DataFrame, name: str, partitioned: bool = True) -> DataFrame:
        path = wh.staging(name)
        made.append(path)
        if partitioned:
            _by_date(df).write.partitionBy("hour_date").parquet(path)
        else:
            df.write.parquet(path)
        # The known schema lets an empty stage (no data files) read back as empty.
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _emptied(spark: SparkSession, like: DataFrame, dates: set) -> DataFrame:
    """A row for each of these dates with nothing but the date. A dynamic overwrite
    leaves a date without rows as it was; this row makes it replace the date. Readers
    of the fact tables skip it."""
    days = spark.createDataFrame([(d,) for d in sorted(dates)], "hour_date date")
    return days.select(*[F.col(f.name) if f.name == "hour_date" else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in like.schema])


def upsert_facts(spark: SparkSession, wh: Warehouse, name: str, new_rows: DataFrame, keys: list[str],
                 refreshed: DataFrame | None = None, strict: bool = False) -> None:
    """Merge new fact rows into fact table ``name``.

    Default: rows with a new row's key are replaced (counts replaced, never
    summed); other rows stay. ``refreshed`` (``hour_start``): every existing row of
    these hours is dropped first, also where an hour has no new rows. ``strict``: refuse the write, leaving
    the table unchanged, when any new key already exists. Only the dates the
    new rows or refreshed hours touch are read and rewritten."""
    path = wh.path(name)
    new = new_rows.withColumn("hour_date", F.to_date("hour_start"))
    existing = read_if_exists(spark, path)
    if existing is not None:
        existing = existing.filter(F.col("hour_start").isNotNull())
    if existing is None:
        _by_date(new).write.mode("overwrite").partitionBy("hour_date").parquet(path)
        return
    if strict:
        clash = existing.join(new.select(*keys), keys, "left_semi")
        if not clash.isEmpty():
            raise KeyConflictError(f"{name}: new rows repeat existing keys; nothing written")
    with staging(spark, wh) as stage:
        staged_new = stage(new, f"{name}-new")
        # One value per calendar day: a short list, so it becomes a partition filter and
        # only those date folders are listed and read.
        filled = _dates(staged_new)
        cleared = set() if refreshed is None else _dates(refreshed.select(F.to_date("hour_start").alias("hour_date")))
        if not filled | cleared:
            return
        old = existing.filter(F.col("hour_date").isin(sorted(filled | cleared)))
        match, gone = (keys, staged_new) if refreshed is None else (["hour_start"], refreshed)
        kept = old.join(gone.select(*match).distinct(), match, "left_anti")
        merged = kept.unionByName(staged_new.select(*kept.columns))
        if cleared - filled:
            merged = merged.unionByName(_emptied(spark, merged, cleared - filled))
        # A dynamic overwrite writes the merged dates aside and swaps them in when
        # the job commits, after every task has read the old rows it keeps.
        (_by_date(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_date").parquet(path))


def full_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rebuild both fact tables from all stored rows. Both new tables are
    computed and staged completely before either live table is replaced, so
    a failure leaves the old contents in place. Returns the user facts."""
    events, posts = wh.events(spark), wh.posts(spark)
    post_new = eng.hourly_post_stats(events).withColumn("hour_date", F.to_date("hour_start"))
    user_new = eng.hourly_user_stats(events, posts).withColumn("hour_date", F.to_date("hour_start"))
    with staging(spark, wh) as stage:
        staged_posts = stage(post_new, "post_stats-full")
        staged_users = stage(user_new, "user_stats-full")
        for name, staged in (("post_stats", staged_posts), ("user_stats", staged_users)):
            _publish(spark, wh, name, staged)
    return wh.user_stats(spark)


def _dates(df: DataFrame) -> set:
    return {r["hour_date"] for r in df.select("hour_date").distinct().collect()}


def _publish(spark: SparkSession, wh: Warehouse, name: str, staged: DataFrame) -> None:
    """Replace fact table ``name`` by a staged table. A dynamic overwrite swaps the date
    folders in when the write commits, so a failed copy leaves the old table whole.
    Dates that the new table lacks are emptied by the same commit."""
    existing = read_if_exists(spark, wh.path(name))
    vanished = set() if existing is None else _dates(existing) - _dates(staged)
    if vanished:
        staged = staged.unionByName(_emptied(spark, staged, vanished))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_date").parquet(wh.path(name)))


def _truncate_hour(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def incremental_update(spark: SparkSession, wh: Warehouse, last_hour=None) -> DataFrame:
    """Recompute one hour from all stored rows (picking up late rows) and
    replace that hour in both fact tables. ``last_hour`` defaults to the
    latest hour holding any reaction or post and is truncated to its hour.
    Without any stored rows nothing changes. Returns the user facts."""
    events, posts = wh.events(spark), wh.posts(spark)
    if last_hour is None:
        last_hour = eng.latest_hour(events, posts).first()["latest_hour"]
        if last_hour is None:
            return wh.user_stats(spark)
    start = _truncate_hour(last_hour)
    end = start + dt.timedelta(hours=1)
    ev = events.filter(in_range("created_at", start, end))
    po = posts.filter(in_range("created_at", start, end))
    hour = spark.createDataFrame([(start,)], "hour_start timestamp_ntz")
    upsert_facts(spark, wh, "post_stats", eng.hourly_post_stats(ev), POST_KEYS, refreshed=hour)
    upsert_facts(spark, wh, "user_stats", eng.hourly_user_stats(ev, po, authors=posts), USER_KEYS, refreshed=hour)
    return wh.user_stats(spark)


def backfill_hours(spark: SparkSession, wh: Warehouse, k: int = 10) -> DataFrame:
    """Compute both fact tables for every active hour in one plan, upsert them,
    and write both top-k lists of every hour to ``leaderboards``. Any failed
    write fails the job. Returns the post facts."""
    events, posts = wh.events(spark), wh.posts(spark)
    upsert_facts(spark, wh, "post_stats", eng.hourly_post_stats(events), POST_KEYS)
    upsert_facts(spark, wh, "user_stats", eng.hourly_user_stats(events, posts), USER_KEYS)
    spine = eng.hour_spine(events, posts).select("hour_start")
    stats = wh.user_stats(spark).join(spine, "hour_start", "left_semi")
    eng.hourly_leaderboards(stats, k).write.mode("overwrite").parquet(wh.path("leaderboards"))
    return wh.post_stats(spark)


def leaderboards(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return read_if_exists(spark, wh.path("leaderboards"))


def changed_posts(announcements: DataFrame, stored_posts: DataFrame, batch_id: str) -> DataFrame:
    """``post_id, before, after``: the posts that a stored batch adds or re-resolves, with
    their author and time without the batch (null for new posts) and with it.

    Both states come from one aggregate over the announcements of the batch's ids. Comparing
    the whole post table before and after would cost two passes over it, and Spark fails on
    such a comparison of unions when it splits their partitions at run time."""
    ids = announcements.where(F.col("batch") == batch_id).select("post_id").distinct()
    candidates = (announcements.join(ids, "post_id", "left_semi")
                  .join(stored_posts.select("post_id"), "post_id", "left_anti"))
    post, position = F.struct("author_id", "created_at"), F.struct(*msg.ENVELOPE)
    return candidates.groupBy("post_id").agg(
        F.min_by(post, F.when(F.col("batch") != batch_id, position)).alias("before"),
        F.min_by(post, position).alias("after")).where(~F.col("before").eqNullSafe(F.col("after")))


def affected_hours(spark: SparkSession, wh: Warehouse, batch_id: str) -> DataFrame:
    """Hours whose facts a stored batch can change: the hours of its
    reactions, the creation hours of posts it adds or re-resolves (before and
    after), and the hours of every stored reaction on those posts, whose
    author is now known.

    The last set is read from the stored reactions themselves: a post fact table
    may have been built in part and then lacks hours."""
    new_events = wh.appended_events(spark)
    hours = []
    if new_events is not None:
        hours.append(new_events.filter(F.col("batch") == batch_id)
                     .select(hour_start("created_at").alias("hour_start")))
    ann = wh.announcements(spark)
    if ann is not None:
        changed = changed_posts(ann, wh.seed_post_table(spark), batch_id)
        times = F.explode(F.array("before.created_at", "after.created_at"))
        hours.append(changed.select(times.alias("created_at")).where("created_at is not null")
                     .select(hour_start("created_at").alias("hour_start")))
        hours.append(wh.events(spark).join(changed.select("post_id"), "post_id", "left_semi")
                     .select(hour_start("created_at").alias("hour_start")))
    if not hours:
        return spark.createDataFrame([], "hour_start timestamp_ntz")
    out = hours[0]
    for h in hours[1:]:
        out = out.unionByName(h)
    return out.distinct()


def refresh_hours(spark: SparkSession, wh: Warehouse, hours: DataFrame) -> None:
    """Recompute and replace the facts of the given hours in both tables.

    Only the days of these hours are read from the appended batches, so one reaction that
    is a year late costs two days, not a year. The exact hours are then picked by a join."""
    with staging(spark, wh) as stage:
        hours = stage(hours.select("hour_start"), "hours", partitioned=False)
        days = _dates(hours.where("hour_start is not null").select(F.to_date("hour_start").alias("hour_date")))
        if not days:
            return
        posts = wh.posts(spark)
        ev = eng.restrict_to_hours(wh.events(spark, days), hours)
        po = eng.restrict_to_hours(posts.filter(on_days(F.to_date("created_at"), days)), hours)
        upsert_facts(spark, wh, "post_stats", eng.hourly_post_stats(ev), POST_KEYS, refreshed=hours)
        upsert_facts(spark, wh, "user_stats", eng.hourly_user_stats(ev, po, authors=posts), USER_KEYS, refreshed=hours)


def ingest_and_refresh(spark: SparkSession, wh: Warehouse, messages: DataFrame,
                       batch_id: str | None = None) -> DataFrame:
    """Store a batch of topic messages, then refresh the facts of every hour
    the new rows affect, late reactions and late posts included. Returns the
    user facts."""
    batch_id = batch_id or f"load-{uuid.uuid4().hex[:12]}"
    store_batch(spark, wh, messages, batch_id)
    refresh_hours(spark, wh, affected_hours(spark, wh, batch_id))
    return wh.user_stats(spark)


def stored_reactions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Reactions appended by ingest, with their topic positions."""
    df = wh.appended_events(spark)
    if df is None:
        return spark.createDataFrame([], "partition int, offset bigint, event_type string, user_id string, "
                                         "post_id string, created_at timestamp_ntz")
    return df.select("partition", "offset", *EVENT_COLUMNS)


# --- jobs over a folder of stored tables --------------------------------------

def full_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the fact tables from the stored reactions and posts (the
    warehouse's default entry point) and return the user facts."""
    return full_refresh(spark, for_tables(spark, base))


def backfill_hours_job(spark: SparkSession, base: str) -> DataFrame:
    """Build both fact tables hour by hour (all hours in one plan) with the
    leaderboards of every hour, and return the post facts."""
    return backfill_hours(spark, for_tables(spark, base))


def leaderboard_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the warehouse and read back the top-10 lists it stored for
    every hour."""
    wh = for_tables(spark, base)
    backfill_hours(spark, wh)
    return leaderboards(spark, wh).select(*eng.LEADERBOARD_COLUMNS)


def ingest_and_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the facts of the stored tables, ingest the topic, and refresh the
    hours it affects. Returns the user facts afterwards."""
    wh = for_tables(spark, base)
    full_refresh(spark, wh)
    messages = topic.read_topic(spark, tables.table_path(base, "feed_messages"))
    return ingest_and_refresh(spark, wh, messages)


__all__ = ["Warehouse", "KeyConflictError", "store_batch", "upsert_facts", "full_refresh",
           "incremental_update", "backfill_hours", "ingest_and_refresh", "refresh_hours", "leaderboard_history_job",
           "affected_hours", "stored_reactions", "full_refresh_job", "backfill_hours_job",
           "ingest_and_refresh_job"]
