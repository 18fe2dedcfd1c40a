"""Hourly engagement facts over stored reactions and posts.

Inputs are the event table ``(event_type, user_id, post_id, created_at, ...)``
and the post table ``(post_id, author_id, created_at)``. An hour is
``created_at`` truncated to the hour. All hours are computed in one plan with
``hour_start`` as part of every grouping key.

Scale notes: one post may hold a large share of all reactions. Reactions are
therefore pre-aggregated per ``(hour, type, post)`` before they meet the post
table, so the join sees at most one row per post, type and hour instead of
one per reaction. Joins with the post table carry no broadcast hint: Spark
broadcasts it only when its measured size is under the broadcast threshold and
uses a sort-merge join otherwise, and AQE splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.time import hour_end, hour_start, in_range, ntz

LIKE = "like"
REPOST = "repost"
REPOST_WEIGHT = 37
LIKE_WEIGHT = 3

USER_STATS_COLUMNS = ["hour_start", "user_id", "likes_given", "likes_received",
                      "reposts_made", "reposts_received", "engagement_score"]
POST_STATS_COLUMNS = ["hour_start", "post_id", "likes_count", "reposts_count"]


def _count_type(kind: str) -> Column:
    return F.count_if(F.col("event_type") == kind)


def with_hour(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Add ``hour_start`` and ``hour_end`` of a time column."""
    return df.withColumn("hour_start", hour_start(col)).withColumn("hour_end", hour_end("hour_start"))


def hour_buckets(events: DataFrame) -> DataFrame:
    """Each event's id with the start and end of its hour."""
    h = hour_start("created_at")
    return events.select("event_id", h.alias("hour_start"), hour_end(h).alias("hour_end"))


def filter_hour_range(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= created_at < end``; the predicate reaches the scan."""
    return events.filter(in_range("created_at", start, end))


def activity_timeline(events: DataFrame, posts: DataFrame) -> DataFrame:
    """All event and post times in one list, duplicates kept."""
    return (events.select(F.lit("event").alias("source"), "created_at")
            .unionByName(posts.select(F.lit("post").alias("source"), "created_at")))


def hour_spine(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct hours holding any event or post, ascending, with their ends."""
    hours = (events.select(hour_start("created_at").alias("hour_start"))
             .unionByName(posts.select(hour_start("created_at").alias("hour_start")))
             .distinct())
    return hours.withColumn("hour_end", hour_end("hour_start")).orderBy("hour_start")


def latest_hour(events: DataFrame, posts: DataFrame) -> DataFrame:
    """One row: the latest hour over both tables, null when both are empty."""
    latest = (events.select("created_at").unionByName(posts.select("created_at"))
              .agg(F.max("created_at").alias("m")))
    return latest.select(hour_start("m").alias("latest_hour"))


def hourly_post_stats(events: DataFrame) -> DataFrame:
    """Likes and reposts per post and hour, for posts reacted to in the hour.

    Posts need not be stored; every event row counts."""
    return (events.groupBy(hour_start("created_at").alias("hour_start"), "post_id")
            .agg(_count_type(LIKE).alias("likes_count"), _count_type(REPOST).alias("reposts_count")))


def hourly_user_actions(events: DataFrame) -> DataFrame:
    """Likes given and reposts made per acting user and hour."""
    return (events.groupBy(hour_start("created_at").alias("hour_start"), "user_id")
            .agg(_count_type(LIKE).alias("likes_given"), _count_type(REPOST).alias("reposts_made")))


def hourly_posts_created(posts: DataFrame) -> DataFrame:
    """Posts created per author and hour."""
    return (posts.groupBy(hour_start("created_at").alias("hour_start"), "author_id")
            .agg(F.count(F.lit(1)).alias("posts_count")))


def _reactions_per_post(events: DataFrame) -> DataFrame:
    # Map-side combined before the shuffle, so a viral post shrinks to one row
    # per (hour, type) before it is joined with its author.
    return (events.groupBy(hour_start("created_at").alias("hour_start"), "event_type", "post_id")
            .agg(F.count(F.lit(1)).alias("n")))


def events_with_authors(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Reactions matched to the author of their post, counted per hour, type
    and author. Reactions on posts that are not stored drop out; the post's own
    time plays no part."""
    authors = posts.select("post_id", "author_id")
    return (_reactions_per_post(events).join(authors, "post_id")
            .groupBy("hour_start", "event_type", "author_id")
            .agg(F.sum("n").alias("event_count")))


def _received_per_author(events: DataFrame, posts: DataFrame) -> DataFrame:
    authors = posts.select("post_id", "author_id")
    matched = _reactions_per_post(events).join(authors, "post_id")
    return matched.select(
        "hour_start", F.col("author_id").alias("user_id"),
        F.when(F.col("event_type") == LIKE, F.col("n")).otherwise(0).alias("likes_received"),
        F.when(F.col("event_type") == REPOST, F.col("n")).otherwise(0).alias("reposts_received"),
    )


def hourly_user_received(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Likes and reposts received per author and hour (hour of the reaction)."""
    return (_received_per_author(events, posts).groupBy("hour_start", "user_id")
            .agg(F.sum("likes_received").cast("bigint").alias("likes_received"),
                 F.sum("reposts_received").cast("bigint").alias("reposts_received")))


def hourly_active_users(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (hour, user) pairs of users who reacted, posted, or whose posts
    received a reaction in the hour."""
    actors = events.select(hour_start("created_at").alias("hour_start"), "user_id")
    posters = posts.select(hour_start("created_at").alias("hour_start"), F.col("author_id").alias("user_id"))
    receivers = _received_per_author(events, posts).select("hour_start", "user_id")
    return actors.unionByName(posters).unionByName(receivers).distinct()


def engagement_score(reposts_made: Column, likes_given: Column,
                     repost_weight: int = REPOST_WEIGHT, like_weight: int = LIKE_WEIGHT) -> Column:
    """Weighted engagement of a user's own actions; received reactions do not count."""
    return (F.lit(repost_weight) * reposts_made + F.lit(like_weight) * likes_given).cast("bigint")


def with_engagement_score(actions: DataFrame, repost_weight: int = REPOST_WEIGHT,
                          like_weight: int = LIKE_WEIGHT) -> DataFrame:
    return actions.withColumn("engagement_score",
                              engagement_score(F.col("reposts_made"), F.col("likes_given"),
                                               repost_weight, like_weight))


def zero_filled_actions(active: DataFrame, actions: DataFrame) -> DataFrame:
    """Attach hourly actions to the list of active users, 0 where there are none."""
    joined = active.join(actions, ["hour_start", "user_id"], "left")
    return joined.select("hour_start", "user_id",
                         F.coalesce("likes_given", F.lit(0)).cast("bigint").alias("likes_given"),
                         F.coalesce("reposts_made", F.lit(0)).cast("bigint").alias("reposts_made"))


def hourly_user_stats(events: DataFrame, posts: DataFrame, authors: DataFrame | None = None,
                      repost_weight: int = REPOST_WEIGHT, like_weight: int = LIKE_WEIGHT) -> DataFrame:
    """The hourly user fact table.

    ``events`` give the actors and the reactions received, ``posts`` the
    posters; ``authors`` (default: ``posts``) is the table reactions look their
    post's author up in. Restricting ``events`` and ``posts`` to some hours
    while passing the whole post table as ``authors`` yields exactly those
    hours' facts.

    Actor rows, receiver rows and poster rows are stacked and summed in one
    aggregate per ``(hour, user)``; the partial aggregate runs before the
    shuffle, so the stacked rows never travel one by one."""
    authors = posts if authors is None else authors
    zero = F.lit(0).cast("bigint")
    actors = events.select(
        hour_start("created_at").alias("hour_start"), "user_id",
        (F.col("event_type") == LIKE).cast("bigint").alias("likes_given"),
        (F.col("event_type") == REPOST).cast("bigint").alias("reposts_made"),
        zero.alias("likes_received"), zero.alias("reposts_received"))
    receivers = _received_per_author(events, authors).select(
        "hour_start", "user_id", zero.alias("likes_given"), zero.alias("reposts_made"),
        "likes_received", "reposts_received")
    posters = posts.select(
        hour_start("created_at").alias("hour_start"), F.col("author_id").alias("user_id"),
        zero.alias("likes_given"), zero.alias("reposts_made"),
        zero.alias("likes_received"), zero.alias("reposts_received"))
    sums = (actors.unionByName(receivers).unionByName(posters)
            .groupBy("hour_start", "user_id")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ["likes_given", "likes_received", "reposts_made", "reposts_received"]]))
    return with_engagement_score(sums, repost_weight, like_weight).select(*USER_STATS_COLUMNS)


def daily_user_stats(hourly: DataFrame) -> DataFrame:
    """Roll the hourly user facts up to days: every count and the engagement
    score summed per (day, user)."""
    measures = USER_STATS_COLUMNS[2:]
    return (hourly.groupBy(F.to_date("hour_start").alias("day"), "user_id")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in measures]))


def daily_retention(active: DataFrame) -> DataFrame:
    """Per day: users active that day, how many of them are active the next
    day, and that share. ``active`` holds (hour_start, user_id) pairs; the last
    day has no next day yet, so its share is null."""
    days = active.select(F.to_date("hour_start").alias("day"), "user_id").distinct()
    nxt = days.select(F.date_sub("day", 1).alias("day"), "user_id", F.lit(1).alias("_back"))
    last_day = days.agg(F.max("day").alias("d")).first()["d"]
    counts = (days.join(nxt, ["day", "user_id"], "left").groupBy("day")
              .agg(F.count(F.lit(1)).alias("active_users"), F.count("_back").alias("returning_users")))
    share = F.when(F.col("day") < F.lit(last_day), F.col("returning_users") / F.col("active_users"))
    return counts.select("day", "active_users", "returning_users", share.alias("retention"))


def restrict_to_hours(df: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows whose ``created_at`` falls in one of the listed ``hour_start`` hours."""
    h = hours.select(F.col("hour_start").alias("_h")).distinct()
    return df.join(h, hour_start("created_at") == F.col("_h"), "left_semi")


# --- rankings -------------------------------------------------------------

def _ranked(stats: DataFrame, metric: str, k: int) -> DataFrame:
    # Ties break by user_id ascending; Spark compares strings by UTF-8 bytes,
    # which is code-point order. The rank filter becomes a WindowGroupLimit,
    # so each map task keeps only its top k per hour before the shuffle.
    w = Window.partitionBy("hour_start").orderBy(F.col(metric).desc(), F.col("user_id").asc())
    return stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def most_liked_users(stats: DataFrame, hour, k: int = 10) -> DataFrame:
    """Top k users of one hour by likes received."""
    one = stats.filter(F.col("hour_start") == ntz(hour))
    return _ranked(one, "likes_received", k).select(
        F.col("rank").cast("int"), "user_id", "likes_received").orderBy("rank")


def most_engaged_users(stats: DataFrame, hour, k: int = 10) -> DataFrame:
    """Top k users of one hour by engagement score."""
    one = stats.filter(F.col("hour_start") == ntz(hour))
    return _ranked(one, "engagement_score", k).select(
        F.col("rank").cast("int"), "user_id", "engagement_score", "likes_given", "reposts_made"
    ).orderBy("rank")


def most_liked_posts(post_stats: DataFrame, k: int = 10) -> DataFrame:
    """Top k posts of every hour by likes, ties by reposts then post id."""
    w = Window.partitionBy("hour_start").orderBy(F.col("likes_count").desc(), F.col("reposts_count").desc(),
                                                 F.col("post_id").asc())
    ranked = post_stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "post_id", "likes_count", "reposts_count")


LEADERBOARD_COLUMNS = ["hour_start", "board", "rank", "user_id", "likes_received",
                       "engagement_score", "likes_given", "reposts_made"]


def hourly_leaderboards(stats: DataFrame, k: int = 10) -> DataFrame:
    """Both top-k lists, most liked and most engaged, for every hour."""
    boards = []
    for board, metric in (("most_liked", "likes_received"), ("most_engaged", "engagement_score")):
        boards.append(_ranked(stats, metric, k).select(
            "hour_start", F.lit(board).alias("board"), F.col("rank").cast("int").alias("rank"),
            "user_id", "likes_received", "engagement_score", "likes_given", "reposts_made"))
    return boards[0].unionByName(boards[1])
