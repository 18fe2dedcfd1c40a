"""Engagement jobs over a folder of stored tables (``stored_events``,
``stored_posts``). Each job takes ``(spark, base)`` and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their stored names; the tests run them in DuckDB and compare.
The user fact SQL is written as keys plus left joins, independent of the
single-aggregate plan the Spark job uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import churn
from skerry.operators import engagement as eng
from skerry.operators import influence
from skerry.sources import tables

# Parameters of the single-hour reports and range reads.
REPORT_HOUR = "2025-01-15 20:00:00"
RANGE_START = "2025-01-15 20:00:00"
RANGE_END = "2025-01-15 21:00:00"
POSTS_START = "2025-01-10 00:00:00"
POSTS_END = "2025-01-17 00:00:00"
TOP_K = 10


def hour_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Each stored event with the start and end of its hour."""
    return eng.hour_buckets(tables.stored_events(spark, base))


def hour_range_filter(spark: SparkSession, base: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Stored events of one half-open hour range."""
    return eng.filter_hour_range(tables.stored_events(spark, base), start, end)


def warehouse_scan(spark: SparkSession, base: str, start=POSTS_START, end=POSTS_END) -> DataFrame:
    """Stored posts created in ``[start, end)``, read with bound SQL parameters."""
    return posts_created_between(spark, tables.stored_posts(spark, base), start, end)


def posts_created_between(spark: SparkSession, posts: DataFrame, start, end) -> DataFrame:
    """Posts with ``start <= created_at < end``, the bounds passed as bound
    parameters. ``posts`` may come from Parquet or from ``tables.read_jdbc``;
    either way the range predicate reaches the source."""
    return spark.sql(
        "SELECT post_id, author_id, created_at FROM {posts} "
        "WHERE created_at >= CAST(:start AS TIMESTAMP_NTZ) AND created_at < CAST(:end AS TIMESTAMP_NTZ)",
        args={"start": str(start), "end": str(end)}, posts=posts)


def activity_timeline(spark: SparkSession, base: str) -> DataFrame:
    return eng.activity_timeline(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def hour_spine(spark: SparkSession, base: str) -> DataFrame:
    return eng.hour_spine(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def latest_hour(spark: SparkSession, base: str) -> DataFrame:
    return eng.latest_hour(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def hourly_post_stats(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_post_stats(tables.stored_events(spark, base))


def hourly_user_actions(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_user_actions(tables.stored_events(spark, base))


def hourly_posts_created(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_posts_created(tables.stored_posts(spark, base))


def events_with_authors(spark: SparkSession, base: str) -> DataFrame:
    return eng.events_with_authors(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def hourly_user_received(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_user_received(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def hourly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_active_users(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def zero_filled_join(spark: SparkSession, base: str) -> DataFrame:
    events, posts = tables.stored_events(spark, base), tables.stored_posts(spark, base)
    return eng.zero_filled_actions(eng.hourly_active_users(events, posts), eng.hourly_user_actions(events))


def engagement_score(spark: SparkSession, base: str) -> DataFrame:
    actions = eng.with_engagement_score(eng.hourly_user_actions(tables.stored_events(spark, base)))
    return actions.select("hour_start", "user_id", "engagement_score")


def hourly_user_stats(spark: SparkSession, base: str) -> DataFrame:
    return eng.hourly_user_stats(tables.stored_events(spark, base), tables.stored_posts(spark, base))


def daily_user_stats(spark: SparkSession, base: str) -> DataFrame:
    """The user facts per day, rolled up from the hourly facts."""
    return eng.daily_user_stats(hourly_user_stats(spark, base))


def hour_user_stats(spark: SparkSession, base: str, hour) -> DataFrame:
    """The user facts of one hour. Reactions and posts are cut to the hour by a
    range on ``created_at`` that reaches the Parquet scan; the whole post table
    is only the author lookup for the hour's reactions."""
    start = _hour_of(hour)
    end = start + dt.timedelta(hours=1)
    events, posts = tables.stored_events(spark, base), tables.stored_posts(spark, base)
    return eng.hourly_user_stats(eng.filter_hour_range(events, start, end),
                                 eng.filter_hour_range(posts, start, end), authors=posts)


def _hour_of(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def most_liked_users(spark: SparkSession, base: str, hour=REPORT_HOUR, k: int = TOP_K) -> DataFrame:
    return eng.most_liked_users(hour_user_stats(spark, base, hour), hour, k)


def most_engaged_users(spark: SparkSession, base: str, hour=REPORT_HOUR, k: int = TOP_K) -> DataFrame:
    return eng.most_engaged_users(hour_user_stats(spark, base, hour), hour, k)


def hourly_leaderboards(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    return eng.hourly_leaderboards(hourly_user_stats(spark, base), k)


def daily_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's active users who are active again the next day."""
    return eng.daily_retention(hourly_active_users(spark, base))


def most_liked_posts(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k most liked posts of every hour."""
    return eng.most_liked_posts(hourly_post_stats(spark, base), k)


def churn_forecast(spark: SparkSession, base: str, as_of: str = "2025-01-25 00:00:00") -> DataFrame:
    """Every user's risk of falling silent for the seven days from ``as_of`` on."""
    return churn.churn_risk(tables.stored_events(spark, base), tables.stored_posts(spark, base), as_of)


def user_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every user's influence by who reacts to their posts."""
    return influence.influence(spark, influence.given_weights(tables.stored_events(spark, base), tables.stored_posts(spark, base)))


# --- reference SQL ----------------------------------------------------------

HOUR_BUCKET_SQL = """
SELECT event_id, date_trunc('hour', created_at) AS hour_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS hour_end
FROM stored_events
"""

HOUR_RANGE_FILTER_SQL = """
SELECT event_id, event_type, user_id, post_id, created_at FROM stored_events
WHERE created_at >= TIMESTAMP '2025-01-15 20:00:00' AND created_at < TIMESTAMP '2025-01-15 21:00:00'
"""

WAREHOUSE_SCAN_SQL = """
SELECT post_id, author_id, created_at FROM stored_posts
WHERE created_at >= TIMESTAMP '2025-01-10 00:00:00' AND created_at < TIMESTAMP '2025-01-17 00:00:00'
"""

ACTIVITY_TIMELINE_SQL = """
SELECT 'event' AS source, created_at FROM stored_events
UNION ALL
SELECT 'post' AS source, created_at FROM stored_posts
"""

HOUR_SPINE_SQL = """
SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end FROM (
  SELECT DISTINCT date_trunc('hour', created_at) AS hour_start FROM (
    SELECT created_at FROM stored_events UNION ALL SELECT created_at FROM stored_posts))
ORDER BY hour_start
"""

LATEST_HOUR_SQL = """
SELECT date_trunc('hour', max(created_at)) AS latest_hour FROM (
  SELECT created_at FROM stored_events UNION ALL SELECT created_at FROM stored_posts)
"""

HOURLY_POST_STATS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, post_id,
       CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes_count,
       CAST(count(*) FILTER (WHERE event_type = 'repost') AS BIGINT) AS reposts_count
FROM stored_events GROUP BY 1, 2
"""

HOURLY_USER_ACTIONS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, user_id,
       CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes_given,
       CAST(count(*) FILTER (WHERE event_type = 'repost') AS BIGINT) AS reposts_made
FROM stored_events GROUP BY 1, 2
"""

HOURLY_POSTS_CREATED_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, author_id, CAST(count(*) AS BIGINT) AS posts_count
FROM stored_posts GROUP BY 1, 2
"""

EVENTS_WITH_AUTHORS_SQL = """
SELECT date_trunc('hour', e.created_at) AS hour_start, e.event_type, p.author_id,
       CAST(count(*) AS BIGINT) AS event_count
FROM stored_events e JOIN stored_posts p ON e.post_id = p.post_id
GROUP BY 1, 2, 3
"""

HOURLY_USER_RECEIVED_SQL = """
SELECT date_trunc('hour', e.created_at) AS hour_start, p.author_id AS user_id,
       CAST(count(*) FILTER (WHERE e.event_type = 'like') AS BIGINT) AS likes_received,
       CAST(count(*) FILTER (WHERE e.event_type = 'repost') AS BIGINT) AS reposts_received
FROM stored_events e JOIN stored_posts p ON e.post_id = p.post_id
GROUP BY 1, 2
"""

_ACTIVE_USERS_CTE = """
ev AS (SELECT date_trunc('hour', created_at) AS h, user_id, post_id, event_type FROM stored_events),
actions AS (
  SELECT h, user_id,
         count(*) FILTER (WHERE event_type = 'like') AS lg,
         count(*) FILTER (WHERE event_type = 'repost') AS rm
  FROM ev GROUP BY 1, 2),
received AS (
  SELECT ev.h, p.author_id AS user_id,
         count(*) FILTER (WHERE ev.event_type = 'like') AS lr,
         count(*) FILTER (WHERE ev.event_type = 'repost') AS rr
  FROM ev JOIN stored_posts p ON ev.post_id = p.post_id GROUP BY 1, 2),
users AS (
  SELECT h, user_id FROM ev
  UNION SELECT date_trunc('hour', created_at), author_id FROM stored_posts
  UNION SELECT h, user_id FROM received)
"""

HOURLY_ACTIVE_USERS_SQL = "WITH " + _ACTIVE_USERS_CTE + """
SELECT h AS hour_start, user_id FROM users
"""

ZERO_FILLED_JOIN_SQL = "WITH " + _ACTIVE_USERS_CTE + """
SELECT u.h AS hour_start, u.user_id,
       CAST(coalesce(a.lg, 0) AS BIGINT) AS likes_given,
       CAST(coalesce(a.rm, 0) AS BIGINT) AS reposts_made
FROM users u LEFT JOIN actions a ON a.h = u.h AND a.user_id = u.user_id
"""

ENGAGEMENT_SCORE_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, user_id,
       CAST(37 * count(*) FILTER (WHERE event_type = 'repost')
            + 3 * count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS engagement_score
FROM stored_events GROUP BY 1, 2
"""

HOURLY_USER_STATS_SQL = "WITH " + _ACTIVE_USERS_CTE + """
SELECT u.h AS hour_start, u.user_id,
       CAST(coalesce(a.lg, 0) AS BIGINT) AS likes_given,
       CAST(coalesce(r.lr, 0) AS BIGINT) AS likes_received,
       CAST(coalesce(a.rm, 0) AS BIGINT) AS reposts_made,
       CAST(coalesce(r.rr, 0) AS BIGINT) AS reposts_received,
       CAST(37 * coalesce(a.rm, 0) + 3 * coalesce(a.lg, 0) AS BIGINT) AS engagement_score
FROM users u
LEFT JOIN actions a ON a.h = u.h AND a.user_id = u.user_id
LEFT JOIN received r ON r.h = u.h AND r.user_id = u.user_id
"""

_STATS_CTE = "WITH " + _ACTIVE_USERS_CTE + """,
stats AS (""" + HOURLY_USER_STATS_SQL.split("WITH " + _ACTIVE_USERS_CTE, 1)[1] + ")"

MOST_LIKED_USERS_SQL = _STATS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, user_id, likes_received FROM (
  SELECT row_number() OVER (ORDER BY likes_received DESC, user_id ASC) AS rank, user_id, likes_received
  FROM stats WHERE hour_start = TIMESTAMP '2025-01-15 20:00:00')
WHERE rank <= 10
"""

MOST_ENGAGED_USERS_SQL = _STATS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, user_id, engagement_score, likes_given, reposts_made FROM (
  SELECT row_number() OVER (ORDER BY engagement_score DESC, user_id ASC) AS rank,
         user_id, engagement_score, likes_given, reposts_made
  FROM stats WHERE hour_start = TIMESTAMP '2025-01-15 20:00:00')
WHERE rank <= 10
"""

HOURLY_LEADERBOARDS_SQL = _STATS_CTE + """
SELECT hour_start, board, CAST(rank AS INTEGER) AS rank, user_id, likes_received, engagement_score,
       likes_given, reposts_made FROM (
  SELECT hour_start, 'most_liked' AS board,
         row_number() OVER (PARTITION BY hour_start ORDER BY likes_received DESC, user_id ASC) AS rank,
         user_id, likes_received, engagement_score, likes_given, reposts_made FROM stats
  UNION ALL
  SELECT hour_start, 'most_engaged' AS board,
         row_number() OVER (PARTITION BY hour_start ORDER BY engagement_score DESC, user_id ASC) AS rank,
         user_id, likes_received, engagement_score, likes_given, reposts_made FROM stats)
WHERE rank <= 10
"""

DAILY_USER_STATS_SQL = """
SELECT CAST(hour_start AS DATE) AS day, user_id,
       CAST(sum(likes_given) AS BIGINT) AS likes_given, CAST(sum(likes_received) AS BIGINT) AS likes_received,
       CAST(sum(reposts_made) AS BIGINT) AS reposts_made, CAST(sum(reposts_received) AS BIGINT) AS reposts_received,
       CAST(sum(engagement_score) AS BIGINT) AS engagement_score
FROM (""" + HOURLY_USER_STATS_SQL + """) GROUP BY 1, 2
"""

MOST_LIKED_POSTS_SQL = """
SELECT hour_start, CAST(rank AS INTEGER) AS rank, post_id, likes_count, reposts_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start
                               ORDER BY likes_count DESC, reposts_count DESC, post_id ASC) AS rank
  FROM (""" + HOURLY_POST_STATS_SQL + """))
WHERE rank <= 10
"""

DAILY_RETENTION_SQL = "WITH " + _ACTIVE_USERS_CTE + """,
days AS (SELECT DISTINCT CAST(h AS DATE) AS day, user_id FROM users),
counts AS (
  SELECT d.day, CAST(count(*) AS BIGINT) AS active_users, CAST(count(n.user_id) AS BIGINT) AS returning_users
  FROM days d LEFT JOIN days n ON n.user_id = d.user_id AND n.day = d.day + INTERVAL 1 DAY
  GROUP BY d.day)
SELECT day, active_users, returning_users,
       CASE WHEN day < (SELECT max(day) FROM days) THEN returning_users / active_users END AS retention
FROM counts
"""
