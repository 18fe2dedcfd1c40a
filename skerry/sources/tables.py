"""Readers for the stored Parquet tables.

Every reader projects the table's known columns, so a query that needs fewer
columns prunes them further at the scan (``ReadSchema``) and filters on them
reach the Parquet reader (``PushedFilters``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.session import join_path, prepare

# Column lists of the stored tables, in storage order.
FEED_MESSAGES = ["partition", "offset", "timestamp", "key", "value"]
STORED_EVENTS = ["event_id", "event_type", "user_id", "post_id", "created_at"]
STORED_POSTS = ["post_id", "author_id", "created_at"]
MOVIE_RATINGS = ["userId", "movieId", "rating", "timestamp"]
MOVIE_TAGS = ["userId", "movieId", "tag", "timestamp"]
TEXT_LINES = ["line_no", "value"]


def table_path(base: str, name: str) -> str:
    return join_path(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    prepare(spark)
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages", FEED_MESSAGES)


def stored_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_events", STORED_EVENTS)


def stored_posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_posts", STORED_POSTS)


def movie_ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_ratings", MOVIE_RATINGS)


def movie_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_tags", MOVIE_TAGS)


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines", TEXT_LINES)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A table of an external database. Filters and column selections on the
    result are pushed into the database's query where the dialect allows."""
    prepare(spark)
    return spark.read.jdbc(url, table, properties=properties or {})
