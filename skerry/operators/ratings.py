"""Statistics over movie ratings ``(userId, movieId, rating, timestamp)`` and
free-text tags ``(userId, movieId, tag, timestamp)``.

All aggregates are exact unless named approximate. Grouped aggregates run a
partial aggregate before their shuffle, so a very active user or a very
popular movie costs one row per map task, not one per rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import strip_space

GOOD_RATING = 4.0
MIN_JOINED_ROWS = 100
MIN_USABLE_TAGS = 50


def table_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Row count and partition count of each input, one row per table.

    The partition count is the number of partitions the scan produced rows
    in (at least 1), measured in the same pass as the count."""
    parts = []
    for name, df in named.items():
        parts.append(df.select(F.spark_partition_id().alias("_p"))
                     .agg(F.count(F.lit(1)).alias("row_count"),
                          F.greatest(F.count_distinct("_p"), F.lit(1)).cast("int").alias("partition_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "partition_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_counts(ratings: DataFrame) -> DataFrame:
    """Distinct movies and users; a null id counts as one value."""
    return ratings.agg(F.count_distinct(F.struct("movieId")).alias("films_unique"),
                       F.count_distinct(F.struct("userId")).alias("users_unique"))


def unique_counts_approx(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the two distinct counts, for inputs too large
    for an exact distinct. Repeats hash alike, so they never raise an estimate."""
    return ratings.agg(
        F.approx_count_distinct(F.struct("movieId"), rsd).cast("double").alias("films_unique"),
        F.approx_count_distinct(F.struct("userId"), rsd).cast("double").alias("users_unique"))


def good_ratings(ratings: DataFrame, threshold: float = GOOD_RATING) -> DataFrame:
    """Number of ratings at or above the threshold; null ratings do not count."""
    return ratings.agg(F.count_if(F.col("rating") >= F.lit(threshold)).alias("good_ratings"))


def rating_tag_join(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every (rating, tag) pair on the same user and movie. Null keys never match."""
    r = ratings.select("userId", "movieId", "rating", F.col("timestamp").alias("rating_timestamp"))
    t = tags.select("userId", "movieId", "tag", F.col("timestamp").alias("tag_timestamp"))
    return r.join(t, ["userId", "movieId"], "inner").select(
        "userId", "movieId", "rating", "rating_timestamp", "tag", "tag_timestamp")


def gap_seconds(rating_ts: Column, tag_ts: Column) -> Column:
    """Absolute difference of two epoch-second values; no time zone involved."""
    return F.abs(tag_ts - rating_ts).cast("bigint")


def epoch_difference(joined: DataFrame) -> DataFrame:
    return joined.select("userId", "movieId", "rating_timestamp", "tag_timestamp",
                         gap_seconds(F.col("rating_timestamp"), F.col("tag_timestamp")).alias("gap_seconds"))


def tag_rating_time_gap(joined: DataFrame) -> DataFrame:
    """Mean absolute gap between rating and tagging over all joined pairs."""
    return epoch_difference(joined).agg(F.avg("gap_seconds").alias("mean_gap_seconds"))


def user_avg_rating(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userId").agg(F.avg("rating").alias("avg_rating"))


def mean_of_user_means(ratings: DataFrame) -> DataFrame:
    """Unweighted mean over users of each user's mean rating."""
    return user_avg_rating(ratings).agg(F.avg("avg_rating").alias("avg_rating"))


def tag_sample(tags: DataFrame, n: int = 5000) -> DataFrame:
    """The first n tags in (userId, movieId, timestamp, tag) order, nulls first.

    Planned as a bounded top-n (each task keeps n rows), not a full sort."""
    return tags.orderBy(F.col("userId").asc_nulls_first(), F.col("movieId").asc_nulls_first(),
                        F.col("timestamp").asc_nulls_first(), F.col("tag").asc_nulls_first()).limit(n)


def training_pairs(joined: DataFrame, strip: bool = False, keep_keys: bool = False) -> DataFrame:
    """(rating, tag) of joined rows with both present. With ``strip`` the tag
    loses edge white space and rows left empty are dropped.

    ``keep_keys`` also keeps the join keys and times, which identify a row for
    a seeded split."""
    df = joined.filter(F.col("rating").isNotNull() & F.col("tag").isNotNull())
    if strip:
        df = df.withColumn("tag", strip_space(F.col("tag"))).filter(F.col("tag") != "")
    cols = ["rating", "tag"]
    if keep_keys:
        cols += ["userId", "movieId", "rating_timestamp", "tag_timestamp"]
    return df.select(*cols)


def training_guard(joined: DataFrame, min_rows: int = MIN_JOINED_ROWS,
                   min_tags: int = MIN_USABLE_TAGS) -> DataFrame:
    """Whether the joined data is large enough to train the rating model."""
    present = F.col("rating").isNotNull() & F.col("tag").isNotNull() & (F.col("tag") != "")
    usable = present & (strip_space(F.col("tag")) != "")
    counts = joined.agg(F.count_if(present).alias("joined_rows"), F.count_if(usable).alias("usable_tags"))
    return counts.withColumn("can_train", (F.col("joined_rows") >= min_rows) & (F.col("usable_tags") >= min_tags))
