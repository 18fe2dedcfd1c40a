"""Audit of the hourly fact tables against the stored reactions and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import engagement as eng
from skerry.plans.warehouse import POST_KEYS, USER_KEYS, Warehouse

COUNTS = ["missing_rows", "surplus_rows", "changed_rows"]


def differences(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Per hour with any difference: rows that ``stored`` lacks, rows that only it has (a
    repeated key counts as surplus), and rows of one key whose other values differ.

    Both tables are stacked and meet in one aggregate, so one shuffle compares them."""
    values = F.struct(*[c for c in fresh.columns if c not in keys]).alias("row")
    sides = [t.select(*keys, F.lit(own).alias("stored"), F.lit(1 - own).alias("fresh"), values) for t, own in ((stored, 1), (fresh, 0))]
    met = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.sum("stored").alias("stored"), F.sum("fresh").alias("fresh"), F.min("row").alias("low"), F.max("row").alias("high"))
    both = (F.col("stored") > 0) & (F.col("fresh") > 0)
    counts = [F.greatest(F.col("fresh") - F.col("stored"), F.lit(0)), F.greatest(F.col("stored") - F.col("fresh"), F.lit(0)),
              (both & ~F.col("low").eqNullSafe(F.col("high"))).cast("int")]
    hours = met.groupBy("hour_start").agg(*[F.sum(c).cast("bigint").alias(n) for c, n in zip(counts, COUNTS)])
    return hours.where(" + ".join(COUNTS) + " > 0")


def audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``table_name, hour_start`` and the counts of ``differences`` for every hour of
    either fact table that needs a refresh. Nothing is changed."""
    events, posts = wh.events(spark), wh.posts(spark)
    found = [(name, differences(stored, fresh, keys)) for name, stored, fresh, keys in (
        ("f_hourly_post_stats", wh.post_stats(spark), eng.hourly_post_stats(events), POST_KEYS),
        ("f_hourly_user_stats", wh.user_stats(spark), eng.hourly_user_stats(events, posts), USER_KEYS))]
    first, second = (hours.select(F.lit(name).alias("table_name"), "hour_start", *COUNTS) for name, hours in found)
    return first.unionByName(second)
