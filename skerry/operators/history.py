"""What was known before each rating: features that do not leak the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def with_earlier_sums(rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each name in ``values``, the sum over the rows of the same ``key``
    with a strictly smaller ``timestamp``; 0 if there are none or the key is null.

    Sums run within a day, on top of the sums of the key's earlier days. So a movie that
    everybody rates is worked on by as many tasks as it has days."""
    day = F.col("timestamp") - F.pmod("timestamp", F.lit(DAY))
    dated = rows.withColumn("_day", day)
    sooner = Window.partitionBy(key, "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(*[F.sum(v).alias(f"_{n}") for n, v in values.items()])
    days = days.select(key, "_day", *[F.sum(f"_{n}").over(days_before).alias(f"_{n}") for n in values])
    today = dated.withColumns({n: F.sum(v).over(sooner) for n, v in values.items()})
    total = {n: F.when(F.col(key).isNull(), 0).otherwise(F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0))) for n in values}
    return today.join(days, [key, "_day"], "left").withColumns(total).drop("_day", *[f"_{n}" for n in values])


def rating_history(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every rating with the number and mean of the earlier ratings of its user and of its
    movie, and the number of earlier tags on the movie.

    Earlier means a smaller timestamp. Rows without a movie, a time, or a rating or tag are
    left out. Means without earlier ratings are null."""
    columns = ["userId", "movieId", "rating", "timestamp"]
    rated = ratings.select(columns).dropna(subset=columns[1:])
    tagged = tags.dropna(subset=["movieId", "tag", "timestamp"]).select("movieId", "timestamp")
    # Tags and ratings of a movie are put in order together.
    is_rating = F.col("rating").isNotNull()
    movies = with_earlier_sums(rated.unionByName(tagged, allowMissingColumns=True), "movieId", {
        "movie_count": is_rating.cast("long"), "movie_sum": F.coalesce("rating", F.lit(0.0)), "movie_tag_count": (~is_rating).cast("long")})
    both = with_earlier_sums(movies.where(is_rating), "userId", {"user_count": F.lit(1).cast("long"), "user_sum": F.col("rating")})
    mean = lambda of: F.when(F.col(f"{of}_count") > 0, F.col(f"{of}_sum") / F.col(f"{of}_count")).alias(f"{of}_mean")
    return both.select(*columns, "user_count", mean("user"), "movie_count", mean("movie"), "movie_tag_count")
