"""Movie scores corrected for how generous or harsh each rater is.

A rating is the mean of all ratings, plus the leaning of its user, plus the quality of its
movie, plus an error. Leanings and qualities minimise the squared errors plus ``penalty``
times their own squares.

For given qualities the best leanings follow directly. That leaves one linear equation per
movie, and conjugate gradients solve them: each round passes one number per movie to the
users and back along the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.recommend import usable
from skerry.session import stored


def fair_scores(spark: SparkSession, ratings: DataFrame, penalty: float = 5.0, tolerance: float = 2e-4,
                most_rounds: int = 200) -> DataFrame:
    """``movieId, rating_count, score`` of every rated movie; every rating row counts.

    Rounds end when no score can be off by more than ``tolerance`` stars."""
    rows = usable(ratings)
    mean = rows.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]
    pairs = rows.groupBy("userId", "movieId").agg(F.count("*").alias("n"), F.sum(F.col("rating") - mean).alias("over"))
    pairs = stored(spark, pairs, "rated-pairs")
    users = pairs.groupBy("userId").agg((F.sum("n") + penalty).alias("weight"), F.sum("over").alias("user_over"))
    links = stored(spark, pairs.join(users, "userId"), "rated-links")

    # What is left to explain per movie once every user has the best leaning for it.
    rest = F.sum(F.col("over") - F.col("n") * F.col("user_over") / F.col("weight"))
    start = links.groupBy("movieId").agg(F.sum("n").alias("rating_count"), rest.alias("rest"))
    size = F.col("rating_count") + penalty
    movies = stored(spark, start.select("movieId", "rating_count", F.lit(0.0).alias("quality"), "rest", (F.col("rest") / size).alias("step")), "movies")
    lengths = [F.sum(F.col("rest") ** 2 / size).alias("scaled"), F.sum(F.col("rest") ** 2).alias("plain")]
    left = movies.agg(*lengths).first()
    for _ in range(most_rounds):
        # The equations' smallest factor is the penalty, which bounds the error by the rest.
        if (left["plain"] or 0.0) ** 0.5 <= penalty * tolerance:
            break
        given = links.join(movies.select("movieId", "step"), "movieId").groupBy("userId").agg(F.sum(F.col("n") * F.col("step")).alias("given"))
        back = links.join(given, "userId").groupBy("movieId").agg(F.sum(F.col("n") * F.col("given") / F.col("weight")).alias("back"))
        moved = stored(spark, movies.join(back, "movieId").withColumn("effect", size * F.col("step") - F.col("back")).drop("back"), "movies")
        far = left["scaled"] / moved.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        moved = moved.select("movieId", "rating_count", (F.col("quality") + far * F.col("step")).alias("quality"),
                             (F.col("rest") - far * F.col("effect")).alias("rest"), "step")
        before, left = left, moved.agg(*lengths).first()
        movies = moved.withColumn("step", F.col("rest") / size + left["scaled"] / before["scaled"] * F.col("step"))
    return movies.select("movieId", "rating_count", (F.col("quality") + mean).alias("score"))
