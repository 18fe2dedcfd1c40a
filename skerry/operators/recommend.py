"""Movie recommendations: predicted ratings from leanings and tastes.

A rating is predicted as the mean of all ratings, plus how much better the movie and the
user rate than others, plus the product of the user's and the movie's taste factors. The
factors are learned by alternating least squares from what the first parts leave over."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import stored

SHRINK = 3  # ratings at the mean that every movie and user is given besides their own
MOVIES_TOGETHER = 4096
USERS_TOGETHER = 4096


@dataclass(frozen=True)
class TasteModel:
    """``movies`` and ``users`` hold an id, a ``lean`` from the mean and ``factors``."""
    mean: float
    movies: DataFrame
    users: DataFrame


def usable(ratings: DataFrame) -> DataFrame:
    return ratings.where("userId is not null and movieId is not null and rating is not null").select("userId", "movieId", "rating")


def _number(column: str) -> Column:
    # The solver takes whole numbers below 2^31. Two ids that share one share their
    # factors, but keep their own lean.
    return F.pmod(F.xxhash64(column), F.lit(2**31 - 1)).cast("int")


def fit_tastes(spark: SparkSession, ratings: DataFrame, rank: int = 8, penalty: float = 0.3, rounds: int = 8) -> TasteModel:
    """Learns from all usable rows; a repeated rating weighs each time."""
    rows = usable(ratings)
    mean = rows.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]
    over = F.col("rating") - F.lit(mean)
    movies = rows.groupBy("movieId").agg((F.sum(over) / (F.count("*") + SHRINK)).alias("movie_lean"))
    rest = rows.join(movies, "movieId")
    users = rest.groupBy("userId").agg((F.sum(over - F.col("movie_lean")) / (F.count("*") + SHRINK)).alias("user_lean"))
    left = stored(spark, rest.join(users, "userId").select(
        _number("userId").alias("user"), _number("movieId").alias("movie"), (over - F.col("movie_lean") - F.col("user_lean")).alias("rest")), "rest")
    if left.isEmpty():
        none = F.array().cast("array<float>").alias("factors")
        return TasteModel(mean, movies.select("movieId", F.col("movie_lean").alias("lean"), none), users.select("userId", F.col("user_lean").alias("lean"), none))
    model = ALS(userCol="user", itemCol="movie", ratingCol="rest", rank=rank, regParam=penalty, maxIter=rounds, seed=7).fit(left)

    def with_factors(leans: DataFrame, key: str, lean: str, factors: DataFrame, name: str) -> DataFrame:
        named = leans.select(key, F.col(lean).alias("lean"), _number(key).alias("id")).join(factors.withColumnRenamed("features", "factors"), "id")
        return stored(spark, named.drop("id"), name)

    return TasteModel(mean, with_factors(movies, "movieId", "movie_lean", model.itemFactors, "movie-tastes"),
                      with_factors(users, "userId", "user_lean", model.userFactors, "user-tastes"))


def predict(model: TasteModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``predicted_rating``; users and movies that the model has not seen
    count as average."""
    movies, users = (t.withColumnsRenamed({"lean": f"lean_{s}", "factors": f"factors_{s}"}) for t, s in ((model.movies, "m"), (model.users, "u")))
    product = F.aggregate(F.zip_with("factors_m", "factors_u", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    known = [F.coalesce(c, F.lit(0.0)) for c in (F.col("lean_m"), F.col("lean_u"), product)]
    return (pairs.join(movies, "movieId", "left").join(users, "userId", "left")
            .withColumn("predicted_rating", F.lit(model.mean) + known[0] + known[1] + known[2]).drop("lean_m", "lean_u", "factors_m", "factors_u"))


def holdout_errors(spark: SparkSession, ratings: DataFrame, share: int = 5) -> DataFrame:
    """One row: ``model_rmse`` and ``mean_rmse`` on one in ``share`` user and movie pairs,
    which the model and the mean were not fitted on. Null without such ratings."""
    rows = usable(ratings)
    kept_out = F.pmod(F.xxhash64("userId", "movieId"), F.lit(share)) == 0
    model = fit_tastes(spark, rows.where(~kept_out))
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    return predict(model, rows.where(kept_out)).agg(error(F.col("predicted_rating")).alias("model_rmse"), error(F.lit(model.mean)).alias("mean_rmse"))


def recommend(spark: SparkSession, ratings: DataFrame, model: TasteModel, k: int = 10) -> DataFrame:
    """``userId, rank, movieId, predicted_rating``: for each user the ``k`` movies with the
    highest prediction among those that the user has not rated; ties go to the smaller id.

    Users and movies are dealt into groups of bounded size. A task scores one group of
    users against one group of movies and passes on ``k`` rows per user, so the table of
    all users and movies never exists."""
    counts = [t.count() for t in (model.movies, model.users)]
    movie_groups, user_groups = -(-counts[0] // MOVIES_TOGETHER), -(-counts[1] // USERS_TOGETHER)
    if not movie_groups or not user_groups:
        return spark.createDataFrame([], "userId long, rank int, movieId long, predicted_rating double")
    movie_group, user_group = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("movieId", movie_groups), ("userId", user_groups)))
    movies = model.movies.withColumns({"movie_group": movie_group, "user_group": F.explode(F.sequence(F.lit(0), F.lit(user_groups - 1)))})
    rated = usable(ratings).groupBy("userId", movie_group.alias("movie_group")).agg(F.collect_set("movieId").alias("rated"))
    users = (model.users.withColumns({"user_group": user_group, "movie_group": F.explode(F.sequence(F.lit(0), F.lit(movie_groups - 1)))})
             .join(rated, ["userId", "movie_group"], "left"))
    mean = model.mean

    def best(users: pa.Table, movies: pa.Table) -> pa.Table:
        parts = []
        if users.num_rows and movies.num_rows:
            movies = movies.sort_by("movieId")
            ids, lean = movies["movieId"].to_numpy(), movies["lean"].to_numpy()
            taste = np.array(movies["factors"].to_pylist(), np.float64)
            for start in range(0, users.num_rows, 256):
                some = users.slice(start, 256)
                score = mean + some["lean"].to_numpy()[:, None] + lean + np.array(some["factors"].to_pylist(), np.float64) @ taste.T
                for row, known in enumerate(some["rated"].to_pylist()):
                    score[row, np.searchsorted(ids, known or [])] = -np.inf
                order = np.argsort(-score, axis=1, kind="stable")[:, :k]
                row, place = np.nonzero(np.isfinite(np.take_along_axis(score, order, 1)))
                at = order[row, place]
                parts.append((some["userId"].to_numpy()[row], ids[at], score[row, at]))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["userId", "movieId", "predicted_rating"], columns)))

    keys = ["user_group", "movie_group"]
    found = users.groupBy(*keys).cogroup(movies.groupBy(*keys)).applyInArrow(best, "userId long, movieId long, predicted_rating double")
    ranked = found.selectExpr("*", "CAST(row_number() OVER (PARTITION BY userId ORDER BY predicted_rating DESC, movieId) AS INT) AS rank")
    return ranked.where(F.col("rank") <= k).select("userId", "rank", "movieId", "predicted_rating")
