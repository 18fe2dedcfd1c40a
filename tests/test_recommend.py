"""Recommendations: complete top lists, and predictions better than the mean."""

import numpy as np

from skerry.operators import recommend
from skerry.plans import ratings

RATINGS = "userId long, movieId long, rating double"


def test_lists_hold_the_best_unrated_movies(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(int(u), int(m) + 2**40, float(r)) for u, m, r in zip(draw.integers(30, size=500), draw.integers(45, size=500), draw.integers(1, 11, 500) / 2)]
    rows += [(1, m + 2**40, 4.0) for m in range(40)] + [(2, None, 5.0), (99, 2**40, None)]
    table = spark.createDataFrame(rows, RATINGS)
    model = recommend.fit_tastes(spark, table)
    sound = [r for r in rows if None not in r]
    users, movies, rated = {r[0] for r in sound}, {r[1] for r in sound}, {r[:2] for r in sound}
    pairs = spark.createDataFrame([(u, m) for u in users for m in movies if (u, m) not in rated], "userId long, movieId long")
    predicted = {u: [] for u in users}
    for r in recommend.predict(model, pairs).collect():
        predicted[r.userId].append((-r.predicted_rating, r.movieId))
    want = {(u, i + 1, m): -p for u, best in predicted.items() for i, (p, m) in enumerate(sorted(best)[:10])}
    for together in (4096, 7):
        monkeypatch.setattr(recommend, "MOVIES_TOGETHER", together)
        monkeypatch.setattr(recommend, "USERS_TOGETHER", together)
        got = {(r.userId, r["rank"], r.movieId): r.predicted_rating for r in recommend.recommend(spark, table, model).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tastes_are_learned(spark):
    """Users of one half like the movies of the same half only; leanings alone are blind to it."""
    draw = np.random.default_rng(5)
    rows = [(u, m, float(4.5 if u % 2 == m % 2 else 1.5)) for u in range(80) for m in range(60) if draw.random() < 0.4]
    errors = recommend.holdout_errors(spark, spark.createDataFrame(rows, RATINGS)).first()
    assert errors.model_rmse < 0.5 * errors.mean_rmse


def test_stored_ratings(spark, sf001):
    errors = ratings.recommendation_errors(spark, sf001).first()
    assert errors.model_rmse < 0.95 * errors.mean_rmse
    rows = ratings.movie_recommendations(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/movie_ratings.parquet").dropna(subset=["movieId", "rating"]).toPandas()
    assert not rows.isna().any().any() and not rows.duplicated(["userId", "rank"]).any()
    assert rows.movieId.map(table.groupby("movieId").rating.mean()).mean() > table.rating.mean()


def test_no_ratings(spark):
    none = spark.createDataFrame([], RATINGS)
    assert recommend.recommend(spark, none, recommend.fit_tastes(spark, none)).isEmpty()
