"""Fair movie scores against the exact solution of their least-squares problem."""

import os

import numpy as np
import pytest

from skerry.operators.fair_scores import fair_scores
from skerry.plans import ratings

RATINGS = "userId long, movieId long, rating double"


def exact(rows, penalty=5.0) -> dict:
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    place = {("u", u): i for i, u in enumerate(users)} | {("m", m): len(users) + i for i, m in enumerate(movies)}
    mean = np.mean([r[2] for r in rows])
    system, right = np.eye(len(place)) * penalty, np.zeros(len(place))
    for u, m, rating in rows:
        at = [place["u", u], place["m", m]]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    solved = np.linalg.solve(system, right)
    return {m: (sum(r[1] == m for r in rows), mean + solved[place["m", m]]) for m in movies}


def check(table, want):
    got = {r.movieId: (r.rating_count, r.score) for r in table.collect()}
    assert got.keys() == want.keys()
    assert all(got[m][0] == n and abs(got[m][1] - score) <= 0.001 * abs(score) for m, (n, score) in want.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_ratings(spark, data_root, which):
    base = os.path.join(data_root, which)
    rows = spark.read.parquet(f"{base}/movie_ratings.parquet").dropna(subset=["movieId", "rating"]).select("userId", "movieId", "rating").collect()
    check(ratings.fair_movie_scores(spark, base), exact(rows))


def test_a_harsh_rater_and_empty_tables(spark):
    rows = [(1, m, 1.0) for m in range(20)] + [(u, m, 4.0) for u in range(2, 12) for m in range(10, 20)]
    scores = fair_scores(spark, spark.createDataFrame(rows + [(1, None, 5.0), (1, 3, None)], RATINGS))
    check(scores, exact(rows))
    assert scores.where("movieId = 3").first().score > 2
    assert fair_scores(spark, spark.createDataFrame([], RATINGS)).isEmpty()
