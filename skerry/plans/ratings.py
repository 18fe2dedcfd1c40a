"""Ratings statistics jobs over a folder of stored tables (``movie_ratings``,
``movie_tags``). Each job takes ``(spark, base)`` and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their stored names; the tests run them in DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import ratings as rt
from skerry.operators import fair_scores, history, recommend, similar, tfidf
from skerry.sources import tables

SAMPLE_SIZE = 5000


def _joined(spark: SparkSession, base: str) -> DataFrame:
    return rt.rating_tag_join(tables.movie_ratings(spark, base), tables.movie_tags(spark, base))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return rt.table_profile({"ratings": tables.movie_ratings(spark, base), "tags": tables.movie_tags(spark, base)})


def unique_counts(spark: SparkSession, base: str) -> DataFrame:
    return rt.unique_counts(tables.movie_ratings(spark, base))


def unique_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    return rt.unique_counts_approx(tables.movie_ratings(spark, base))


def good_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rt.good_ratings(tables.movie_ratings(spark, base))


def rating_tag_join(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base)


def epoch_difference(spark: SparkSession, base: str) -> DataFrame:
    return rt.epoch_difference(_joined(spark, base))


def tag_rating_time_gap(spark: SparkSession, base: str) -> DataFrame:
    return rt.tag_rating_time_gap(_joined(spark, base))


def user_avg_rating(spark: SparkSession, base: str) -> DataFrame:
    return rt.user_avg_rating(tables.movie_ratings(spark, base))


def mean_of_user_means(spark: SparkSession, base: str) -> DataFrame:
    return rt.mean_of_user_means(tables.movie_ratings(spark, base))


def tag_sample(spark: SparkSession, base: str, n: int = SAMPLE_SIZE) -> DataFrame:
    return rt.tag_sample(tables.movie_tags(spark, base), n)


def training_pairs(spark: SparkSession, base: str, strip: bool = False) -> DataFrame:
    return rt.training_pairs(_joined(spark, base), strip=strip)


def training_guard(spark: SparkSession, base: str) -> DataFrame:
    return rt.training_guard(_joined(spark, base))


def term_mean_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of the rows whose tag holds a word or a pair of neighbouring words,
    for each of them: a view of the tags beside the weights of the rating model."""
    pairs = rt.training_pairs(_joined(spark, base), strip=False)
    terms = tfidf.with_terms(pairs, tfidf.UNIGRAMS_AND_BIGRAMS).select("rating", F.explode(F.array_distinct("terms")).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("row_count"), F.avg("rating").alias("mean_rating"))


def similar_movies(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every movie the movies most often liked by the same users."""
    return similar.similar_movies(tables.movie_ratings(spark, base), k)


def movie_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every user the unrated movies with the highest predicted rating."""
    ratings = tables.movie_ratings(spark, base)
    return recommend.recommend(spark, ratings, recommend.fit_tastes(spark, ratings), k)


def recommendation_errors(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the predicted ratings beside that of the mean rating."""
    return recommend.holdout_errors(spark, tables.movie_ratings(spark, base))


def fair_movie_scores(spark: SparkSession, base: str, penalty: float = 5.0) -> DataFrame:
    """Every movie's score, corrected for how generous or harsh its raters are."""
    return fair_scores.fair_scores(spark, tables.movie_ratings(spark, base), penalty)


def rating_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with what was known about its user and movie just before it."""
    return history.rating_history(tables.movie_ratings(spark, base), tables.movie_tags(spark, base))


# --- reference SQL ----------------------------------------------------------

_JOIN = """
SELECT r.userId, r.movieId, r.rating, r.timestamp AS rating_timestamp, t.tag, t.timestamp AS tag_timestamp
FROM movie_ratings r JOIN movie_tags t ON r.userId = t.userId AND r.movieId = t.movieId
"""

UNIQUE_COUNTS_SQL = """
SELECT CAST(count(DISTINCT movieId) + (count(*) FILTER (WHERE movieId IS NULL) > 0)::INT AS BIGINT) AS films_unique,
       CAST(count(DISTINCT userId) + (count(*) FILTER (WHERE userId IS NULL) > 0)::INT AS BIGINT) AS users_unique
FROM movie_ratings
"""

GOOD_RATINGS_SQL = """
SELECT CAST(count(*) FILTER (WHERE rating >= 4.0) AS BIGINT) AS good_ratings FROM movie_ratings
"""

RATING_TAG_JOIN_SQL = _JOIN

EPOCH_DIFFERENCE_SQL = f"""
SELECT userId, movieId, rating_timestamp, tag_timestamp,
       CAST(abs(tag_timestamp - rating_timestamp) AS BIGINT) AS gap_seconds
FROM ({_JOIN})
"""

TAG_RATING_TIME_GAP_SQL = f"""
SELECT avg(abs(tag_timestamp - rating_timestamp)) AS mean_gap_seconds FROM ({_JOIN})
"""

USER_AVG_RATING_SQL = """
SELECT userId, avg(rating) AS avg_rating FROM movie_ratings GROUP BY userId
"""

MEAN_OF_USER_MEANS_SQL = """
SELECT avg(avg_rating) AS avg_rating FROM (SELECT userId, avg(rating) AS avg_rating FROM movie_ratings GROUP BY userId)
"""

TAG_SAMPLE_SQL = """
SELECT userId, movieId, tag, timestamp FROM movie_tags
ORDER BY userId NULLS FIRST, movieId NULLS FIRST, timestamp NULLS FIRST, tag NULLS FIRST
LIMIT 5000
"""

TRAINING_PAIRS_SQL = f"""
SELECT rating, tag FROM ({_JOIN}) WHERE rating IS NOT NULL AND tag IS NOT NULL
"""

# Python's str.isspace() set, for DuckDB's regular expressions.
_SPACE = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TRAINING_GUARD_SQL = f"""
SELECT joined_rows, usable_tags, joined_rows >= 100 AND usable_tags >= 50 AS can_train FROM (
  SELECT CAST(count(*) FILTER (WHERE rating IS NOT NULL AND tag IS NOT NULL AND tag <> '') AS BIGINT) AS joined_rows,
         CAST(count(*) FILTER (WHERE rating IS NOT NULL AND tag IS NOT NULL AND tag <> ''
              AND regexp_replace(tag, '^{_SPACE}+|{_SPACE}+$', '', 'g') <> '') AS BIGINT) AS usable_tags
  FROM ({_JOIN}))
"""

SIMILAR_MOVIES_SQL = """
WITH likes AS (SELECT DISTINCT userId, movieId FROM movie_ratings WHERE rating >= 4.0 AND movieId IS NOT NULL),
n AS (SELECT movieId, count(*) AS users FROM likes GROUP BY movieId),
pairs AS (SELECT a.movieId, b.movieId AS similar_movie_id, count(*) AS common_users
          FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
scored AS (SELECT p.*, common_users / (x.users + y.users - common_users) AS similarity
           FROM pairs p JOIN n x ON x.movieId = p.movieId JOIN n y ON y.movieId = p.similar_movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, common_users DESC, similar_movie_id) AS rank FROM scored)
SELECT movieId, rank, similar_movie_id, common_users, similarity FROM ranked WHERE rank <= 10
"""

TERM_MEAN_RATING_SQL = r"""
WITH pairs AS (SELECT r.rating, regexp_extract_all(lower(t.tag), '[\p{L}\p{N}_]{2,}') AS words
               FROM movie_ratings r JOIN movie_tags t ON r.userId = t.userId AND r.movieId = t.movieId
               WHERE r.rating IS NOT NULL AND t.tag IS NOT NULL),
terms AS (SELECT rating, unnest(list_distinct(list_concat(words, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])))) AS term
          FROM pairs)
SELECT term, count(*) AS row_count, avg(rating) AS mean_rating FROM terms GROUP BY term
"""

RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL),
t AS (SELECT * FROM movie_tags WHERE movieId IS NOT NULL AND tag IS NOT NULL AND timestamp IS NOT NULL)
SELECT userId, movieId, rating, timestamp,
       (SELECT count(*) FROM r o WHERE o.userId = r.userId AND o.timestamp < r.timestamp) AS user_count,
       (SELECT avg(o.rating) FROM r o WHERE o.userId = r.userId AND o.timestamp < r.timestamp) AS user_mean,
       (SELECT count(*) FROM r o WHERE o.movieId = r.movieId AND o.timestamp < r.timestamp) AS movie_count,
       (SELECT avg(o.rating) FROM r o WHERE o.movieId = r.movieId AND o.timestamp < r.timestamp) AS movie_mean,
       (SELECT count(*) FROM t o WHERE o.movieId = r.movieId AND o.timestamp < r.timestamp) AS movie_tag_count
FROM r
"""
