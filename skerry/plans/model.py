"""Rating-model jobs over ``movie_ratings`` and ``movie_tags``.

Two models predict a rating from the text of a tag:

* the in-sample model: all (rating, tag) pairs, unigram and bigram TF-IDF over
  a 5,000-term vocabulary, scored on its own training rows;
* the held-out model: the first 5,000 tags, paired with their ratings, tags
  stripped, a seeded 70/30 split, unigram TF-IDF without English stop words
  over a 50-word vocabulary fitted on the training part, scored on the test
  part. When the joined data is too small to train, its score is null.

Both fit the same objective (squared loss with a small L2 penalty) with
MLlib on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.functions.text import strip_space
from skerry.operators import ratings as rt
from skerry.operators import regression, tfidf
from skerry.sources import tables

NGRAM_VOCABULARY = 5000
UNIGRAM_VOCABULARY = 50
SAMPLE_SIZE = 5000
PREVIEW_SIZE = 20
SEED = 42
TEST_SHARE = 0.3
MIN_STARS, MAX_STARS, FALLBACK_STARS = 0.5, 5.0, 2.5


def _joined(spark: SparkSession, base: str, tags: DataFrame | None = None) -> DataFrame:
    tags = tables.movie_tags(spark, base) if tags is None else tags
    return rt.rating_tag_join(tables.movie_ratings(spark, base), tags)


def seeded_split(pairs: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of each row's
    content, so the assignment is the same whatever the row order or
    partitioning. About ``test_share`` of the rows go to 'test'."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in pairs.columns])
    u = F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)
    return pairs.withColumn("split", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def clipped(prediction: Column, text: Column) -> Column:
    """The star-range score: 2.5 for null, empty or blank text or a missing
    score, otherwise the prediction clipped to [0.5, 5.0], as a float."""
    blank = text.isNull() | (strip_space(text) == "")
    bounded = F.greatest(F.lit(MIN_STARS), F.least(F.lit(MAX_STARS), prediction))
    return F.when(blank | prediction.isNull(), F.lit(FALLBACK_STARS)).otherwise(bounded).cast("float")


# --- in-sample model ------------------------------------------------------------

@dataclass
class Fitted:
    pairs: DataFrame
    model: regression.RatingModel | None


def in_sample_model(spark: SparkSession, base: str) -> Fitted:
    pairs = rt.training_pairs(_joined(spark, base), strip=False).persist()
    try:
        if pairs.isEmpty():
            return Fitted(pairs, None)
        features = tfidf.fit(pairs, tfidf.UNIGRAMS_AND_BIGRAMS, NGRAM_VOCABULARY)
        return Fitted(pairs, regression.fit(pairs, features))
    finally:
        pairs.unpersist()


def tfidf_ngram(spark: SparkSession, base: str) -> DataFrame:
    pairs = rt.training_pairs(_joined(spark, base), strip=False)
    return tfidf.fit(pairs, tfidf.UNIGRAMS_AND_BIGRAMS, NGRAM_VOCABULARY).weights(pairs)


def tfidf_unigram(spark: SparkSession, base: str) -> DataFrame:
    pairs = rt.training_pairs(_joined(spark, base), strip=True)
    return tfidf.fit(pairs, tfidf.UNIGRAMS_NO_STOP_WORDS, UNIGRAM_VOCABULARY).weights(pairs)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    pairs = rt.training_pairs(_joined(spark, base), strip=True, keep_keys=True)
    return seeded_split(pairs).select("rating", "tag", "split")


def rating_model_fit(spark: SparkSession, base: str) -> DataFrame:
    fitted = in_sample_model(spark, base)
    if fitted.model is None:
        return spark.createDataFrame([], "term string, weight double")
    return fitted.model.terms(spark)


def tag_term_report(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k terms that raise and the k that lower the in-sample model's
    predicted rating the most, as ``(direction, rank, term, weight)``."""
    terms = rating_model_fit(spark, base).filter(F.col("term").isNotNull())
    up = (terms.orderBy(F.col("weight").desc(), F.col("term").asc()).limit(k)
          .withColumn("direction", F.lit("raises")))
    down = (terms.orderBy(F.col("weight").asc(), F.col("term").asc()).limit(k)
            .withColumn("direction", F.lit("lowers")))
    both = up.unionByName(down)
    order = F.when(F.col("direction") == "raises", -F.col("weight")).otherwise(F.col("weight"))
    ranked = both.withColumn("rank", F.row_number().over(
        Window.partitionBy("direction").orderBy(order, F.col("term"))).cast("int"))
    return ranked.select("direction", "rank", "term", "weight")


def predict_rating(spark: SparkSession, base: str) -> DataFrame:
    fitted = in_sample_model(spark, base)
    tags = fitted.pairs.select("tag").distinct()
    if fitted.model is None:
        return tags.withColumn("prediction", F.lit(None).cast("double"))
    return fitted.model.predict(tags).select("tag", "prediction")


def rmse_in_sample(spark: SparkSession, base: str) -> DataFrame:
    fitted = in_sample_model(spark, base)
    if fitted.model is None:
        return spark.createDataFrame([(None,)], "rmse double")
    return regression.rmse(fitted.model.predict(fitted.pairs))


# --- held-out model -------------------------------------------------------------

@dataclass
class Holdout:
    pairs: int
    test_rows: int
    rmse: float | None
    model: regression.RatingModel | None


def holdout_model(spark: SparkSession, base: str) -> Holdout:
    sample = rt.tag_sample(tables.movie_tags(spark, base), SAMPLE_SIZE)
    joined = _joined(spark, base, sample).persist()
    try:
        guard = rt.training_guard(joined).first()
        split = seeded_split(rt.training_pairs(joined, strip=True, keep_keys=True)).persist()
        counts = split.agg(F.count(F.lit(1)).alias("pairs"),
                           F.count_if(F.col("split") == "test").alias("test")).first()
        model, score = None, None
        if guard["can_train"] and counts["pairs"] > counts["test"]:
            train = split.filter(F.col("split") == "train")
            test = split.filter(F.col("split") == "test")
            features = tfidf.fit(train, tfidf.UNIGRAMS_NO_STOP_WORDS, UNIGRAM_VOCABULARY)
            model = regression.fit(train, features)
            score = regression.rmse(model.predict(test)).first()["rmse"]
        split.unpersist()
    finally:
        joined.unpersist()
    return Holdout(int(counts["pairs"]), int(counts["test"]), score, model)


def rmse_holdout(spark: SparkSession, base: str) -> DataFrame:
    h = holdout_model(spark, base)
    return spark.createDataFrame([(h.pairs, h.test_rows, h.rmse)], "pairs bigint, test_rows bigint, rmse double")


def _score_clipped(model: regression.RatingModel | None, df: DataFrame) -> DataFrame:
    if model is None:
        return df.withColumn("prediction", clipped(F.lit(None).cast("double"), F.col("tag")))
    scored = model.predict(df, "tag", "_raw")
    return scored.withColumn("prediction", clipped(F.col("_raw"), F.col("tag"))).drop("_raw")


def predict_rating_clipped(spark: SparkSession, base: str) -> DataFrame:
    model = holdout_model(spark, base).model
    tags = tables.movie_tags(spark, base).select("tag").distinct()
    return _score_clipped(model, tags).select("tag", "prediction")


def tag_score_preview(spark: SparkSession, base: str) -> DataFrame:
    model = holdout_model(spark, base).model
    preview = rt.tag_sample(tables.movie_tags(spark, base), PREVIEW_SIZE)
    return _score_clipped(model, preview).select("userId", "movieId", "tag", "timestamp", "prediction")
