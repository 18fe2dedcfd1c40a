"""A linear rating model on TF-IDF features, fitted with MLlib.

Objective: the mean over rows of half the squared error plus half of ``l2``
times the squared norm of the term weights (the intercept is not penalised).
MLlib standardises the label internally and divides its penalty by the
label's standard deviation, so the requested ``l2`` is passed as
``regParam = l2 * std(rating)``: the population deviation for the normal
equations solver, the sample deviation for L-BFGS, as each solver measures
it. With ``standardization=False`` the penalty applies to the weights as
they are. Fitting is distributed: the normal
equations (up to 4096 features) or L-BFGS aggregate over the executors, and
only the weight vector returns to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.operators.tfidf import TfidfModel

L2_PENALTY = 1e-4
NORMAL_SOLVER_LIMIT = 4096


@dataclass
class RatingModel:
    tfidf: TfidfModel
    intercept: float
    weights: tuple[float, ...]
    fitted: LinearRegressionModel | None = None

    def predict(self, df: DataFrame, text_col: str = "tag", out_col: str = "prediction") -> DataFrame:
        """Add the unclipped prediction; a null text gives null, a text
        without vocabulary terms gives the intercept."""
        if self.fitted is None:
            return self._predict_from_weights(df, text_col, out_col)
        feats = self.tfidf.vectors(df, text_col, "_features")
        scored = self.fitted.setFeaturesCol("_features").setPredictionCol("_prediction").transform(feats)
        return (scored.withColumn(out_col, F.when(F.col(text_col).isNotNull(), F.col("_prediction")))
                .drop("_features", "_prediction"))

    def _predict_from_weights(self, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        # Score with the (term, weight) table: the long-form TF-IDF weights of
        # each distinct text joined with the model weights (a table bounded by
        # the vocabulary size, so it is broadcast).
        spark = df.sparkSession
        b = F.lit(self.intercept)
        if not self.weights:
            return df.withColumn(out_col, F.when(F.col(text_col).isNotNull(), b).cast("double"))
        coef = spark.createDataFrame(list(zip(self.tfidf.vocabulary, self.weights)), "term string, w double")
        sums = (self.tfidf.weights(df.select(F.col(text_col).alias("tag")))
                .join(F.broadcast(coef), "term")
                .groupBy("tag").agg(F.sum(F.col("weight") * F.col("w")).alias("_s")))
        joined = df.join(sums, df[text_col].eqNullSafe(sums["tag"]), "left")
        return (joined.withColumn(out_col, F.when(df[text_col].isNotNull(), F.coalesce("_s", F.lit(0.0)) + b))
                .drop("_s").drop(sums["tag"]))

    def terms(self, spark) -> DataFrame:
        """One row per vocabulary term with its weight, plus the intercept
        under a null term."""
        rows = list(zip(self.tfidf.vocabulary, self.weights)) + [(None, self.intercept)]
        return spark.createDataFrame(rows, "term string, weight double")


def fit(pairs: DataFrame, tfidf: TfidfModel, l2: float = L2_PENALTY, max_iter: int = 200,
        tol: float = 1e-10, label_col: str = "rating", text_col: str = "tag") -> RatingModel:
    """Fit the model on ``(rating, tag)`` rows; every row counts."""
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(label_col).alias("mean"),
                      F.stddev_pop(label_col).alias("std_pop"),
                      F.stddev_samp(label_col).alias("std_samp")).first()
    if stats["n"] == 0:
        raise ValueError("no rows to fit the rating model on")
    if not tfidf.vocabulary:
        return RatingModel(tfidf, float(stats["mean"]), ())
    feats = tfidf.vectors(pairs.select(label_col, text_col), text_col, "features")
    solver = "normal" if len(tfidf.vocabulary) <= NORMAL_SOLVER_LIMIT else "l-bfgs"
    std = (stats["std_pop"] if solver == "normal" else stats["std_samp"]) or 0.0
    lr = LinearRegression(featuresCol="features", labelCol=label_col, regParam=l2 * std, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, solver=solver, maxIter=max_iter, tol=tol)
    model = lr.fit(feats)
    return RatingModel(tfidf, float(model.intercept), tuple(float(w) for w in model.coefficients.toArray()),
                       model)


def rmse(scored: DataFrame, label_col: str = "rating", pred_col: str = "prediction") -> DataFrame:
    """Root mean squared error; null without rows."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(pred_col) - F.col(label_col), 2))).alias("rmse"))
