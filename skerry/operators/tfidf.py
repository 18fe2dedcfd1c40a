"""TF-IDF features of tag text.

Tokens are maximal runs of two or more Unicode letters, digits or
underscores in the lower-cased text. Terms are the tokens (optionally without
stop words) and, for n-gram features, every pair of adjacent tokens joined by
one space. The vocabulary is the ``size`` terms with the highest total count,
ties by term. ``n`` counts every row, rows without tokens included; ``df``
counts rows holding a term; ``idf = ln((1 + n) / (1 + df)) + 1``; a row's
weight of a term is its count times idf, divided by the Euclidean norm of the
row's weights over the vocabulary.

Fitting counts terms with one grouped aggregate and keeps the top ``size``
with a bounded top-k, so only the vocabulary (at most ``size`` terms) and its
idf values reach the driver. Features are then produced on the executors,
either in long form ``(tag, term, weight)`` or as MLlib sparse vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.stopwords import ENGLISH_STOP_WORDS

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


@dataclass(frozen=True)
class TermSpec:
    """How text becomes terms."""
    bigrams: bool = False
    stop_words: tuple[str, ...] = ()


UNIGRAMS_NO_STOP_WORDS = TermSpec(bigrams=False, stop_words=tuple(ENGLISH_STOP_WORDS))
UNIGRAMS_AND_BIGRAMS = TermSpec(bigrams=True)


def with_terms(df: DataFrame, spec: TermSpec, text_col: str = "tag", out_col: str = "terms") -> DataFrame:
    """Add an array column of the row's terms (repeats kept)."""
    out = df.withColumn("_tokens", tokens(F.col(text_col)))
    if spec.stop_words:
        out = StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=list(spec.stop_words),
                               caseSensitive=True).transform(out).drop("_tokens").withColumnRenamed("_kept", "_tokens")
    if spec.bigrams:
        out = NGram(n=2, inputCol="_tokens", outputCol="_pairs").transform(out)
        out = out.withColumn(out_col, F.concat("_tokens", "_pairs")).drop("_tokens", "_pairs")
    else:
        out = out.withColumnRenamed("_tokens", out_col)
    return out


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary (in index order) with the idf of each term."""
    spec: TermSpec
    vocabulary: tuple[str, ...]
    idf: tuple[float, ...]
    rows: int

    def idf_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(zip(self.vocabulary, self.idf, range(len(self.idf)))),
                                     "term string, idf double, index int")

    def weights(self, df: DataFrame, text_col: str = "tag") -> DataFrame:
        """Long form ``(tag, term, weight)`` for the distinct texts of ``df``;
        texts without vocabulary terms give no rows."""
        spark = df.sparkSession
        texts = with_terms(df.select(F.col(text_col).alias("tag")).filter(F.col("tag").isNotNull()).distinct(),
                           self.spec)
        counts = (texts.select("tag", F.explode("terms").alias("term"))
                  .join(F.broadcast(self.idf_frame(spark)), "term")
                  .groupBy("tag", "term").agg(F.count(F.lit(1)).alias("tf"), F.first("idf").alias("idf")))
        raw = counts.withColumn("w", F.col("tf") * F.col("idf"))
        norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("tag")))
        return raw.select("tag", "term", (F.col("w") / norm).alias("weight"))

    def vectors(self, df: DataFrame, text_col: str = "tag", out_col: str = "features") -> DataFrame:
        """Add an L2-normalised sparse TF-IDF vector column (MLlib), computed
        by JVM transformers on the executors."""
        with_t = with_terms(df, self.spec, text_col, "_terms")
        cv = CountVectorizerModel.from_vocabulary(list(self.vocabulary), inputCol="_terms", outputCol="_tf")
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(list(self.idf)), inputCol="_tf",
                                    outputCol="_tfidf").transform(cv.transform(with_t))
        return (Normalizer(p=2.0, inputCol="_tfidf", outputCol=out_col).transform(scaled)
                .drop("_terms", "_tf", "_tfidf"))


def fit(df: DataFrame, spec: TermSpec, size: int, text_col: str = "tag") -> TfidfModel:
    """Fit vocabulary and idf on the rows of ``df`` (every row counts)."""
    rows = with_terms(df.select(F.col(text_col).alias("tag")), spec).persist()
    try:
        n = rows.count()
        top = (rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("c"))
               .orderBy(F.col("c").desc(), F.col("term").asc()).limit(size))
        vocab = [r["term"] for r in top.collect()]
        if not vocab:
            return TfidfModel(spec, (), (), n)
        vocab_df = df.sparkSession.createDataFrame([(t,) for t in vocab], "term string")
        doc_freq = (rows.select(F.explode(F.array_distinct("terms")).alias("term"))
                    .join(F.broadcast(vocab_df), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df")))
        dfs = {r["term"]: r["df"] for r in doc_freq.collect()}
    finally:
        rows.unpersist()
    idf = tuple(math.log((1 + n) / (1 + dfs[t])) + 1.0 for t in vocab)
    return TfidfModel(spec, tuple(vocab), idf, n)
