"""TF-IDF features, the rating model, the seeded split and metric formatting,
checked against plain Python and NumPy versions."""

import collections
import math
import os

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from skerry.functions import format as fmt
from skerry.functions.stopwords import ENGLISH_STOP_WORDS
from skerry.operators import ratings as rt
from skerry.operators import regression, tfidf
from skerry.plans import model as mdl
from skerry.sources import tables

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def py_terms(text, bigrams, stop):
    toks = [t for t in TOKEN.findall(text.lower()) if t not in stop]
    return toks + ([f"{a} {b}" for a, b in zip(toks, toks[1:])] if bigrams else [])


def py_tfidf(texts, bigrams, stop, size):
    rows = [py_terms(t, bigrams, stop) for t in texts]
    total = collections.Counter(t for r in rows for t in r)
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))][:size]
    vs = set(vocab)
    n = len(rows)
    dfc = collections.Counter(t for r in rows for t in set(r) if t in vs)
    idf = {t: math.log((1 + n) / (1 + dfc[t])) + 1 for t in vocab}
    out = {}
    for text, r in zip(texts, rows):
        c = collections.Counter(t for t in r if t in vs)
        w = {t: k * idf[t] for t, k in c.items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        for t, x in w.items():
            out[(text, t)] = x / norm
    return vocab, idf, out


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    return rt.training_pairs(rt.rating_tag_join(tables.movie_ratings(spark, sf001), tables.movie_tags(spark, sf001)))


@pytest.mark.parametrize("spec,size,strip", [(tfidf.UNIGRAMS_AND_BIGRAMS, 5000, False),
                                             (tfidf.UNIGRAMS_NO_STOP_WORDS, 50, True)])
def test_tfidf_matches_python(spark, sf001, spec, size, strip):
    data = rt.training_pairs(rt.rating_tag_join(tables.movie_ratings(spark, sf001),
                                                tables.movie_tags(spark, sf001)), strip=strip)
    texts = [r.tag for r in data.collect()]
    vocab, idf, expected = py_tfidf(texts, spec.bigrams, set(spec.stop_words), size)
    model = tfidf.fit(data, spec, size)
    assert list(model.vocabulary) == vocab
    assert all(abs(a - idf[t]) < 1e-12 for t, a in zip(model.vocabulary, model.idf))
    got = {(r.tag, r.term): r.weight for r in model.weights(data).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_tfidf_small_example(spark):
    df = spark.createDataFrame([("Dark comedy",), ("dark, dark sci-fi",), ("a",)], "tag string")
    model = tfidf.fit(df, tfidf.UNIGRAMS_AND_BIGRAMS, 5000)
    idf = dict(zip(model.vocabulary, model.idf))
    assert abs(idf["dark"] - 1.287682) < 1e-6 and abs(idf["comedy"] - 1.693147) < 1e-6
    w = {(r.tag, r.term): r.weight for r in model.weights(df).collect()}
    assert abs(w[("Dark comedy", "dark")] - 0.473630) < 1e-6
    assert abs(w[("Dark comedy", "dark comedy")] - 0.622766) < 1e-6
    assert abs(w[("dark, dark sci-fi", "dark")] - 0.562443) < 1e-6
    assert abs(w[("dark, dark sci-fi", "sci fi")] - 0.369772) < 1e-6
    assert not [k for k in w if k[0] == "a"]
    # Fixed weights: intercept 3, weight 4 on "comedy".
    weights = tuple(4.0 if t == "comedy" else 0.0 for t in model.vocabulary)
    fixed = regression.RatingModel(model, 3.0, weights)
    tags = spark.createDataFrame([("Dark comedy",), ("a",), ("",), (None,)], "tag string")
    scored = fixed.predict(tags).withColumn("clipped", mdl.clipped(F.col("prediction"), F.col("tag")))
    got = {r.tag: (r.prediction, r.clipped) for r in scored.collect()}
    assert abs(got["Dark comedy"][0] - 5.4911) < 1e-4 and got["Dark comedy"][1] == 5.0
    assert got["a"] == (3.0, 3.0)
    assert got[""] == (3.0, 2.5)
    assert got[None] == (None, 2.5)


def test_model_reaches_exact_minimum(spark, pairs):
    features = tfidf.fit(pairs, tfidf.UNIGRAMS_AND_BIGRAMS, 5000)
    model = regression.fit(pairs, features)
    rows = features.vectors(pairs, "tag", "f").select("f", "rating").collect()
    X = np.array([r.f.toArray() for r in rows])
    y = np.array([r.rating for r in rows])
    alpha, n = regression.L2_PENALTY, len(y)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc / n + alpha * np.eye(X.shape[1]), Xc.T @ yc / n)
    b = y.mean() - X.mean(0) @ w

    def objective(b_, w_):
        return np.mean(0.5 * (y - b_ - X @ w_) ** 2) + 0.5 * alpha * w_ @ w_

    exact = objective(b, w)
    assert objective(model.intercept, np.array(model.weights)) <= exact * 1.005
    score = regression.rmse(model.predict(pairs)).first()["rmse"]
    assert score < float(np.std(y))
    assert abs(score - np.sqrt(np.mean((y - b - X @ w) ** 2))) < 0.01 * score


def test_weights_table_scoring_equals_mllib(spark, pairs):
    features = tfidf.fit(pairs, tfidf.UNIGRAMS_AND_BIGRAMS, 5000)
    fitted = regression.fit(pairs, features)
    table = regression.RatingModel(features, fitted.intercept, fitted.weights)
    tags = pairs.select("tag").distinct()
    a = {r.tag: r.prediction for r in fitted.predict(tags).collect()}
    b = {r.tag: r.prediction for r in table.predict(tags).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_split_is_seeded_and_order_free(spark, sf01):
    base = sf01
    pairs = rt.training_pairs(rt.rating_tag_join(tables.movie_ratings(spark, base), tables.movie_tags(spark, base)),
                              strip=True, keep_keys=True)
    a = mdl.seeded_split(pairs)
    b = mdl.seeded_split(pairs.repartition(7).orderBy(F.rand(3)))
    key = ["userId", "movieId", "rating_timestamp", "tag_timestamp", "rating", "tag", "split"]
    assert sorted(map(tuple, a.select(*key).collect()), key=str) == sorted(map(tuple, b.select(*key).collect()), key=str)
    n = a.count()
    share = a.filter("split = 'test'").count() / n
    assert n >= 1000 and 0.28 <= share <= 0.32


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_formats(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (2.811355,), (None,), (70882951.455,), (2.675,), (0.125,)], "x double")
    got = df.select(fmt.short_decimal_text(F.col("x"), 5).alias("s"), fmt.fixed_decimal_text(F.col("x"), 4).alias("f"),
                    fmt.rounded_integer_text(F.col("x")).alias("i")).collect()
    assert [r.s for r in got] == ["3.0", "3.5", "2.81135", "null", "70882951.455", "2.675", "0.125"]
    assert df.select(fmt.fixed_decimal_text(F.col("x"), 2).alias("t")).collect()[-2:] == [("2.67",), ("0.12",)]
    assert [r.f for r in got] == ["3.0000", "3.5000", "2.8114", "null", "70882951.4550", "2.6750", "0.1250"]
    assert [r.i for r in got] == ["3", "4", "3", "null", "70882951", "3", "0"]


def test_stop_list():
    assert len(ENGLISH_STOP_WORDS) == 318 and "the" in ENGLISH_STOP_WORDS


def test_tag_term_report_orders_weights(spark, sf001):
    report = mdl.tag_term_report(spark, sf001, 5).collect()
    up = [r.weight for r in report if r.direction == "raises"]
    down = [r.weight for r in report if r.direction == "lowers"]
    assert len(up) == 5 and len(down) == 5
    assert up == sorted(up, reverse=True) and down == sorted(down)
    weights = [r.weight for r in mdl.rating_model_fit(spark, sf001).filter("term is not null").collect()]
    assert up[0] == max(weights) and down[0] == min(weights)
