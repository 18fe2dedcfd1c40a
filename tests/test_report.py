"""The ratings report and its parts, against plain Python over the same tables."""

import os

import numpy as np
import pandas as pd
import pytest

from skerry.operators import ratings as rt
from skerry.operators import regression, tfidf
from skerry.plans import model as mdl
from skerry.plans import ratings, report
from skerry.sources import tables


def _read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _metrics(base):
    """The metrics as the report writes them. Python rounds doubles exactly, halves to even."""
    r, t = _read(base, "movie_ratings"), _read(base, "movie_tags")
    both = r.dropna(subset=["userId", "movieId"]).merge(t.dropna(subset=["userId", "movieId"]), on=["userId", "movieId"])
    gap = (both["timestamp_x"] - both["timestamp_y"]).abs().mean()
    mean = r.dropna(subset=["rating"]).groupby("userId", dropna=False)["rating"].mean().mean()
    return {"filmsUnique": str(r["movieId"].nunique(dropna=False)), "usersUnique": str(r["userId"].nunique(dropna=False)),
            "goodRating": str(int((r["rating"] >= 4).sum())), "timeDifference": str(round(gap)), "avgRating": repr(round(float(mean), 5))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_and_metrics(spark, data_root, which):
    base = os.path.join(data_root, which)
    profile = {p.table_name: p for p in ratings.table_profile(spark, base).collect()}
    assert {n: p.row_count for n, p in profile.items()} == {
        "ratings": len(_read(base, "movie_ratings")), "tags": len(_read(base, "movie_tags"))}
    assert all(p.partition_count >= 1 for p in profile.values())
    got = {m.metric: m.text for m in report.metric_format(spark, base).collect()}
    assert got == {name: f"{name}:{value}" for name, value in _metrics(base).items()}


def test_approximate_counts_are_close(spark, sf001):
    exact, near = ratings.unique_counts(spark, sf001).first(), ratings.unique_counts_approx(spark, sf001).first()
    assert all(abs(a - b) <= 0.05 * a for a, b in zip(exact, near))


def test_report_is_written_once_and_in_order(spark, sf001):
    m = {name: f"{name}:{value}" for name, value in _metrics(sf001).items()}
    lines = [tuple(r) for r in report.report_sink(spark, sf001).collect()]
    assert [n for n, _ in lines] == [1, 2, 3, 4, 5, 6]
    assert [text for _, text in lines[1:5]] == [f"{m['filmsUnique']} {m['usersUnique']}", m["goodRating"], m["timeDifference"], m["avgRating"]]
    assert lines[5][1] == f"rmse:{round(mdl.rmse_in_sample(spark, sf001).first().rmse, 4)!r}"
    assert [tuple(r) for r in report.ratings_report(spark, sf001).collect()] == lines


def test_held_out_error_matches_the_exact_minimum(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    tags = rt.tag_sample(tables.movie_tags(spark, base), 5000)
    joined = rt.rating_tag_join(tables.movie_ratings(spark, base), tags)
    pairs = mdl.seeded_split(rt.training_pairs(joined, strip=True, keep_keys=True)).cache()
    features = tfidf.fit(pairs.where("split = 'train'"), tfidf.UNIGRAMS_NO_STOP_WORDS, 50)
    rows = features.vectors(pairs, "tag", "f").select("f", "rating", "split").collect()
    train = np.array([r.split == "train" for r in rows])
    x, y = np.array([r.f.toArray() for r in rows]), np.array([r.rating for r in rows])
    at, to = x[train].mean(0), y[train].mean()
    xc, yc = x[train] - at, y[train] - to
    w = np.linalg.solve(xc.T @ xc / len(yc) + regression.L2_PENALTY * np.eye(x.shape[1]), xc.T @ yc / len(yc))
    exact = float(np.sqrt(np.mean((y[~train] - to - (x[~train] - at) @ w) ** 2)))
    got = mdl.rmse_holdout(spark, base).first()
    assert (got.pairs, got.test_rows) == (len(rows), int((~train).sum()))
    assert abs(got.rmse - exact) <= 0.05 * exact
    last = report.ratings_report_holdout(spark, base).where("line_no = 6").first().line
    assert last == f"rmse:{got.rmse:.4f}"


def test_preview_scores_the_first_tags(spark, sf001):
    preview = mdl.tag_score_preview(spark, sf001).collect()
    first = rt.tag_sample(tables.movie_tags(spark, sf001), mdl.PREVIEW_SIZE).collect()
    assert sorted((tuple(r)[:4] for r in preview), key=str) == sorted(map(tuple, first), key=str)
    assert all(0.5 <= r.prediction <= 5 for r in preview)
