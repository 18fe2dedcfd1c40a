"""Toxicity as ordered severity grades, by a cumulative-link model on sparse features.

One weight per feature is shared by all grades; each grade adds a threshold. The
chance that a text's grade exceeds k is ``sigmoid(w . x - threshold_k)``, and the sum
of these chances is the expected severity."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.batches import add_columns

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)  # lengths of the word beginnings that are features beside words


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which also meet unseen forms of it."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def text_words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]
    limit: float = 0.5
    memo: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def expected(self, words: set[str]) -> float:
        """Expected grade of a text with these distinct words."""
        if len(self.memo) > 500_000:
            self.memo.clear()
        present: set[str] = set()
        for word in words:
            found = self.memo.get(word)
            if found is None:
                found = self.memo[word] = tuple(f for f in word_features(word) if f in self.weights)
            if found:
                present.update(found)
        score = sum(self.weights[f] for f in sorted(present))
        return float(sum(1 / (1 + np.exp(-np.clip(score - t, -50, 50))) for t in self.thresholds))


def document_features(words: Iterable[str]) -> set[str]:
    return {feature for word in words for feature in word_features(word)}


def select_features(words: list[tuple[str, ...]], grades: np.ndarray, most: int) -> list[str]:
    """The features that tell grade 0 from the others: far more frequent in the others,
    and found in at least a hundredth of them, so that chance words stay out."""
    n_toxic, n_clean = max((grades > 0).sum(), 1), max((grades == 0).sum(), 1)
    marked = list(zip(words, (grades > 0).tolist()))
    toxic = Counter(f for distinct, is_toxic in marked if is_toxic for f in document_features(distinct))
    toxic = {f: n for f, n in toxic.items() if n >= max(3, n_toxic / 100)}
    # Only these are counted in clean texts, which have far more features.
    clean = Counter(f for distinct, is_toxic in marked if not is_toxic for f in document_features(distinct) if f in toxic)
    worth = {}
    for feature, count in toxic.items():
        odds = np.log((count + 0.5) / n_toxic) - np.log((clean[feature] + 0.5) / n_clean)
        if odds > 2:
            worth[feature] = odds * np.sqrt(count)
    return sorted(worth, key=lambda f: (-worth[f], f))[:most]


def fit_severity(present: list[set[str]], grades: list[int], steps: int = 1500, penalty: float = 1e-6) -> SeverityModel:
    """Fits weights and thresholds by gradient descent on the grades' likelihood.

    ``present`` has the selected features of each text, ``grades`` are whole numbers
    from 0. With a single grade or no features there is nothing to learn: the model then
    expects grade 0 for every text. The limit for calling a text toxic is the expected
    severity that best parts grade 0 from the others; a text without features is below."""
    y = np.array(grades, int)
    levels = int(y.max()) if len(y) else 0
    if levels == 0 or not any(present):
        return SeverityModel({}, [50.0])
    names = sorted(set().union(*present))
    number = {f: i for i, f in enumerate(names)}
    row = np.repeat(np.arange(len(y)), [len(p) for p in present])
    column = np.array([number[f] for p in present for f in sorted(p)], int)
    # Thresholds ascend: the first, then the logarithms of the steps between them.
    params = np.concatenate([np.zeros(len(names)), [1.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, shape = params[:len(names)], params[len(names):]
        theta = shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))])
        score = np.bincount(row, w[column], len(y))
        over = 1 / (1 + np.exp(-np.clip(score[:, None] - theta, -50, 50)))
        bounds = np.hstack([np.ones((len(y), 1)), over, np.zeros((len(y), 1))])
        at = np.arange(len(y))
        chance = np.maximum(bounds[at, y] - bounds[at, y + 1], 1e-12)
        slope = np.hstack([np.zeros((len(y), 1)), over * (1 - over), np.zeros((len(y), 1))])
        upper, lower = slope[at, y] / chance, slope[at, y + 1] / chance
        d_theta = np.array([(upper[y == k + 1].sum() - lower[y == k].sum()) for k in range(levels)]) / len(y)
        d_score = (lower - upper) / len(y)
        gradient = np.concatenate([np.bincount(column, d_score[row], len(names)) + penalty * w, [d_theta.sum()],
                                   [d_theta[k:].sum() * np.exp(shape[k]) for k in range(1, levels)]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    shape = params[len(names):]
    theta = shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))])
    over = 1 / (1 + np.exp(-np.clip(np.bincount(row, params[column], len(y))[:, None] - theta, -50, 50)))
    unmarked = float((1 / (1 + np.exp(np.clip(theta, -50, 50)))).sum())
    limit = max(best_limit(over.sum(axis=1), y > 0), unmarked * 1.001 + 1e-9)
    return SeverityModel(dict(zip(names, params.tolist())), theta.tolist(), limit)


def best_limit(severity: np.ndarray, toxic: np.ndarray) -> float:
    """The limit with the best F1 score, in the middle of the gap it lies in."""
    order = np.argsort(-severity, kind="stable")
    ranked, hits = severity[order], np.cumsum(toxic[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    ends = np.append(ranked[1:] < ranked[:-1], True)
    at = int(np.where(ends, score, -1).argmax())
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0.0)) / 2)


def fit_from_words(words: Iterable[Iterable[str]], toxic: Iterable[int]) -> SeverityModel:
    """A model from yes-or-no labels. Clean texts have grade 0. Toxic ones have grade 2
    if they hold more marks of toxic texts than the median of them, else 1. Texts with
    the same words count once, so that copies don't turn chance words into marks.

    Texts are held as tuples of shared strings, so a sample takes a few bytes a word."""
    ordered = sorted({(int(t), tuple(sorted(map(sys.intern, set(w))))) for w, t in zip(words, toxic)})
    y = np.array([t for t, _ in ordered], int)
    chosen = set(select_features([w for _, w in ordered], y, 500))
    present = [chosen & document_features(w) for _, w in ordered]
    marks = np.array([len(p) for p in present])
    middle = np.median(marks[y > 0]) if (y > 0).any() else 0.0
    return fit_severity(present, np.where(y == 0, 0, np.where(marks > middle, 2, 1)).tolist())


def train_from_labels(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> SeverityModel:
    """A model from up to ``per_class`` toxic and three times as many clean documents.

    The sample is drawn by a hash of ``doc_id``, so it does not depend on the order of
    rows. Rows without a label or an id are passed over."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = known.where("toxic = 1").orderBy(*by_hash).limit(per_class).union(
        known.where("toxic = 0").orderBy(*by_hash).limit(3 * per_class))
    words_only = add_columns(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"),
                             [T.StructField("words", T.StringType())], ["text"],
                             lambda texts: [pa.array([" ".join(sorted(text_words(t))) for t in texts.to_pylist()], pa.string())],
                             ["toxic"])
    rows = words_only.collect()
    return fit_from_words((r["words"].split() for r in rows), (r["toxic"] for r in rows))


def score_severity(df: DataFrame, model: SeverityModel, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``severity``, the expected grade of the whole ``text``, and ``toxic``,
    whether it reaches the model's limit.

    A null or empty text has the severity of a text without features and is not toxic.
    Columns with a result's name are replaced; repeated rows stay."""
    sent = df.sparkSession.sparkContext.broadcast((model.weights, model.thresholds, model.limit))
    opened: list[SeverityModel] = []

    def make(texts: pa.Array) -> list[pa.Array]:
        if not opened:
            opened.append(SeverityModel(*sent.value))
        model_limit = opened[0].limit
        values = [opened[0].expected(text_words(t.as_py())) for t in texts]
        return [pa.array(values, pa.float64()), pa.array([v >= model_limit for v in values], pa.bool_())]

    return add_columns(df, [T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())],
                       ["text"], make, keep)
