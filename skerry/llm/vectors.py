"""Vectors in array columns: which rows can be compared, and their values in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & F.coalesce(sound, F.lit(False))


def widest(df: DataFrame, vector: str) -> int:
    """The largest number of components; 0 without rows."""
    return df.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones end in zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1. Dividing by the largest component first keeps squares finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def directions(df: DataFrame, vector: str, width: int, k: int, rows: int, of_rows: int, seed: int = 7) -> np.ndarray:
    """At most ``k`` directions of length 1 that the vectors gather around: spherical
    k-means on a random sample of about ``rows`` of the ``of_rows`` vectors, none of
    which may be zero. Without vectors, the first axis."""
    if not of_rows:
        return np.eye(1, width)
    sample = df.sample(min(1.0, rows / max(1, of_rows)), seed) if of_rows > rows else df
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    even = F.concat(F.transform(vector, lambda x: x / largest), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    fitted = KMeans(k=k, distanceMeasure="cosine", maxIter=10, seed=seed).fit(sample.select(array_to_vector(even).alias("features")))
    return unit_rows(np.array(fitted.clusterCenters()))
