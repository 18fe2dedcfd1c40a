"""Document fingerprints: every shingle hash below a fixed share of the hash range.

Unlike sketches of a fixed size, these grow with the text. Two of them compare
well when one text is far longer than the other, and the fingerprint of joined
texts is the union of theirs."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skerry.llm.batches import add_columns, as_bytes, grouped
from skerry.llm.shingles import mix, shingle_sets


def sketch(shingles: np.ndarray, fraction: float) -> np.ndarray:
    """The hashes below ``fraction`` of the range, with their 32 leading bits."""
    limit = int(fraction * 2**64)
    kept = shingles[shingles < np.uint64(limit)] if limit < 2**64 else shingles
    return np.unique((kept >> np.uint64(max(limit.bit_length() - 1 - 31, 0) if limit < 2**64 else 32)).astype(np.uint32))


def write_fingerprint(shingles: np.ndarray, fraction: float) -> str:
    """``<shingles>.<checksum of all of them>.<sketch in base 64>``"""
    total = int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))) if len(shingles) else 0
    return f"{len(shingles)}.{total:016x}.{base64.b64encode(sketch(shingles, fraction).astype('<u4').tobytes()).decode()}"


def read_sketch(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint.rpartition(".")[2]), "<u4")


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of two texts' shingles; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = read_sketch(a), read_sketch(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both) if both else 0.0


def containment(a: str, b: str) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    if a == b:
        return 1.0
    x, y = read_sketch(a), read_sketch(b)
    return len(np.intersect1d(x, y, assume_unique=True)) / len(x) if len(x) else 0.0


def add_fingerprints(df: DataFrame, columns: dict[str, str], fraction: float = 0.25,
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with a fingerprint per text column; ``columns`` maps text to result.

    Texts with the same words have equal fingerprints. A null text counts as empty;
    texts without words share one fingerprint. Short texts have few hashes below the
    threshold or none, and estimates on them are coarse. Columns named like a result
    are replaced; repeated rows stay."""
    def make(*texts: pa.Array) -> list[pa.Array]:
        return [pa.array([write_fingerprint(s, fraction) for group in grouped(as_bytes(column), 1_000_000)
                          for s in shingle_sets(group)], pa.string()) for column in texts]

    return add_columns(df, [T.StructField(name, T.StringType()) for name in columns.values()], list(columns), make, keep)
