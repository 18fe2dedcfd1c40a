"""Row-wise work in Arrow batches: new columns beside the rows they come from."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.session import work_dir

# Texts are worked on in groups of about this many bytes, so that a task's
# memory follows this size (or its longest text), not the size of a batch.
GROUP_BYTES = 4_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns of these names, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, fields: list[T.StructField], inputs: list[str],
                make: Callable[..., list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns that ``make`` computes from the ``inputs`` of a batch.

    Existing columns with a new column's name are replaced. ``keep`` names the
    columns that stay (all by default), so that long texts need not travel back."""
    names = [f.name for f in fields]
    kept = [f for f in df.schema if (keep is None or f.name in keep)
            and f.name.lower() not in {n.lower() for n in names}]
    schema = T.StructType(kept + fields)
    order = [f.name for f in kept]
    needed = list(dict.fromkeys(order + inputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(*[batch.column(c) for c in inputs])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in order] + made, order + names)

    return df.select([F.col(f"`{c}`") for c in needed]).mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null counts as an empty text."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def grouped(texts: list, size: int = GROUP_BYTES) -> Iterator[list]:
    """Consecutive groups of texts, each closed once it holds ``size`` or more."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: it is computed
    once, and its rows survive the loss of the executors that made them."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
