"""Removal of lines that many documents share.

Line keys are counted over all documents. The keys that reach the limit go into
shards of a minimal perfect hash with compact arrays of fingerprints and counts;
documents then look their lines up in these arrays, and no text is shuffled."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.batches import add_columns, as_bytes, store
from skerry.llm.line_index import LineIndex

WHITE = b" \t\n\v\f\r"
SHARD_KEYS = 500_000  # keys in a shard; an index entry takes about 13 bytes
PASS_BYTES = 64_000_000  # index bytes sent to the executors at a time


def line_keys(lines: list[bytes]) -> bytes:
    """16 bytes per line: the hash of its stripped text with A-Z in lower case. Blank
    lines have the key zero."""
    digest = xxhash.xxh3_128_digest
    return b"".join([digest(key) if (key := line.strip(WHITE).lower()) else bytes(16) for line in lines])


def count_lines(df: DataFrame) -> DataFrame:
    """``low, high, documents``: in how many rows of ``df`` each line key occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in as_bytes(batch.column(0)):
                keys = line_keys(text.split(b"\n"))
                counts.update({keys[i:i + 16] for i in range(0, len(keys), 16)})
            counts.pop(bytes(16), None)
            pairs = np.frombuffer(b"".join(counts), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(list(counts.values()), pa.int64())],
                ["low", "high", "n"])

    keys = df.select("text").mapInArrow(run, "low long, high long, n long")
    return keys.groupBy("low", "high").agg(F.sum("n").alias("documents"))


def build_index(keys: DataFrame, shards: int) -> DataFrame:
    """``shard, index``: the pickled ``LineIndex`` of each share of the keys."""
    def build(table: pa.Table) -> pa.Table:
        low, high, counts = (table.column(c).to_numpy() for c in ("low", "high", "documents"))
        index = LineIndex(low.view(np.uint64), high.view(np.uint64), counts)
        return pa.table({"shard": table.column("shard")[:1].cast(pa.int64()), "index": pa.array([pickle.dumps(index)], pa.binary())})

    dealt = keys.withColumn("shard", F.pmod("low", F.lit(shards)).cast("long"))
    return dealt.groupBy("shard").applyInArrow(build, "shard long, index binary")


def drop_lines(df: DataFrame, indexes: dict[int, bytes], shards: int, keep: list[str] | None) -> DataFrame:
    """``df`` without the lines that these shards hold."""
    sent = df.sparkSession.sparkContext.broadcast(indexes)
    opened: dict[int, LineIndex] = {}

    def make(texts: pa.Array) -> list[pa.Array]:
        if not opened:
            opened.update({shard: pickle.loads(raw) for shard, raw in sent.value.items()})
        split = [text.split(b"\n") for text in as_bytes(texts)]
        keys = np.frombuffer(b"".join(line_keys(lines) for lines in split), "<u8").reshape(-1, 2)
        low, high = keys[:, 0], keys[:, 1]
        shard = low.view(np.int64) % shards
        common = np.zeros(len(keys), bool)
        for number, index in opened.items():
            mine = np.flatnonzero(shard == number)
            common[mine] = index.lookup(low[mine], high[mine]) > 0
        common &= (low != 0) | (high != 0)
        kept, total, dropped, at = [], [], [], 0
        for lines in split:
            marks = common[at:at + len(lines)]
            at += len(lines)
            total.append(len(lines))
            dropped.append(int(marks.sum()))
            kept.append(b"\n".join([x for x, gone in zip(lines, marks.tolist()) if not gone] if dropped[-1] else lines))
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]

    fields = [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return add_columns(df, fields, ["text"], make, keep)


def drop_common_lines(spark: SparkSession, df: DataFrame, min_documents: int = 10,
                      keep: list[str] | None = None) -> DataFrame:
    """``df`` with its ``text`` freed of lines found in ``min_documents`` rows or more,
    and the columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower case.
    Blank lines stay. A null text counts as one empty line and becomes empty, as does
    a text that loses all lines. Each row counts as a document, repeated rows too.
    Columns named ``n_lines`` or ``n_dropped`` are replaced."""
    common = store(spark, count_lines(df).where(F.col("documents") >= min_documents), "common-lines")
    shards = max(1, -(-common.count() // SHARD_KEYS))
    index = store(spark, build_index(common, shards), "line-index")
    sizes = {r["shard"]: r["n"] for r in index.select("shard", F.length("index").alias("n")).collect()}
    # One pass over the documents for each part of the index that fits the limit.
    passes: list[list[int]] = [[]]
    for shard in sorted(sizes):
        if passes[-1] and sum(sizes[s] for s in passes[-1]) + sizes[shard] > PASS_BYTES:
            passes.append([])
        passes[-1].append(shard)
    for number, part in enumerate(passes):
        indexes = {r["shard"]: bytes(r["index"]) for r in index.where(F.col("shard").isin(part)).collect()} if part else {}
        if number == 0:
            df = drop_lines(df, indexes, shards, keep)
            continue
        before = store(spark, df.withColumnsRenamed({"n_lines": "_lines", "n_dropped": "_dropped"}), "fewer-lines")
        df = (drop_lines(before, indexes, shards, None)
              .withColumns({"n_lines": F.col("_lines"), "n_dropped": F.col("_dropped") + F.col("n_dropped")})
              .drop("_lines", "_dropped"))
    return df
