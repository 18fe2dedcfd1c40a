"""Packing of tokenized texts into training sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.batches import add_columns, grouped, store
from skerry.llm.packing_plan import plan_packing
from skerry.llm.pretokens import byte_level_ids

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])
PLACED = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def cut_pieces(texts: pa.Array, tokenizer: str, capacity: int, end_id: int) -> pa.Array:
    """For each text, the list of its pieces: a short first one, then full ones."""
    encoder, end = byte_level_ids(tokenizer), np.array([end_id], "<u4").tobytes()
    ends, pieces = [0], ([], [], [], [])
    for group in grouped(["" if t is None else t for t in texts.to_pylist()]):
        for ids in encoder.encode(group):
            ids += end
            total = len(ids) // 4
            start, length = 0, total % capacity or capacity
            number = 0
            while start < total:
                for column, value in zip(pieces, (number, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))):
                    column.append(value)
                start, length, number = start + length, capacity, number + 1
            ends.append(len(pieces[0]))
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
    rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(pieces, kinds)], PIECE.names)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def token_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per piece of a text's token ids: ``piece, start, length, ids_crc32``."""
    made = add_columns(df, [T.StructField("_pieces", T.ArrayType(PIECE))], ["text"],
                       lambda texts: [cut_pieces(texts, tokenizer, capacity, end_id)], keep)
    kept = [F.col(f"`{c}`") for c in made.columns if c != "_pieces" and c not in PLACED]
    return made.select(*kept, F.inline("_pieces"))


def place(pieces: DataFrame, capacity: int, order: list[Column]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by a plan over their lengths.

    Only the number of pieces per length reaches the driver. The pieces of one
    length are numbered without gathering them: by a hash into shares, then within
    each share. The plan says where the n-th piece of a length goes."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, used, first = [], dict.fromkeys(counts, 0), 0
    for pattern, count in plan_packing(counts, capacity):
        offset = 0
        for length in pattern:
            plan.append((length, used[length], used[length] + count, first, offset))
            used[length] += count
            offset += length
        first += count
    plan_rows = spark.createDataFrame(plan, "length long, rank_from long, rank_to long, first_id long, offset long")
    shares = max(16, sum(counts.values()) // 20_000)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
              .select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_share").orderBy(*order)
    ranked = (dealt.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["length", "_share"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    # The plan holds a few thousand runs at most: their number depends on the capacity alone.
    runs = F.broadcast(plan_rows)
    hit = (ranked["length"] == runs["length"]) & (ranked["_rank"] >= runs["rank_from"]) & (ranked["_rank"] < runs["rank_to"])
    return ranked.join(runs, hit).select(
        *[ranked[f"`{c}`"] for c in pieces.columns],
        (runs["first_id"] + ranked["_rank"] - runs["rank_from"]).alias("sequence_id"), runs["offset"])


def pack(spark: SparkSession, df: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         keep: list[str] | None = None) -> DataFrame:
    """Packs the texts of ``df`` into few sequences of at most ``capacity`` tokens.

    Each text becomes its token ids and one ``end_id``. Only texts longer than
    ``capacity`` are cut; their first piece takes the remainder. Returns a row per
    piece with the columns named by ``keep`` (all but none called like a result) and
    ``piece, start, length, ids_crc32, sequence_id, offset``.

    A null text counts as empty and is a single ``end_id``. Repeated rows are packed
    once each. An empty table gives no rows. Columns of ``df`` with a result's name
    are replaced."""
    pieces = store(spark, token_pieces(df, tokenizer, capacity, end_id, keep), "pieces")
    order = [F.col(f"`{c}`") for c, kind in pieces.dtypes if c != "length" and not kind.startswith(("map", "variant"))]
    return place(pieces, capacity, order)
