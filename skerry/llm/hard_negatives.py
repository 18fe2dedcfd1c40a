"""Hard negatives: rows of another label that score nearly as high as a positive.

Every row's angles to a few reference directions are stored. By the triangle inequality
they bound the angle between an anchor and a row, and with the norms also their inner
product. The rows of a block are sorted by label and angle and cut into windows; only
the windows whose score bounds overlap the wanted scores are multiplied out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.llm.batches import store
from skerry.llm.vectors import directions, is_finite, matrix, widest

SCALE = 256
REFERENCES = 16
FIT_ROWS = 20_000  # vectors that the references are fitted on
BLOCK_ROWS = 65_536  # rows that a task holds at most, about
WINDOW_ROWS = 256
ANCHORS = 512  # anchors that are compared with a block at a time
HELD = 1_000_000  # candidates held before only the best are kept
LARGEST = 2.0**31  # norm from which scores may not fit 64 bits
NONE = np.iinfo(np.int64).min


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Adds the scaled whole components, their norm and the angles to the references."""
    width = references.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(SCALE * matrix(batch["embedding"], width))
            norm = np.linalg.norm(scaled, axis=1)
            cosine = scaled @ references.T / np.maximum(norm, 1)[:, None]
            codes = np.where(norm[:, None] < LARGEST, scaled, 0).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(norm), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array([a.tobytes() for a in np.arccos(np.clip(cosine, -1, 1))], pa.binary())],
                ["vec_id", "label", "norm", "codes", "angles"])

    made = rows.mapInArrow(run, "vec_id long, label long, norm double, codes binary, angles binary")
    return made.where(F.col("norm") < LARGEST)


def unpack(batch: pa.RecordBatch | pa.Table, kind: str, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), kind).reshape(batch.num_rows, -1)


class Block:
    """Rows sorted by label, nearest reference and angle to it, in windows."""

    def __init__(self, rows: pa.Table):
        angles, label = unpack(rows, "<f8", "angles"), rows["label"].to_numpy()
        order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), label))
        starts = np.arange(0, len(order), WINDOW_ROWS)
        self.windows = [slice(s, s + WINDOW_ROWS) for s in starts]
        self.codes, self.ids, self.label = unpack(rows, "<i4", "codes")[order], rows["vec_id"].to_numpy()[order], label[order]
        norm = rows["norm"].to_numpy()[order]
        spans = lambda x: (np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts))
        self.angles, self.norms, self.labels = spans(angles[order]), spans(norm), spans(self.label)

    def score_bounds(self, angles: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each anchor can have in each window."""
        near, far = np.zeros((len(norm), len(self.windows))), np.full((len(norm), len(self.windows)), np.pi)
        for own, low, high in zip(angles.T[:, :, None], self.angles[0].T, self.angles[1].T):
            near = np.maximum(near, np.maximum(low - own, own - high))
            far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
        short, long = norm[:, None] * self.norms[0], norm[:, None] * self.norms[1]
        rounding = 1 + 1e-6 * long
        least, largest = np.cos(far), np.cos(near)
        return (np.where(least < 0, long, short) * least - rounding, np.where(largest < 0, short, long) * largest + rounding)

    def best(self, anchors: pa.RecordBatch, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor positions, ids and scores of the ``k`` best rows for each anchor."""
        codes, norm = unpack(anchors, "<i4", "codes"), anchors["norm"].to_numpy()
        ids, label, low, high = (anchors[c].to_numpy() for c in ("vec_id", "label", "low", "high"))
        # Sums of products stay below the product of the norms, so doubles are exact up to 2^53.
        kind = np.float64 if norm.max() * self.norms[1].max() < 2**53 else np.int64
        codes = codes.astype(kind)
        least, largest = self.score_bounds(unpack(anchors, "<f8", "angles"), norm)
        own = (self.labels[0] <= label[:, None]) & (label[:, None] <= self.labels[1])
        other = (self.labels[0] != label[:, None]) | (self.labels[1] != label[:, None])
        open_ = (largest >= low[:, None]) & (least <= high[:, None]) & (own if same_label else other)
        top, floor = np.full((len(ids), k), NONE), low.copy()
        found, held = [], 0
        for w in np.argsort(-largest.max(axis=0), kind="stable"):
            rows, at = self.windows[w], np.flatnonzero(open_[:, w] & (largest[:, w] >= floor))
            if not len(at):
                continue
            scores = (codes[at] @ self.codes[rows].astype(kind).T).astype(np.int64)
            fits = (scores >= floor[at, None]) & (scores <= high[at, None]) & (self.ids[rows] != ids[at, None])
            fits &= (self.label[rows] == label[at, None]) == same_label
            a, b = np.nonzero(fits)
            found.append((at[a], self.ids[rows][b], scores[a, b]))
            held += len(a)
            hit = np.flatnonzero(fits.any(axis=1))
            merged = np.concatenate([top[at[hit]], np.where(fits[hit], scores[hit], NONE)], axis=1)
            top[at[hit]] = np.partition(merged, -k, axis=1)[:, -k:]
            floor = np.maximum(low, top.min(axis=1))
            if held > HELD:
                found = [first_of_each(found, k)]
                held = len(found[0][0])
        return first_of_each(found, k)


def first_of_each(found: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of each anchor: by score, then smaller id."""
    anchor, ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((ids, -scores, anchor))
    anchor, ids, scores = anchor[order], ids[order], scores[order]
    kept = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
    return anchor[kept], ids[kept], scores[kept]


def best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, search, found_id, score, rank``: for each anchor the ``k`` best rows of
    its own or of another label with a score from ``low`` to ``high``.

    Each task holds a block of rows while all anchors pass by."""
    columns = ["block", "search", "vec_id", "label", "norm", "codes", "angles", "low", "high"]
    held = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "search": F.lit(None).cast("long"),
                             "low": F.lit(0).cast("long"), "high": F.lit(0).cast("long")})
    passing = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = held.select(columns).unionByName(passing.select(columns)).repartition(blocks, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block, number = [], None, None
        for batch in batches:
            passes = np.asarray(batch["search"].is_valid())
            turns = np.flatnonzero(np.diff(batch["block"].to_numpy()) | np.diff(passes)) + 1
            for begin, end in zip([0, *turns], [*turns, batch.num_rows]):
                if begin == end:
                    continue
                part, now = batch.slice(begin, end - begin), batch["block"][int(begin)].as_py()
                if now != number:
                    waiting, block, number = [], None, now
                if not passes[begin]:
                    waiting.append(part)
                    continue
                if waiting:
                    block, waiting = Block(pa.Table.from_batches(waiting)), []
                for start in range(0, part.num_rows if block else 0, ANCHORS):
                    some = part.slice(start, ANCHORS)
                    anchor, ids, scores = block.best(some, same_label, k)
                    yield pa.RecordBatch.from_arrays(
                        [some["vec_id"].take(pa.array(anchor)), some["search"].take(pa.array(anchor)), pa.array(ids), pa.array(scores)],
                        ["anchor_id", "search", "found_id", "score"])

    found = met.sortWithinPartitions("block", F.col("search").isNotNull()).mapInArrow(run, "anchor_id long, search long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the components times 256, rounded down. An anchor's
    positives are the best other rows of its label. For each of them, the negatives are
    the best rows of other labels that score no higher, but at least ``percent`` of it.
    Ties go to the smaller id.

    Rows with a null id, label or vector, or a null, NaN or infinite component take no
    part, nor do vectors so long that scores could exceed 64 bits (a norm of 8 million).
    Shorter vectors count as ending in zeros. Ids name rows: they should not repeat; a
    repeated row is never its own positive, but may be listed twice. Empty tables, and anchors without
    a positive or a negative, give no rows. ``fit_rows`` bounds the sample that the
    references are fitted on; the result does not depend on it."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), is_anchor.alias("is_anchor"))
    rows = rows.where(is_finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    width = widest(rows, "embedding")
    pointing = rows.where(F.exists("embedding", lambda x: x != 0))
    references = directions(pointing, "embedding", width, REFERENCES, fit_rows, pointing.count())
    coded = store(spark, with_angles(rows, references), "angles")
    blocks = max(-(-coded.count() // BLOCK_ROWS), 2 * spark.sparkContext.defaultParallelism)

    anchors = coded.join(rows.where("is_anchor").select("vec_id").distinct(), "vec_id", "left_semi")
    whole = {"search": F.lit(0).cast("long"), "low": F.lit(NONE + 1), "high": F.lit(-(NONE + 1))}
    near = store(spark, best_rows(coded, anchors.withColumns(whole), blocks, True, positives), "positives")
    near = near.select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("search"), F.col("score").alias("high"))
    searches = near.where("high >= 0").withColumn("low", F.expr(f"({percent} * high + 99) DIV 100"))
    found = best_rows(coded, anchors.join(searches, "vec_id"), blocks, False, negatives)
    return found.join(near.select(F.col("vec_id").alias("anchor_id"), "search", F.col("high").alias("positive_score")), ["anchor_id", "search"]).select(
        "anchor_id", F.col("search").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
