"""Near-duplicate vectors by cosine, compared within the cells of spherical k-means.

A vector at home in one cell can be close to one at home in another. If their cosine
reaches the threshold, at least one of the two lies so near to the border between the
cells that it is also sent to the other cell as a visitor. How near follows from the
threshold and the distance of the two centres, so no pair is missed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.batches import store
from skerry.llm.components import connected_components
from skerry.llm.vectors import directions, is_finite, matrix, unit_rows, widest

CELL_ROWS = 2048  # vectors that a cell is meant to hold
MOST_CELLS = 1024  # bounds the centres that are sent to the executors
FIT_ROWS = 50_000  # vectors that the cells are fitted on
TILE_ROWS = 8192  # vectors of a cell that are held in memory at a time, twice
STRIP = 256  # rows of products that are computed at a time


def to_cells(units: DataFrame, centres: np.ndarray, threshold: float, reach: float) -> DataFrame:
    """A row for each vector in its home cell and in every cell that it visits."""
    width = centres.shape[1]
    border = reach * np.linalg.norm(centres[:, None] - centres[None], axis=2) * np.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STRIP):
                part = batch.slice(start, STRIP)
                near = unit_rows(matrix(part["embedding"], width)) @ centres.T
                home = near.argmax(axis=1)
                visited = near.max(axis=1, keepdims=True) - near <= border[home]
                row, cell = np.nonzero(visited)
                packed = pa.array([v.tobytes() for v in np.packbits(visited, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(home[row].astype(np.int32)), packed.take(pa.array(row)),
                     *(part[c].take(pa.array(row)) for c in ("unit", "copies", "embedding"))],
                    ["cell", "home", "visits", "unit", "copies", "embedding"])

    kind = units.schema["embedding"].dataType.simpleString()
    return units.mapInArrow(run, f"cell int, home int, visits binary, unit long, copies long, embedding {kind}")


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` leads from each row to the first of its component; the links ``a, b``
    join components."""
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def compare_tiles(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    """``unit, others, root``: within each pair of tiles, how many copies each vector is
    linked to and the smallest unit that its links lead to."""
    def run(pair: pa.Table) -> pa.Table:
        pair = pair.combine_chunks().sort_by("unit")
        cell, first, second = (pair[c][0].as_py() for c in ("cell", "first", "second"))
        unit, copies, home, tile = (pair[c].to_numpy() for c in ("unit", "copies", "home", "tile"))
        vectors = unit_rows(matrix(pair["embedding"].combine_chunks(), width))
        visits = np.unpackbits(np.frombuffer(b"".join(pair["visits"].to_pylist()), np.uint8).reshape(len(unit), -1), axis=1)
        left, right = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        others, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for start in range(0, len(left), STRIP):
            a, b = np.nonzero(vectors[left[start:start + STRIP]] @ vectors[right].T >= threshold)
            a, b = left[a + start], right[b]
            # Two visitors meet in their own cells. A pair that meets in both counts in the lower one.
            at_home = (home[a] == cell) | (home[b] == cell)
            both = (home[a] != home[b]) & (visits[a, home[b]] & visits[b, home[a]] == 1)
            counts = at_home & ~(both & (np.minimum(home[a], home[b]) < cell)) & ((a < b) | (first != second))
            a, b = a[counts], b[counts]
            np.add.at(others, a, copies[b])
            np.add.at(others, b, copies[a])
            root = joined(root, a, b)
        kept = np.flatnonzero(others)
        return pa.table({"unit": unit[kept], "others": others[kept], "root": unit[root[kept]]})

    return tiles.groupBy("cell", "first", "second").applyInArrow(run, "unit long, others long, root long")


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95, cell_rows: int = CELL_ROWS,
                           fit_rows: int = FIT_ROWS, reach: float = 1.0) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: for each row, how many other rows reach
    the threshold (above 0), the smallest id that links lead to, and whether this is its own.

    Equal vectors are compared once. Those that are null, zero or hold a null, NaN or
    infinite component link with nothing, nor do rows without an id. Vectors of different
    lengths are compared as if the shorter one ended in zeros. Repeated rows are rows of
    their own. An empty table gives no rows; columns besides ``vec_id`` and ``embedding``
    play no part. ``fit_rows`` bounds the sample that the cells are fitted on; the result
    does not depend on it. A ``reach`` below 1 sends fewer vectors to other cells. It saves
    most where vectors hardly cluster, but can miss a pair whose difference points from
    one centre to the other (at 0.5: within 60 degrees)."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sound = rows.where(is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    units = store(spark, sound.groupBy("embedding").agg(F.min("vec_id").alias("unit"), F.count("*").alias("copies")), "units")
    count, width = units.count(), widest(units, "embedding")
    k = min(MOST_CELLS, count // cell_rows)
    centres = directions(units, "embedding", width, k, fit_rows, count) if k > 1 else np.zeros((1, width))

    cells = store(spark, to_cells(units, centres, threshold, reach), "cells")
    # Tiles hold either residents or visitors; two tiles of visitors have nothing to compare.
    at_home = F.col("home") == F.col("cell")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count_if(at_home) / TILE_ROWS).cast("int").alias("own"),  # a row per centre
                                      F.ceil(F.count_if(~at_home) / TILE_ROWS).cast("int").alias("guest")).where("own > 0")
    salt = F.xxhash64("unit")
    tile = F.when(at_home, F.pmod(salt, F.col("own"))).otherwise(F.col("own") + F.pmod(salt, F.greatest("guest", F.lit(1)))).cast("int")
    last = F.col("own") - 1 + F.when(at_home, F.col("guest")).otherwise(0)
    tiles = (cells.join(F.broadcast(sizes), "cell").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}).drop("own", "guest", "other"))
    links = store(spark, compare_tiles(tiles, width, threshold), "vector-links")

    roots = connected_components(spark, links.select(F.col("unit").alias("a"), F.col("root").alias("b"))).select(F.col("id").alias("unit"), "root")
    of_unit = (units.join(links.groupBy("unit").agg(F.sum("others").alias("others")), "unit", "left").join(roots, "unit", "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("root", "unit").alias("root")))
    named = rows.withColumn("embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding")))
    found = named.join(of_unit, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
