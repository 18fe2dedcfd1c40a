"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Two texts whose shingle sets have a Jaccard similarity of 0.8 share a shingle among
the first fifth of each set, in any order common to all texts. Ordering by document
frequency keeps widespread passages out of these prefixes. Texts with the same size
and prefix form one group and are filtered as one; members are verified on their
whole texts.

Links are found in two steps, so that large families of copies don't yield all their
pairs. Each group is first verified against one partner. Then only pairs that share
a prefix shingle across the components found so far are left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.batches import as_bytes, grouped, store
from skerry.llm.components import connected_components
from skerry.llm.shingles import mix, shingle_sets

PERCENT = 80
FREQUENT_FROM = 16  # documents from which a shingle moves to the end of the order
FREQUENT_MOST = 1_000_000  # frequent shingles that are sent to the executors
BROADCAST_IDS = 2_000_000  # ids that may be sent to the executors for a join
GROUP = 2_000_000  # bytes of text that are turned into shingles at a time
LOW_BITS = 24
SKETCH_BITS = 1024  # length of the parity sketches that bound how far two sets differ


def with_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Joins long rows with a table of ids on ``doc_id``. The ids travel if they are
    few enough to be sent everywhere, else both sides are shuffled."""
    few = len(ids.limit(BROADCAST_IDS + 1).select(F.lit(1)).groupBy().count().where(F.col("count") > BROADCAST_IDS).take(1)) == 0
    return df.join(F.broadcast(ids) if few else ids, "doc_id", how)


def bucket_bits(df: DataFrame) -> int:
    """Hash ranges grow with the input, so that each stays small."""
    return max(6, (16 * df.rdd.getNumPartitions()).bit_length())


def by_range(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted hashes: the ranges that occur, and where each begins and ends."""
    ranges = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    found, begin = np.unique(ranges, return_index=True)
    return found, begin, np.append(begin[1:], len(hashes))


def frequent_shingles(df: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles found in many documents, as sorted hash beginnings with counts.

    All shingles are counted, packed into arrays by hash range. Only their order in
    prefixes depends on the counts, never a result."""
    bits = bucket_bits(df)
    shift = np.uint64(64 - bits - LOW_BITS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in grouped(as_bytes(batch.column(0)), GROUP):
                hashes, counts = np.unique(np.concatenate(shingle_sets(texts)) >> shift, return_counts=True)
                low = ((hashes & np.uint64(2**LOW_BITS - 1)) << np.uint64(8) | np.minimum(counts, 255).astype(np.uint64)).astype("<u4")
                found, begin, end = by_range(hashes << shift, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array([low[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())], ["range", "packed"])

    def count(table: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), "<u4")
        low, place = np.unique(packed >> 8, return_inverse=True)
        counts = np.bincount(place, packed & 255)
        often = counts >= FREQUENT_FROM
        keys = low[often].astype(np.int64) + (table.column("range")[0].as_py() << LOW_BITS)
        return pa.table({"key": pa.array(keys), "n": pa.array(counts[often].astype(np.int64))})

    counted = df.select("text").mapInArrow(pack, "range long, packed binary").groupBy("range").applyInArrow(count, "key long, n long")
    top = counted.orderBy(F.desc("n"), "key").limit(FREQUENT_MOST).toArrow()
    keys, counts = top.column("key").to_numpy(), top.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order], int(shift)


def prefix_length(size: int) -> int:
    return size - (-(-PERCENT * size // 100)) + 1


def parity_sketch(mixed: np.ndarray) -> bytes:
    """For each of some bits, whether an odd number of the set's hashes fall on it. Hashes
    that two sets share cancel out, so their sketches differ in at most as many bits as
    the sets differ in members."""
    at = (mixed & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def prefixes(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a checksum of the set (``low, high``), its ``prefix`` and
    its parity ``sketch``."""
    keys, counts, shift = frequent_shingles(df)
    sent = df.sparkSession.sparkContext.broadcast((keys, counts))

    def prefix(hashes: np.ndarray) -> bytes:
        keys, counts = sent.value
        if len(keys):
            own = (hashes >> np.uint64(shift)).astype(np.int64)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hashes = hashes[np.argsort(np.where(keys[at] == own, counts[at], 0), kind="stable")]
        return hashes[:prefix_length(len(hashes))].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (s for texts in grouped(as_bytes(batch.column(1)), GROUP) for s in shingle_sets(texts))
            size, low, high, first, sketch = [], [], [], [], []
            for hashes in sets:
                mixed = mix(hashes + np.uint64(7))
                size.append(len(hashes))
                low.append(mixed.sum(dtype=np.uint64))
                high.append(np.bitwise_xor.reduce(mixed, initial=np.uint64(0)))
                first.append(prefix(hashes) if len(hashes) else b"")
                sketch.append(parity_sketch(mixed))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
                 pa.array(np.array(high, np.uint64).view(np.int64)), pa.array(first, pa.binary()),
                 pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "prefix", "sketch"])

    return df.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, low long, high long, prefix binary, sketch binary")


def shared_prefix_shingles(groups: DataFrame, bits: int) -> DataFrame:
    """``token, id, n, at, pivot``: each prefix shingle that several groups share, with
    its groups, its place in their prefixes and the group where that place comes first.
    This pivot has the fewest shingles of its own and so is most like the others."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("prefix").to_pylist()
            tokens = np.frombuffer(b"".join(raw), "<u8")
            times = np.array([len(r) // 8 for r in raw], np.int64)
            rows = np.repeat(np.arange(len(raw)), times)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
            order = np.argsort(tokens, kind="stable")
            tokens, rows, places = tokens[order], rows[order], places[order]
            ids, sizes = batch.column("id").to_numpy()[rows], batch.column("n").to_numpy()[rows]
            found, begin, end = by_range(tokens, bits)
            cuts = list(zip(begin.tolist(), end.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *(pa.array([c[a:b].tobytes() for a, b in cuts], pa.binary())
                                    for c in (tokens, ids.astype("<i8"), sizes.astype("<i4"), places.astype("<i4")))],
                ["range", "tokens", "ids", "sizes", "places"])

    def share(table: pa.Table) -> pa.Table:
        kinds = {"tokens": "<u8", "ids": "<i8", "sizes": "<i4", "places": "<i4"}
        tokens, ids, sizes, places = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items())
        order = np.lexsort((ids, places, tokens))
        tokens, ids, sizes, places = tokens[order], ids[order], sizes[order], places[order]
        _, begin, times = np.unique(tokens, return_index=True, return_counts=True)
        pivot, many = np.repeat(ids[begin], times), np.repeat(times > 1, times)
        return pa.table({"token": tokens[many].view(np.int64), "id": ids[many], "n": sizes[many].astype(np.int64),
                         "at": places[many].astype(np.int64), "pivot": pivot[many]})

    packed = groups.select("id", "n", "prefix").mapInArrow(pack, "range long, tokens binary, ids binary, sizes binary, places binary")
    return packed.groupBy("range").applyInArrow(share, "token long, id long, n long, at long, pivot long")


def least_overlap(n_a, n_b):
    """Shingles that two sets of these sizes must have in common to link."""
    return -(-PERCENT * (n_a + n_b) // (100 + PERCENT))


def crossing_pairs(shared: DataFrame, bits: int) -> DataFrame:
    """``a, b``: the pairs of groups from different components that may link.

    Before the first shingle that two prefixes share, neither set has any of the other.
    So that shingle must come early enough in both to leave room for the overlap."""
    def pairs(table: pa.Table) -> pa.Table:
        token, ids, size, at, root = (table.column(c).to_numpy() for c in ("token", "id", "n", "at", "root"))
        order = np.lexsort((size, token))
        token, ids, size, at, root = token[order], ids[order], size[order], at[order], root[order]
        ends = np.searchsorted(token, token, side="right")
        found, held = [np.empty((0, 2), np.int64)], 0
        for i in range(len(ids)):
            # Larger groups of the same shingle, up to the greatest size that can link.
            stop = i + 1 + int(np.searchsorted(size[i + 1:ends[i]], size[i] * 100 // PERCENT, side="right"))
            rest = slice(i + 1, stop)
            need = least_overlap(size[i], size[rest])
            other = ids[rest][(root[rest] != root[i]) & (size[i] - at[i] >= need) & (size[rest] - at[rest] >= need)]
            if len(other):
                found.append(np.column_stack([np.minimum(other, ids[i]), np.maximum(other, ids[i])]))
                held += len(other)
                if held > 2_000_000:
                    found, held = [np.unique(np.concatenate(found), axis=0)], 0
        rows = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": rows[:, 0], "b": rows[:, 1]})

    ranged = shared.withColumn("range", F.shiftrightunsigned("token", 64 - bits))
    return ranged.groupBy("range").applyInArrow(pairs, "a long, b long").distinct()


def with_possible_overlap(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose prefixes and sketches leave room for enough overlap.

    What one set has in the prefix that ends first and the other prefix lacks, the other
    set lacks too. The bits in which the sketches differ count members that only one set
    has. Both bound the overlap of the sets, so no link is lost."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            common = np.array([len(np.intersect1d(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), assume_unique=True))
                               for x, y in zip(batch.column("p_a").to_pylist(), batch.column("p_b").to_pylist())], np.int64)
            larger = np.maximum(n_a, n_b)
            s_a, s_b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8) for c in ("s_a", "s_b"))
            apart = np.bitwise_count(s_a ^ s_b).sum(axis=1, dtype=np.int64)
            need = least_overlap(n_a, n_b)
            possible = (larger - prefix_length(larger) + common >= need) & (n_a + n_b - apart >= 2 * need)
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    left, right = (groups.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("prefix").alias(f"p_{s}"),
                                 F.col("sketch").alias(f"s_{s}")) for s in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "p_a", "p_b", "s_a", "s_b")
            .mapInArrow(run, "a long, b long"))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, at = [], 0
            a, b = as_bytes(batch.column(2)), as_bytes(batch.column(3))
            for both in grouped([x + b"\0" + y for x, y in zip(a, b)], GROUP):
                part = slice(at, at + len(both))
                at += len(both)
                for x, y in zip(shingle_sets(a[part]), shingle_sets(b[part])):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(common > 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def near_duplicates(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``df``.

    Texts link if the Jaccard similarity of their five-word shingles is 0.8 or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to. A text with fewer
    words is one shingle. A null text and one without words have none and stay alone,
    as do rows without a ``doc_id``, whose component is null. Repeated rows are copies
    of each other. An empty table gives no rows."""
    df = df.select("doc_id", "text")
    bits = bucket_bits(df)
    sets = store(spark, prefixes(df), "prefixes")
    # Equal sets have the same size and prefix: one group, named by its smallest id.
    # Other groups with equal sizes and prefixes meet in their shingles' lists below.
    same = ["n_shingles", "low", "high"]
    groups = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"))
    shared = store(spark, shared_prefix_shingles(groups.withColumnRenamed("n_shingles", "n"), bits), "shared-shingles")
    near = store(spark, with_ids(df, shared.select(F.col("id").alias("doc_id")).distinct()), "near-texts")
    # One partner for each group: the pivot of most of its shingles' lists.
    partners = (shared.where("id <> pivot").groupBy("id", "pivot").count().groupBy("id")
                .agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("a")).select("a", F.col("id").alias("b")))
    links = store(spark, verified(partners, near), "links")
    roots = connected_components(spark, links)
    rooted = shared.join(roots, "id", "left").select("token", "id", "n", "at", F.coalesce("root", "id").alias("root"))
    mixed = rooted.groupBy("token").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("token")
    pairs = crossing_pairs(rooted.join(mixed, "token", "left_semi"), bits)
    more = store(spark, verified(with_possible_overlap(pairs, groups), near), "links")
    final = connected_components(spark, links.unionByName(more))
    named = groups.select(*same, "id").join(final, "id", "left").select(*same, F.coalesce("root", "id").alias("root"))
    return (sets.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))
