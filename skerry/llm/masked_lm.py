"""Masked pseudo-likelihood: how well each word fits between its neighbours.

Words fall into classes, whose number grows with the texts: frequent words have their
own, others share one by their ending. A window network, trained in numpy on all
partitions and averaged, predicts each word's class from both sides; the word's count in
all texts gives its share of the class. The sum of the conditional log-probabilities
scores a text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.batches import add_columns, as_bytes, grouped, store, without
from skerry.llm.window_network import WindowNetwork, windows

VOCABULARY = 100_000  # words whose counts are sent to the executors; the others' are joined
ROUNDS = 3  # training passes, which share the words of all texts
SLICE = 32_768  # parameters that are averaged together
COPY_WORDS = 4  # words that a copy of the network sees per parameter, at least


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:])


@dataclass(frozen=True)
class Classes:
    """``groups`` groups of as many classes; the first ``own`` are single frequent words."""
    groups: int

    @classmethod
    def for_words(cls, total: int) -> Classes:
        """About as many classes as the square root of the number of words."""
        return cls(max(12, math.ceil(total**0.25)))

    @property
    def size(self) -> int:
        return self.groups**2

    @property
    def own(self) -> int:
        return self.size * 3 // 4

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.size)

    def shared(self, word_ending: int | Column) -> int | Column:
        return self.own + word_ending % (self.size - self.own)

    def network(self, flat: np.ndarray | None = None) -> WindowNetwork:
        return WindowNetwork(self.size, flat=flat, groups=self.groups)


class WordTable(dict):
    """Numbers of the frequent words, in order; any other word gets that of its class,
    counted from the end of the frequent words."""

    def __init__(self, classes: Classes, counts: dict[bytes, int], totals: dict[int, int]):
        """``counts``: the most frequent words, in order; ``totals``: the occurrences of
        all words of each shared class."""
        super().__init__(zip(counts, range(len(counts))))
        self.kinds, self.frequent = classes, len(counts)
        own = [i if i < classes.own else classes.shared(ending(w)) for w, i in self.items()]
        self.classes = np.array([*own, *range(classes.size)], classes.dtype)
        shares = np.zeros(classes.size)
        shares[list(totals)] = -np.log(list(totals.values()))
        # Log-probability within the class; a word without a number of its own lacks its count.
        self.logs = shares[self.classes]
        self.logs[classes.own:self.frequent] += np.log(list(counts.values())[classes.own:])

    def __missing__(self, word: bytes) -> int:
        return self.frequent + self.kinds.shared(ending(word))

    def lookup(self, words: list[bytes]) -> tuple[bytes, float, list[bytes]]:
        """The classes, the sum of the logs, and the words whose own count it still lacks."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return (self.classes[numbers].tobytes(), float(self.logs[numbers].sum()),
                [words[i] for i in np.flatnonzero(numbers >= self.frequent).tolist()])


def count_words(df: DataFrame, spark: SparkSession) -> DataFrame:
    """``word, ending, n`` of every word of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in as_bytes(batch.column(0)):
                counts.update(split_words(text))
            words = list(counts)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([ending(w) for w in words], pa.int64()),
                                              pa.array([counts[w] for w in words], pa.int64())], ["word", "ending", "n"])

    return store(spark, df.select("text").mapInArrow(run, "word binary, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")), "words")


def word_table(counted: DataFrame) -> tuple[Classes, dict[bytes, int], dict[int, int]]:
    """The arguments of ``WordTable`` for these counts."""
    classes = Classes.for_words(counted.agg(F.sum("n")).first()[0] or 0)
    top = {bytes(r["word"]): r["n"] for r in counted.orderBy(F.desc("n"), "word").limit(max(VOCABULARY, classes.own)).collect()}
    totals = {r["class"]: r["n"] for r in counted.groupBy(classes.shared(F.col("ending")).alias("class")).agg(F.sum("n").alias("n")).collect()}
    for word in list(top)[:classes.own]:
        totals[classes.shared(ending(word))] -= top[word]
    return classes, top, {c: n for c, n in totals.items() if n}


def places_of(turn: int) -> slice:
    """The places that a round trains on: every word belongs to one round."""
    return slice(turn, None, ROUNDS)


def copies(kinds: Classes, cores: int) -> int:
    """How many copies of the network are trained at once: one per core, and more only as
    the texts grow faster than the network. So the copies that are sent to be averaged
    stay small beside the texts."""
    words = kinds.size**2  # the classes follow the square root of the words
    return max(cores, words // (COPY_WORDS * kinds.network().flat.size))


def descend(flat: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
    """Moves the parameters against their slope, less where slopes were steep before.
    ``square`` sums the squared slopes. A slice at a time stays in the processor's cache."""
    for at in range(0, len(flat), SLICE):
        part = slice(at, at + SLICE)
        power = slope[part] * slope[part]
        square[part] += power
        step = np.divide(slope[part], np.sqrt(square[part], out=power), out=power)
        step *= np.float32(0.1)
        flat[part] -= step


def train(classes: DataFrame, kinds: Classes) -> np.ndarray:
    """The network's parameters, from rounds in which every task trains a copy on
    its texts and the copies are averaged by the words they have seen."""
    spark, flat = classes.sparkSession, kinds.network().flat
    texts = classes.select("classes").coalesce(copies(kinds, spark.sparkContext.defaultParallelism))
    batch_size = max(512, kinds.size)  # an update costs as much as there are classes
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen = kinds.network(sent.value.copy()), 0
            square = np.full(len(network.flat), 1e-6, np.float32)
            for batch in batches:
                for group in grouped(as_bytes(batch.column(0)), 1_000_000):
                    around, target = windows([np.frombuffer(t, kinds.dtype) for t in group], kinds.size)
                    around, target = around[places_of(turn)], target[places_of(turn)]
                    mixed = np.random.default_rng(turn).permutation(len(target))
                    for at in range(0, len(mixed), batch_size):
                        part = mixed[at:at + batch_size]
                        slope = network.gradient(around[part], target[part])
                        descend(network.flat, square, slope)
                    seen += len(target)
            if seen:
                for at in range(0, len(network.flat), SLICE):
                    found = network.flat[at:at + SLICE].astype("<f4").tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([seen], pa.int64()), pa.array([found], pa.binary())], ["at", "seen", "found"])

        def average(table: pa.Table) -> pa.Table:
            seen = table.column("seen").to_pylist()
            total = sum(np.frombuffer(f.as_py(), "<f4").astype(float) * n for f, n in zip(table.column("found"), seen))
            return pa.table({"at": table.column("at")[:1], "means": pa.array([(total / sum(seen)).astype("<f4").tobytes()], pa.binary())})

        means = texts.mapInArrow(run, "at long, seen long, found binary").groupBy("at").applyInArrow(
            average, "at long, means binary").collect()
        if means:
            flat = np.frombuffer(b"".join(bytes(r["means"]) for r in sorted(means, key=lambda r: r["at"])), "<f4")
    return flat


def score_texts(spark: SparkSession, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) with ``n_words``, ``log_probability`` (the sum over
    the whole text) and ``mean_log_probability`` under a model of all its texts.

    A null text and one without words score 0 with a null mean. An empty table gives
    no rows. Columns with a result's name are replaced; repeated rows stay and count."""
    counted = count_words(df, spark)
    table = word_table(counted)
    kinds, counts = table[0], spark.sparkContext.broadcast(table)
    opened: list = []

    def classify(texts: pa.Array) -> list[pa.Array]:
        if not opened:
            opened.append(WordTable(*counts.value))
        found = [opened[0].lookup(split_words(t)) for t in as_bytes(texts)]
        return [pa.array([c for c, _, _ in found], pa.binary()), pa.array([float(s) for _, s, _ in found], pa.float64()),
                pa.array([r for _, _, r in found], pa.list_(pa.binary()))]

    fields = [T.StructField("classes", T.BinaryType()), T.StructField("within", T.DoubleType()), T.StructField("_rare", T.ArrayType(T.BinaryType()))]
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    classes = store(spark, add_columns(numbered, fields, ["text"], classify, None if keep is None else [*keep, "_row"]), "word-classes")
    network = spark.sparkContext.broadcast(train(classes, kinds))
    # The logs of the counts that were not sent; that of a single occurrence is 0.
    rare = classes.select("_row", F.explode("_rare").alias("word")).join(counted.where("n > 1"), "word").groupBy("_row").agg(F.sum(F.log("n")).alias("_logs"))

    def score(found: pa.Array, within: pa.Array) -> list[pa.Array]:
        model, sums, sizes = kinds.network(network.value), [], []
        for group in grouped(as_bytes(found), 1_000_000):
            texts = [np.frombuffer(t, kinds.dtype) for t in group]
            total = np.concatenate([[0.0], np.cumsum(model.log_probabilities(*windows(texts, kinds.size)), dtype=np.float64)])
            ends = np.cumsum([0, *map(len, texts)])
            sums += (total[ends[1:]] - total[ends[:-1]]).tolist()
            sizes += [len(t) for t in texts]
        return [pa.array(sizes, pa.int64()), pa.array([a + b for a, b in zip(sums, within.to_pylist())], pa.float64())]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("log_probability", T.DoubleType())]
    kept = [c for c in classes.columns if c not in ("classes", "within", "_rare")]
    scored = without(add_columns(classes, fields, ["classes", "within"], score, kept), ["mean_log_probability"]).join(rare, "_row", "left")
    total = F.col("log_probability") + F.coalesce("_logs", F.lit(0.0))
    return scored.withColumn("log_probability", total).withColumn(
        "mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))).drop("_row", "_logs")
