"""How far the sources of each language differ in their use of words.

Every source gets a smoothed probability per term, in billionths, which depends on the
term's count there alone. The terms of one count in one source are therefore held as
one bitmap. Where the bitmaps of two sources overlap, the population count says how
many terms have this pair of counts, and each such cell needs one evaluation of the
divergence. Terms that a source lacks are the complement and need no bitmap."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.llm.batches import store

MIN_DOCUMENTS = 10
TOP_TERMS = 10
HELD_TERMS = 400_000  # distinct terms that a task holds before it passes their counts on
SLAB_CELLS = 100_000  # about as many (source, term) pairs are compared in one task
TILE = 1024  # bitmaps compared at a time

# ASCII letters in lower case; every other ASCII byte separates terms.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term. Each
    source also has a row with an empty term, so that one without terms is known.
    Rows of one term may repeat and add up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = defaultdict(Counter), defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in seen.items():
                terms, size = list(counts), len(counts) + 1
                within = found[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size),
                    pa.array([b"", *terms], pa.binary()), pa.array([0, *counts.values()], pa.int64()),
                    pa.array([0, *(within[t] for t in terms)], pa.int64())], ["lang", "source", "term", "n", "docs"])
            seen.clear()
            found.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                group = batch["lang"][i].as_py(), batch["source"][i].as_py()
                terms = batch["text"][i].as_py().translate(TERM_BYTES).split()
                seen[group].update(terms)
                found[group].update(set(terms))
                if i % 256 == 0 and sum(map(len, seen.values())) > HELD_TERMS:
                    yield from passed_on()
        yield from passed_on()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long").withColumn("term", F.col("term").cast("string"))


def billionths(count: str, total: str) -> Column:
    """The smoothed share of a term with this count; null without any terms."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(19,0))) "
                  f"DIV NULLIF(CAST({total} + 2 * terms AS DECIMAL(19,0)), 0)")


def apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def joint_cells(levels: DataFrame) -> DataFrame:
    """``lang, source, other, value``: the divergence over the terms that both sources
    have, less what the same terms give if either source lacked them."""
    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def run(slab: pa.Table) -> pa.Table:
        names = slab["source"].combine_chunks().dictionary_encode()
        order = np.argsort(slab["word"].to_numpy(), kind="stable")
        word, bits, p, zero = (slab[c].to_numpy()[order] for c in ("word", "bits", "p", "p_zero"))
        source, bits = names.indices.to_numpy()[order], bits.view(np.uint64)
        sums = np.zeros((len(names.dictionary),) * 2, np.int64)
        for begin, end in zip(starts := np.unique(word, return_index=True)[1], [*starts[1:], len(word)]):
            for i in range(begin, end, TILE):
                for j in range(begin, end, TILE):
                    shared = np.bitwise_count(bits[i:min(i + TILE, end), None] & bits[None, j:min(j + TILE, end)])
                    a, b = np.nonzero(shared)
                    terms, a, b = shared[a, b].astype(np.int64), a + i, b + j
                    value = gap(p[a], p[b]) - gap(p[a], zero[b]) - gap(zero[a], p[b]) + gap(zero[a], zero[b])
                    np.add.at(sums, (source[a], source[b]), terms * value)
        a, b = np.nonzero(sums)
        return pa.table({"lang": pa.repeat(slab["lang"][0], len(a)), "source": names.dictionary.take(a),
                         "other": names.dictionary.take(b), "value": sums[a, b]})

    return levels.groupBy("lang", "band", "slab").applyInArrow(run, "lang string, source string, other string, value long")


def audit_sources(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from every other
    source of its language (part ``pair``), and the ``top`` terms that it uses more than
    its language does (part ``term``).

    Terms are runs of letters and non-ASCII characters. Those in fewer than
    ``min_documents`` documents of a language are left out. Null values of ``lang``,
    ``source`` and ``text`` count as empty; repeated rows count each time. A source
    without terms is compared as well; in a language without terms all values are 0. An
    empty table gives no rows. Ties go by the item's bytes; other columns play no part."""
    counts = store(spark, count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    sources = counts.where("term = ''").select("lang", "source")
    common = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    common = store(spark, common.drop("docs"), "common-terms")

    # Terms of similar frequency share a bitmap word, so that a word has few counts.
    slabs = 1 + common.count() * sources.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0] // SLAB_CELLS
    banded = common.withColumns({"band": F.floor(F.log2("lang_n")).cast("int"), "slab": F.pmod(F.xxhash64("term"), F.lit(slabs)).cast("int")})
    place = F.row_number().over(Window.partitionBy("lang", "band", "slab").orderBy(F.desc("lang_n"), "term")) - 1
    placed = banded.withColumn("place", place)
    kept = store(spark, counts.where("term <> ''").drop("docs").join(placed, ["lang", "term"]), "kept-terms")

    of_lang = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    shares = sources.join(of_lang, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
    shares = store(spark, shares.withColumn("p_zero", billionths("0", "total")), "shares")

    sized = shares.select("lang", "source", "terms", "total", "p_zero")
    levels = (kept.groupBy("lang", "band", "slab", F.expr("place DIV 64").alias("word"), "source", "n")
              .agg(F.bit_or(F.expr("SHIFTLEFT(1L, place % 64)")).alias("bits"))
              .join(sized, ["lang", "source"]).withColumn("p", billionths("n", "total")))
    both = joint_cells(levels.select("lang", "band", "slab", "word", "source", "p", "p_zero", "bits"))

    others = shares.select("lang", F.col("source").alias("other"), F.col("p_zero").alias("q_zero"))
    differ = F.col("source") != F.col("other")
    neither = sized.join(others, "lang").where(differ).select(
        "lang", "source", "other", F.coalesce(F.col("terms") * apart("p_zero", "q_zero"), F.lit(0)).alias("value"))
    by_count = kept.groupBy("lang", "source", "n").agg(F.count("*").alias("held")).join(sized, ["lang", "source"]).withColumn("p", billionths("n", "total"))
    one = by_count.join(others, "lang").where(differ).groupBy("lang", "source", "other").agg(
        F.sum(F.col("held") * (apart("p", "q_zero") - apart("p_zero", "q_zero"))).alias("value"))
    turned = one.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    pairs = (neither.unionByName(one).unionByName(turned).unionByName(both.where(differ))
             .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value")))

    used = kept.join(shares, ["lang", "source"]).withColumns({"p": billionths("n", "total"), "q": billionths("lang_n", "lang_total")})
    marked = used.where("p > q").select("lang", "source", F.col("term").alias("item"), apart("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .unionByName(marked.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(columns)))
