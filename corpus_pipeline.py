"""From raw documents to packed training sequences, in five stages.

Toxic documents go, lines that many documents share are removed, one document of each
group of near-duplicates stays, personal data is replaced by its kind, and what is left
is packed into sequences. Each stage takes (spark, docs, base) and works on all that
the stage before it kept; all but the last return the columns of ``docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm import jaccard_join, line_dedup, packing, personal_data, toxicity
from skerry.llm.batches import store, tokenizer_file
from skerry.sources.tables import read_table


def with_sizes(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` following the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select([F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Removes the documents that the severity model calls toxic."""
    model = toxicity.train_from_labels(docs, read_table(spark, base, "labels", ["doc_id", "toxic"]))
    sent = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.lower() in ("severity", "toxic")})
    kept = toxicity.score_severity(sent, model).where("not toxic").drop("severity", "toxic")
    return kept.withColumnsRenamed({f"_own_{c}": c for c in docs.columns}).select([F.col(f"`{c}`") for c in docs.columns])


def drop_common_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Removes the lines that ten documents or more share."""
    sent = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.lower() in ("n_lines", "n_dropped")})
    fewer = line_dedup.drop_common_lines(spark, sent).drop("n_lines", "n_dropped")
    return with_sizes(fewer.withColumnsRenamed({f"_own_{c}": c for c in docs.columns}), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates. Rows of
    one id stay or go together; rows without an id stay."""
    groups = jaccard_join.near_duplicates(spark, docs)
    copies = store(spark, groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return jaccard_join.with_ids(docs, copies, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data by its kind."""
    sent = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.lower() in ("spans", "base_spans", "_plain")})
    clean = personal_data.redact(sent, personal_data.fit_spans(docs))
    return with_sizes(clean.withColumnsRenamed({f"_own_{c}": c for c in docs.columns}), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens."""
    return packing.pack(spark, docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, base), f"stage-{name}")
    return docs
