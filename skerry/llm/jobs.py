"""The operators applied to a folder of tables: functions of (spark, base).

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` marks some
documents as toxic; ``embeddings`` has ``vec_id`` and ``embedding``. Every job reads whole
tables. Jobs on documents return one row per document or piece, with short digests in
place of texts and id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm import divergence, jaccard_join, line_dedup, masked_lm, packing, personal_data, quality_rules, sentencepiece, token_counts, toxicity, vector_dedup
from skerry.llm.batches import tokenizer_file
from skerry.sources.tables import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents", ["doc_id", "text"])


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: where each piece went."""
    return packing.pack(spark, documents(spark, base), tokenizer_file("byte_bpe_50k.json"), keep=["doc_id"])


def sentencepiece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece.encode(documents(spark, base), model, keep=["doc_id"])
    decoded = sentencepiece.decode(encoded, model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(documents(spark, base), tokenizer_file("word_bpe_49k.json"), keep=["doc_id"])


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected toxicity grade of each document, by a model fitted on the labels."""
    docs = documents(spark, base)
    model = toxicity.train_from_labels(docs, read_table(spark, base, "labels", ["doc_id", "toxic"]))
    return toxicity.score_severity(docs, model, keep=["doc_id"])


def documents_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each document's line counts and the digest of its text without common lines."""
    kept = line_dedup.drop_common_lines(spark, documents(spark, base), keep=["doc_id"])
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(documents(spark, base)).drop("text")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(spark, documents(spark, base))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = documents(spark, base)
    found = personal_data.find_spans(docs, personal_data.fit_spans(docs))
    counts = [personal_data.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("base_spans"), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document under a model of all documents."""
    return masked_lm.score_texts(spark, documents(spark, base), keep=["doc_id"])


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.audit_sources(spark, read_table(spark, base, "documents", ["lang", "source", "text"]))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to."""
    return vector_dedup.near_duplicate_vectors(spark, read_table(spark, base, "embeddings", ["vec_id", "embedding"]))
