"""The package's operators, each over its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.byte_encoding import encode_bytes
from basketry.llm.conversations import render_conversations
from basketry.llm.decontamination import find_passages
from basketry.llm.piece_encoding import encode_texts
from basketry.llm.quality import learn_quality, score_quality
from basketry.llm.ranked_search import search_documents
from basketry.llm.secret_scan import RULES, find_secrets
from basketry.llm.simhash import near_duplicates
from basketry.llm.token_counts import count_tokens
from basketry.llm.toxicity import learn_toxicity, score_toxicity
from basketry.llm.vector_dedup import near_vectors


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, source_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, table(spark, source_dir, "labels")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in every document: how many of each kind, all as kind:start:end, and their SHA-256."""
    found, _ = find_secrets(table(spark, source_dir, "documents"), "doc_id")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversations that no longer log continues, rendered for training."""
    return render_conversations(table(spark, source_dir, "conversations"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's pieces, and the digest of the text that they decode to."""
    return encode_texts(table(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), with_ids=False)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, source_dir, "documents"), words=4, distance=4)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places in documents that repeat a benchmark passage, exactly or nearly."""
    return find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, source_dir, "documents")
    return score_quality(docs, learn_quality(docs, table(spark, source_dir, "labels")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(table(spark, source_dir, "embeddings"))


def document_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and the digest of the bytes that they decode to."""
    return encode_bytes(table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), with_ids=False)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=20)
