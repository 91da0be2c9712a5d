"""Labelled documents to learn a classifier from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents, one in `folds`, that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def learning_labels(labels: DataFrame, label: str) -> DataFrame:
    """(id, label) of all labelled documents that aren't held out.

    Null labels and ids are left out, and a repeated label row counts once.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    return known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id"))).groupBy("id").agg(F.min("label").alias("label"))


def learning_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to `rows` labelled documents that aren't held out.

    The sample goes by a hash of doc_id, so it is the same in each run and has
    all kinds of documents.  It is small enough to be sent to every executor,
    which spares the texts a shuffle.
    """
    few = learning_labels(labels, label).orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(few), F.col("doc_id") == F.col("id")).select("text", "label")
