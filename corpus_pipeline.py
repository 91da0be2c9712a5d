"""Corpus pipeline: from raw documents to encoded training texts.

Each stage takes (spark, docs, source_dir) and gets all that the one before it
kept; its result is written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import find_passages
from basketry.llm.piece_encoding import encode_texts
from basketry.llm.quality import learn_quality, quality_score
from basketry.llm.queries import table, tokenizer_path
from basketry.llm.secret_scan import find_secrets, masked
from basketry.llm.simhash import near_duplicates
from basketry.operators.joins import held_whole
from basketry.sources.scratch import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the quality model rejects."""
    model = learn_quality(docs, table(spark, source_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, or any where none has one.

    Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    near = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words=4, distance=4)
    groups = stored(near.select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return _without(rows, groups.select("_row").join(first, "_row", "left_anti"), "_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage, exactly or nearly."""
    named = _with_hash(docs)
    found = find_passages(named.select(F.col("_text").alias("doc_id"), "text"), table(spark, source_dir, "benchmark"))
    return _without(named, found.select(F.col("doc_id").alias("_text")).distinct(), "_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and bring n_chars, where there is one, up to date.

    Only texts that hold secrets are moved to their spans; all others stay where they are.
    """
    named = _with_hash(docs)
    found, _ = find_secrets(named, "_text")
    spans = stored(found.where("size(spans) > 0").groupBy("_text").agg(F.first("spans").alias("_spans")), "masks")
    text = masked(F.col("text"), F.col("_spans"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    telling = _few(spans.select("_text"))
    joined = named.join(telling, "_text", "left_semi").join(spans, "_text")
    mended = joined.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])
    return named.join(telling, "_text", "left_anti").select(docs.columns).unionByName(mended)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts: doc_id, number of ids, the ids, and digests of the ids and of the decoded text."""
    return encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))


def _with_hash(docs: DataFrame) -> DataFrame:
    """Add _text, which names the text where doc_id may be null or repeated."""
    return docs.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))


def _few(keys: DataFrame) -> DataFrame:
    """Stored keys, held whole by every executor up to two million, so that texts needn't be moved to them."""
    return held_whole(keys, 2_000_000)


def _without(docs: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Leave out the rows whose `key` is in `gone`."""
    return docs.join(_few(stored(gone, "left-out")), key, "left_anti").drop(key)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded texts."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
