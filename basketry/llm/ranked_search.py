"""Ranked lexical search: the best documents for each query text, read from lists sorted by impact."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import stored

#: Letters and digits of ASCII in lower case, other ASCII characters as a space; bytes of other characters stay.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text whose terms are counted at a time.
PART = 1 << 20
#: Documents whose lists are searched together.
SHARD = 16_384


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    plain, found, start = text.translate(PLAIN), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + PART)
        end = len(plain) if end < 0 else end
        found.update(plain[start:end].split())
        start = end
    return found


class Lists:
    """For every term of a shard its documents and their impacts, the greatest first."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, known: np.ndarray, k: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Documents, and their scores, that may belong to the k best, given the best scores `known` from elsewhere.

        All lists are read in step, in ever longer blocks.  What has been read of a document is its
        lower bound; each list in which it hasn't appeared may still add the last impact read there, which gives the
        upper bound.  A document is dropped when its upper bound is below the k-th
        best lower bound.  Reading ends when the bounds of all others meet, so
        scores, ties and membership are exact.
        """
        at, ends = self.starts[terms].copy(), self.starts[terms + 1]
        low, seen = np.zeros(self.n_docs, np.int64), np.zeros((self.n_docs, len(terms)), bool)
        alive = np.arange(self.n_docs)
        while True:
            rest = np.zeros(len(terms), np.int64)
            for i, weight in enumerate(weights):
                if at[i] < ends[i]:
                    block = slice(at[i], min(at[i] + step, ends[i]))
                    docs, impacts = self.docs[block], self.impacts[block]
                    low[docs] += weight * impacts
                    seen[docs, i] = True
                    at[i] = block.stop
                    rest[i] = weight * impacts[-1] if at[i] < ends[i] else 0
            high = low[alive] + rest.sum()
            for i in np.nonzero(rest)[0]:
                high -= seen[alive, i] * rest[i]
            best = np.concatenate([known, low[alive]])
            least = max(1, int(np.partition(best, -k)[-k])) if len(best) >= k else 1
            alive, high = alive[high >= least], high[high >= least]
            if (high == low[alive]).all():
                return alive, high
            step *= 2


def query_blocks(queries: DataFrame, block_characters: int) -> Iterator[list[tuple]]:
    """Distinct (item_id, terms) of the queries, in blocks of bounded size."""
    block, held = [], 0
    for row in queries.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], count_terms(row["text"].encode())))
        held += len(row["text"])
        if held >= block_characters:
            yield block
            block, held = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, block_characters: int = 4_000_000) -> DataFrame:
    """The `k` best documents for each query text.

    `docs` needs doc_id (a whole number) and text, `queries` item_id and text; other columns are
    ignored.  Returns item_id, rank (from 1), doc_id and score for scores above
    0; equal scores go by ascending doc_id.  Null texts have no terms; rows
    without doc_id are left out.  Equal query rows count once, and different
    texts of one item_id are ranked each by itself.  A repeated doc_id takes a rank for each row.

    A term in df of N documents weighs floor(1000 ln((2N + 2) / (2df + 1))).  Its impact in a
    document of n terms that has it tf times is 10^9 tf div (1000 tf + 12 m), with m = 75 + 25 n / (mean n),
    so it grows with tf up to a limit, and more slowly in long texts.  A score is the sum of weight times impact over
    the query's terms, repeats included, all in whole numbers.

    Documents are searched in shards, each with its own lists, and a task carries its best scores from shard to
    shard; k rows for each query and task are compared at the end.  Queries are taken in
    blocks of about `block_characters`, so there may be any number.
    """
    spark = docs.sparkSession
    found = None
    for block in query_blocks(queries, block_characters):
        part = _search_block(docs, [(i, t) for i, t in block if t], queries.schema["item_id"], k)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return found


def _search_block(docs: DataFrame, block: list[tuple], item_field, k: int) -> DataFrame:
    spark = docs.sparkSession
    names = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
    vocabulary = spark.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = vocabulary.value
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                counts = count_terms(text.as_py() or b"")
                known = [(ids[t], n) for t, n in counts.items() if t in ids]
                sizes.append(counts.total())
                terms.append([t for t, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "times"])

    plain = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = stored(plain.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"), "query-terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each term of this block of queries.
    weights = np.zeros(len(names), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    items = [(np.array([names[t] for t in terms]), np.array(list(terms.values()), np.int64)) for _, terms in block]
    search = spark.sparkContext.broadcast([(terms, weights[terms] * times) for terms, times in items])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(search.value)
        for shard in _shards(batches):
            ids, n, sizes = shard["doc_id"].to_numpy(), shard["n"].to_numpy(), shard["terms"].combine_chunks().value_lengths().to_numpy()
            terms, times = (shard[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            length = 75 + 25 * n * n_docs // n_terms
            impacts = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
            lists = Lists(terms, np.repeat(np.arange(len(ids)), sizes), impacts, len(weights), len(ids))
            for i, (own, weight) in enumerate(search.value):
                at, scores = lists.search(own, weight, best[i][1], k)
                named, scores = np.concatenate([best[i][0], ids[at]]), np.concatenate([best[i][1], scores])
                first = np.lexsort((named, -scores))[:k]
                best[i] = named[first], scores[first]
        item = np.repeat(np.arange(len(best)), [len(x) for x, _ in best])
        if len(item):
            yield pa.RecordBatch.from_arrays([pa.array(item), *[pa.array(np.concatenate(c)) for c in zip(*best)]], ["item", "doc_id", "score"])

    ranked = counted.mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, item_id {item_field.dataType.simpleString()}")
    return top.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD):
            held.append(batch.slice(start, SHARD))
            if sum(b.num_rows for b in held) >= SHARD:
                yield pa.Table.from_batches(held)
                held = []
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
