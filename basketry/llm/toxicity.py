"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.labelled import held_out, learning_sample

WORD = re.compile(r"\w+")


def terms(text: str, buckets: int) -> np.ndarray:
    """Hashed terms of a text, each once: its words, and how they begin, which inflected and compound words share."""
    words = set(WORD.findall(text.lower()))
    parts = words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}
    return np.unique(np.fromiter((zlib.crc32(p.encode()) for p in parts), np.int64, len(parts)) % buckets)


@dataclass
class FactorizationMachine:
    """bias + sum of weights + sum over pairs of terms of the products of their factors.

    `slot` gives each hashed term its row in `weights` and `factors`; terms
    that the learning rows don't tell apart share the last row, which is zero.
    """

    slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, hashed: np.ndarray) -> float:
        """Probability of label 1."""
        rows = self.slot[hashed]
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def telling_terms(owner: np.ndarray, flat: np.ndarray, labels: np.ndarray, buckets: int, common: float = 0.05) -> np.ndarray:
    """Terms whose presence changes the share of label 1, by themselves or two together.

    Single terms count from five standard errors on.  Pairs are tried among the terms in at
    least `common` of the rows, as rarer ones seldom meet; there are millions, so a pair must lie eight
    standard errors from the usual share, besides what its terms tell by themselves.
    """
    n = len(labels)
    share = min(max(float(labels.sum()), 0.5) / max(n, 1), 0.999)

    def told(have: np.ndarray, with_1: np.ndarray) -> np.ndarray:
        return np.where(have >= 3, np.abs(with_1 - have * share) / np.sqrt(np.maximum(have * share * (1 - share), 1e-9)), 0)

    have = np.bincount(flat, minlength=buckets).astype(float)
    alone = told(have, np.bincount(flat, weights=labels[owner], minlength=buckets))
    chosen = alone > 5
    often = np.nonzero(have >= max(3, common * n))[0]
    column = np.full(buckets, -1)
    column[often] = np.arange(len(often))
    at = column[flat]
    present = np.zeros((n, len(often)), dtype=bool)
    present[owner[at >= 0], at[at >= 0]] = True
    for start in range(0, len(often), 512):
        part = slice(start, start + 512)
        both = np.zeros((2, len(often[part]), len(often)), dtype=np.float32)
        for first in range(0, n, 1024):
            some, positive = present[first : first + 1024].astype(np.float32), labels[first : first + 1024] > 0
            both[0] += some[:, part].T @ some
            both[1] += some[positive, part].T @ some[positive]
        pair = told(*both)
        pair[np.arange(pair.shape[0]), np.arange(start, start + pair.shape[0])] = 0  # a term with itself
        more = pair > 8 + alone[often[part], None] + alone[None, often]
        chosen[often[part][more.any(axis=1)]] = True
    return np.nonzero(chosen)[0]


def fit(rows: list[np.ndarray], labels: np.ndarray, buckets: int, rank: int = 4, steps: int = 120, seed: int = 7) -> FactorizationMachine:
    """Learn by Adam on the logistic loss, over the terms that tell something about the label."""
    n, positive = len(rows), max(float(labels.sum()), 0.5)
    flat = np.concatenate([*rows, np.zeros(0, np.int64)])
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    share = min(positive / max(n, 1), 0.999)
    best = telling_terms(owner, flat, labels, buckets)
    slot = np.full(buckets, len(best), dtype=np.int32)
    slot[best] = np.arange(len(best))
    at = slot[flat]
    owner, at = owner[at < len(best)], at[at < len(best)]
    m, rng = len(best) + 1, np.random.default_rng(seed)
    state = np.concatenate([np.zeros((m, 1)), rng.normal(0, 0.02, (m, rank))], axis=1)
    state[-1] = 0
    bias, mean, square = float(np.log(share / (1 - share))), np.zeros((m + 1, rank + 1)), np.zeros((m + 1, rank + 1))
    for step in range(1, steps + 1):
        seen = state[at]
        sums = np.stack([np.bincount(owner, weights=seen[:, k], minlength=n) for k in range(rank + 1)], axis=1)
        squares = np.bincount(owner, weights=(seen[:, 1:] ** 2).sum(axis=1), minlength=n)
        raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels
        slopes = np.concatenate([np.ones((len(at), 1)), sums[owner, 1:] - seen[:, 1:]], axis=1) * error[owner, None]
        gradient = np.zeros((m + 1, rank + 1))
        for k in range(rank + 1):
            gradient[:m, k] = np.bincount(at, weights=slopes[:, k], minlength=m)
        gradient[:m] = gradient[:m] / max(n, 1) + 1e-5 * state
        gradient[m, 0] = error.mean() if n else 0
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state -= move[:m]
        state[-1] = 0
        bias -= move[m, 0]
    return FactorizationMachine(slot, state[:, 0].copy(), state[:, 1:].copy(), bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 16_000, buckets: int = 1 << 18) -> FactorizationMachine:
    """Learn from up to `rows` labelled documents that aren't held out; labels.toxic is 0 or 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [terms(t.as_py(), buckets).astype(np.int32) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(hashed, pa.list_(pa.int32())), batch.column(1)], ["terms", "label"])

    found = learning_sample(docs, labels, "toxic", rows).mapInArrow(run, "terms array<int>, label int").toArrow()
    # In a fixed order, as sums of floating-point numbers depend on it.
    sample = sorted(zip((np.asarray(t.values, dtype=np.int64) for t in found["terms"]), found["label"].to_pylist()), key=lambda x: (len(x[0]), x[1], x[0].tobytes()))
    return fit([t for t, _ in sample], np.array([y for _, y in sample], dtype=float), buckets)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """Score every whole text.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, held_out (whether learning leaves that document out),
    score (0 to 1) and predicted (1 from `threshold` on).  Null and empty texts
    have no terms and get the score of the model's bias.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(terms(t.as_py() or "", len(model.slot))) for t in batch.column(1)], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
