"""Document quality by Bradley-Terry ranking of preference pairs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from basketry.llm.labelled import held_out, learning_labels
from basketry.sources.scratch import stored

SIGNS = re.compile(r"[^\w\s]")
ENDS = (".", "!", "?", ":", '"')


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def features(text: str) -> list[float]:
    """What marks prose off from shouting, lists, repetition and debris, as shares that don't depend on length."""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, chars = len(words), len(text)
    counts, signs = Counter(words), Counter(SIGNS.findall(text))
    pairs = Counter(zip(words, words[1:]))
    letters = sum(len(w) for w in words) - sum(signs.values())
    upper = sum(1 for w in words if len(w) > 1 and w.isupper())
    plain = signs["."] + signs[","]
    return [
        np.log1p(n),
        min(_share(chars, n), 30.0),
        _share(upper, n),
        _share(sum(signs.values()), chars),
        _share(sum(signs.values()) - plain, n),
        _share(max([v for k, v in signs.items() if k not in ".,"], default=0), n),
        _share(signs["."], n),
        _share(signs[","], n),
        _share(len(counts), n**0.8),
        _share(max(counts.values(), default=0), n),
        _share(sum(v - 1 for v in pairs.values()), n),
        _share(sum(1 for a, b in zip(words, words[1:]) if a == b), n),
        _share(len(set(lines)), len(lines)),
        _share(sum(1 for x in lines if x.rstrip().endswith(ENDS)), len(lines)),
        _share(sum(1 for c in text if c.isdigit()), chars),
        _share(sum(1 for w in words if not any(map(str.isalpha, w))), n),
        _share(letters, chars),
        min(_share(len(lines), n), 1.0),
    ]


@dataclass
class PairwiseRanking:
    """A document's strength is a weighted sum of its features; `threshold` is the strength from which documents pass."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.spread, -6, 6)
        return np.concatenate([x, x**2], axis=1)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.inputs(rows) @ self.weights

    def score(self, rows: np.ndarray, at_threshold: float) -> np.ndarray:
        """Strengths on a scale from 0 to 1, with the threshold at `at_threshold`."""
        shift = np.log(at_threshold / (1 - at_threshold))
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.threshold + shift, -30, 30)))


def numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)


def preferences(rows: DataFrame, others: DataFrame, count: int) -> DataFrame:
    """Compare every document of `rows` with one of the `count` documents of the other kind.

    The others are dealt to lists of about 50, and each document picks one from a
    list, both by hashes of the ids.  So no list grows with the tables, and the
    pairs are the same in each run.
    """
    lists = F.lit(max(count // 50, 1))
    met = others.groupBy(F.pmod(F.xxhash64("id"), lists).alias("list")).agg(F.sort_array(F.collect_list("features")).alias("met"))
    dealt = rows.withColumn("list", F.pmod(F.xxhash64("id", F.lit("list")), lists)).join(met, "list")
    return dealt.select("label", "features", F.get("met", F.pmod(F.xxhash64("id", F.lit("place")), F.size("met"))).alias("other"))


def fit(rows: DataFrame, penalty: float = 2e-4) -> PairwiseRanking:
    """Learn from pairs of a good and a poor document; every row of `rows` (id, features, label) is in one at least.

    The probability that the good one is preferred is the logistic function of
    the difference in strength (Bradley-Terry); its mean log-likelihood, less a
    penalty on the weights, is maximised.  The threshold is the quantile of all
    strengths that leaves out the share of poor documents.
    Without both kinds of documents there are no pairs, and all documents pass.
    """
    width = len(features(""))
    moments = [f(F.col("features")[k]) for f in (F.avg, F.stddev_pop) for k in range(width)]
    n, n_good, *found = rows.agg(F.count("label"), F.count_if(F.col("label") == 1), *moments).first()
    centre, spread = np.array(found, dtype=float).reshape(2, -1) if n else (np.zeros(width), np.ones(width))
    model = PairwiseRanking(centre, spread + 1e-6, np.zeros(2 * width), 0.0)
    if n_good in (0, n):
        return model
    good, poor = rows.where("label = 1"), rows.where("label = 0")

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = model.inputs(numbers(batch["features"])) - model.inputs(numbers(batch["other"]))
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(gap), pa.list_(pa.float64()))], ["label", "gap"])

    pairs = preferences(good, poor, n - n_good).unionByName(preferences(poor, good, n_good))
    pairs = pairs.mapInArrow(gaps, "label int, gap array<double>").select("label", array_to_vector("gap").alias("gap"))
    learner = LogisticRegression(featuresCol="gap", regParam=penalty, fitIntercept=False, standardization=False)
    # Rounded, as the last digits of sums depend on which task ended first.
    model.weights = learner.fit(pairs).coefficients.toArray().round(6)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.strength(numbers(batch["features"])))], ["strength"])

    # Counting equal values keeps the exact quantile small, so they are rounded too.
    strength = rows.select("features").mapInArrow(strengths, "strength double").select(F.round("strength", 3).alias("strength"))
    model.threshold = strength.agg(F.percentile("strength", F.lit((n - n_good) / n))).first()[0]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> PairwiseRanking:
    """Learn from all labelled documents that aren't held out; labels.quality is 1 for good documents, 0 for poor ones.

    Texts stay where they are: only their features are joined with the labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.float64()))], ["id", "features"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("id").isNotNull() & ~held_out(F.col("id")))
    measured = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, features array<double>")
    known = learning_labels(labels, "quality").where("label in (0, 1)")
    return fit(stored(measured.join(known, "id").distinct(), "quality-features"))


def quality_score(text: Column, model: PairwiseRanking, at_threshold: float = 0.3) -> Column:
    """Score from 0 to 1 of a column of whole texts; null counts as empty."""

    @pandas_udf("double")
    def score(texts):
        import pandas as pd

        rows = np.array([features(t or "") for t in texts], dtype=float).reshape(len(texts), -1)
        return pd.Series(model.score(rows, at_threshold) if len(texts) else [], dtype=float)

    return score(text)


def score_quality(docs: DataFrame, model: PairwiseRanking, at_threshold: float = 0.3) -> DataFrame:
    """Score every whole text.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, held_out (whether learning leaves that document out),
    score (0 to 1) and predicted (1 from `at_threshold` on, where the model's
    threshold lies).  Null and empty texts are scored like any other.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), model, at_threshold).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= at_threshold).cast("int").alias("predicted"))
