"""Ranked search against plain scoring of every document; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from basketry.llm.ranked_search import Lists, count_terms, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, queries, k):
    split = lambda t: TERM.findall((t or "").translate(LOWER))
    terms = [(i, x) for i, t in docs if i is not None and (x := split(t))]
    n_docs, n_terms = len(terms), sum(len(x) for _, x in terms)
    df = lambda t: sum(t in x for _, x in terms)
    rows = []
    for item, query in queries:
        weights = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df(t) + 1)))) for t in split(query)]
        scores = []
        for i, x in terms:
            m = 75 + 25 * len(x) * n_docs // n_terms
            score = sum(w * (10**9 * x.count(t) // (1000 * x.count(t) + 12 * m)) for t, w in weights if t in x)
            scores += [(-score, i)] * (score > 0)
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["the", "THE", "of", "Éa", "x1", "42", "long-term", "rare", "一二", "don't", "\n", "q"]
    return [" ".join(rng.choices(words, weights=[9, 9, 9, 3, 2, 2, 2, 1, 1, 1, 1, 0.1], k=rng.randint(0, 40))) for _ in range(300)]


def queries_of(spark, rows):
    return spark.createDataFrame([(i, t, None, None) for i, t in rows], "item_id long, text string, doc_id long, item string")


def test_ranks_equal_plain_scores(spark, documents, odd_rows, texts):
    docs = odd_rows + [(100 + i, t) for i, t in enumerate(texts)] + [(900 + i, "Éa rare 42") for i in range(30)]
    queries = [(1, "the Rare 42 the"), (2, "x1, of; term!"), (3, "unknown"), (4, None), (5, ""), (6, "一二 q q don't"), (None, "rare"), (7, "Éa éa")]
    for k, size in ((20, 4_000_000), (3, 10)):
        got = search_documents(documents(docs), queries_of(spark, queries + queries[:1]), k, size).collect()
        assert sorted(map(tuple, got), key=repr) == plain(docs, queries, k)


def test_lists_are_read_no_further_than_needed():
    """One clear winner: long lists are left after their first blocks."""
    n = 20_000
    docs, impacts = np.tile(np.arange(n), 2), np.tile(np.where(np.arange(n) < 5, 900, 10), 2)
    lists = Lists(np.repeat([0, 1], n), docs, impacts, 2, n)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                reads.append(key.stop - key.start)
            return super().__getitem__(key)

    lists.docs = lists.docs.view(Watched)
    found, scores = lists.search(np.array([0, 1]), np.array([1, 2]), np.zeros(0, np.int64), 5)
    assert sorted(found) == [0, 1, 2, 3, 4] and set(scores) == {2700}
    assert sum(reads) < 1000


def test_terms_of_long_texts(monkeypatch):
    import basketry.llm.ranked_search as module

    monkeypatch.setattr(module, "PART", 10)
    assert count_terms(("Ab cdé-f " * 50).encode()) == {b"ab": 50, "cdé".encode(): 50, b"f": 50}


def test_empty_tables_give_no_rows(spark, documents):
    assert search_documents(documents([]), queries_of(spark, [(1, "a")])).count() == 0
    assert search_documents(documents([(1, "a")]), queries_of(spark, [])).count() == 0
