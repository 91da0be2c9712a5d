"""The prefix trie against a plain dictionary of prefixes; all chats are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from basketry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, p1 string, words string"


def plain(turns, silent=()):
    """Nodes by depth and smallest member, from every prefix of every conversation."""
    talks = {c: [] for c in silent}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    talks = {c: tuple(t for _, t in sorted(x, key=lambda y: y[0])) for c, x in talks.items()}
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        parents = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in ids if talks[c] == node)))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, turns, silent=None, **sizes):
    rows = spark.createDataFrame([(*t, None, None, None) for t in turns], SCHEMA)
    found = prefix_trie(rows, None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long"), **sizes).collect()
    assert len(found) == len(set(map(tuple, found)))
    return set(map(tuple, found))


def talks(rng, n, longest, words=("yes", "no", "well then", "")):
    return [(c, t, rng.choice(["user", None]), rng.choice(words)) for c in range(n) for t in range(rng.randint(1, longest))]


@pytest.mark.parametrize("stretch,rows", [(32, 20_000), (3, 4), (1, 1)])
def test_trie_equals_plain_prefixes(spark, stretch, rows):
    """Also where conversations take several rows and every few rows make a forest of their own."""
    turns = talks(random.Random(stretch), 60, 7)
    turns += [(100 + i, t, "user", "again") for i in range(40) for t in range(9)]  # copies
    turns += [(200, t, "user", "again") for t in range(100)]  # a long one that continues them
    silent = [3, 500, 501]
    assert trie(spark, turns, silent, stretch=stretch, forest_rows=rows) == plain(turns, silent)


def test_odd_rows(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (None, 0, "user", "no conversation"), (3, 1, "a", " \t"), (3, 1, "a", " \t"), (4, 0, "user", "long " * 50_000), (-7, 0, "user", "first")]
    assert trie(spark, turns) == plain(turns)


def test_without_turns_there_is_a_root_at_most(spark):
    assert trie(spark, []) == set()
    assert trie(spark, [], [5, 7]) == plain([], [5, 7])
