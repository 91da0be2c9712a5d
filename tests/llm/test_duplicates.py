"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import simhash
from basketry.llm.components import connected_components, local_roots
from basketry.llm.vector_dedup import learn_code, near_vectors, shared_tables


def smallest_reachable(ids, linked):
    i, j = np.nonzero(np.triu(linked))
    return [ids[r] for r in local_roots(len(ids), i, j)]


def plain_fingerprint(text: str) -> int:
    from xxhash import xxh64_intdigest

    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def near_texts(odd_rows):
    rng = np.random.default_rng(5)
    words = [f"W{i}É" for i in range(400)]
    rows = list(odd_rows)
    for group in range(12):
        base = list(rng.choice(words, 150))
        for copy in range(8):
            text = base.copy()
            for at in rng.integers(0, 150, copy // 2):
                text[at] = str(rng.choice(words))
            rows.append((100 + 10 * group + copy, " ".join(text)))
    return rows


@pytest.mark.parametrize("most_probed", [2080, 0])
def test_documents_are_grouped_as_by_comparing_all(spark, documents, near_texts, most_probed, monkeypatch):
    """With most_probed 0 every fingerprint takes the way of dense clouds."""
    plain = simhash.near_edges
    monkeypatch.setattr(simhash, "near_edges", lambda classes, distance: plain(classes, distance, most_probed=most_probed))
    got = sorted(map(repr, map(tuple, simhash.near_duplicates(documents(near_texts)).collect())))
    fps = np.array([plain_fingerprint(t or "") for _, t in near_texts], dtype=np.uint64)
    order = np.argsort([i if i is not None else 10**9 for i, _ in near_texts], kind="stable")
    linked = np.bitwise_count(fps[order][:, None] ^ fps[order][None, :]) <= 4
    ids = [near_texts[k][0] for k in order]
    want = [(i, f"{int(fps[k]):016x}", c) for i, k, c in zip(ids, order, smallest_reachable(ids, linked))]
    assert got == sorted(map(repr, want))
    assert len({c for _, _, c in want}) < len(want) - 20


@pytest.mark.parametrize("n", [10**5, 10**6, 11 * 10**6, 10**8, 10**9])
def test_evenly_spread_fingerprints_are_no_cloud_in_any_number(n):
    parts = simhash.part_count(n, 4)
    met = simhash.chance_meetings(n, 4, parts)[1]
    assert 2 * met < simhash.most_candidates(n, 4, parts, 2080)
    assert met < 450 or parts == 3
    assert n != 11 * 10**6 or met < 250


@pytest.mark.parametrize("parts", [3, 4])
def test_edges_join_all_close_fingerprints(spark, parts):
    rng = np.random.default_rng(3)
    fps = rng.integers(0, 2**63, 400, dtype=np.uint64)
    for _ in range(3):
        fps = np.unique(np.concatenate([fps, fps[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))]))
        rng.shuffle(fps)
    rows = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")
    got = {(r.a, r.b) for r in simhash.near_edges(rows, 4, parts=parts).collect()}
    i, j = np.nonzero(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4)
    signed = fps.view(np.int64)
    assert got == {(int(signed[a]), int(signed[b])) for a, b in zip(i, j) if signed[a] < signed[b]}
    assert len(got) > 300


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_dense_clouds_are_linked_at_every_distance(spark, distance):
    """With most_probed 0 every fingerprint takes the way of dense clouds."""
    rng = np.random.default_rng(distance)
    fps = rng.integers(0, 2**63, 60, dtype=np.uint64)
    for apart in (1, 2, 3, 3, 4):
        flipped = [sum(1 << int(b) for b in rng.choice(64, apart, replace=False)) for _ in range(60)]
        fps = np.concatenate([fps, rng.choice(fps, 60) ^ np.array(flipped, dtype=np.uint64)])
    signed = [int(f) for f in np.unique(fps).view(np.int64)]
    edges = simhash.near_edges(spark.createDataFrame([(f,) for f in signed], "fp long"), distance, most_probed=0)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    unsigned = np.array(signed, dtype=np.int64).view(np.uint64)
    roots = smallest_reachable(signed, np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= distance)
    got = [found.get(f, f) for f in signed]
    assert len(set(zip(got, roots))) == len(set(got)) == len(set(roots))
    assert distance == 0 or len(set(roots)) < len(roots) - 30


def test_counts_within_a_radius():
    count = np.random.default_rng(4).integers(0, 5, (2, 32))
    apart = np.bitwise_count(np.arange(32)[:, None] ^ np.arange(32)[None, :])
    assert np.array_equal(simhash.counts_within(count, 2), [count @ (apart <= t) for t in range(-1, 3)])


def test_thresholds_have_the_least_candidates():
    rng = np.random.default_rng(2)
    costs = np.cumsum(rng.integers(0, 9, (50, 3, 4)), axis=2).astype(float)
    chosen, cost = simhash.thresholds(costs, 2)
    assert (chosen.sum(axis=1) == 2).all()
    for row, t, c in zip(costs, chosen, cost):
        every = [sum(row[p, x + 1] for p, x in enumerate((a, b, 2 - a - b))) for a in range(-1, 3) for b in range(-1, 3) if -1 <= 2 - a - b <= 2]
        assert c == min(every) == sum(row[p, x + 1] for p, x in enumerate(t))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(50)] + [(7, 7), (5000, 5001), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups: dict[int, set[int]] = {}
    for node, component in rows:
        groups.setdefault(component, set()).add(node)
    assert sorted(groups.values(), key=min) == [set(range(61)), set(range(1000, 1050)), {5000, 5001}]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_are_linked_as_by_comparing_all(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + 0.08 * rng.normal(size=(30, 16)), np.repeat(base[:1], 40, axis=0), base[1:2] * 3, base[2:3] + 0.05 * rng.normal(size=(1500, 16))])
    rows = [(i, [float(v) for v in e], i) for i, e in enumerate(x)]
    bad = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [float("inf")] + [1.0] * 15, 1), (9005, [None] + [1.0] * 15, 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n long")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i][0] for i in range(len(x)))
    assert 0.95 * linked.sum() <= found <= linked.sum()
    assert all(got[i][0] <= n for i, n in enumerate(linked.sum(axis=1)))
    roots = smallest_reachable(list(range(len(x))), linked)
    assert np.mean([got[i][1] == r for i, r in enumerate(roots)]) > 0.98
    assert all(got[i] == (0, i, True) for i, *_ in bad)
    assert near_vectors(spark.createDataFrame(bad, "vec_id long, embedding array<double>, n long")).where(F.col("n_links") > 0).count() == 0


def test_codes_of_close_vectors_meet():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    code = learn_code(x, 4, 12)
    assert shared_tables(code.keys(x), code.keys(0.9 * x + np.sqrt(0.19) * y)).any(axis=1).mean() > 0.95
