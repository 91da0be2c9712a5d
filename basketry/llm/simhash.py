"""Near-duplicate documents by SimHash fingerprints, found by the generalised pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.sources.scratch import stored

BITS = 64


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: a bit is 1 if over half of the shingles' XXH64 hashes have it set."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()  # in bytes, only A-Z change and only ASCII white space separates
    if not parts:
        return 0
    line, ends = b" ".join(parts), list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxh64_intdigest(line[a : b - 1], seed) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 10_000):
        ones += np.unpackbits(hashes[at : at + 10_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row of `docs`, with fp the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py() or "", words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def bit_groups(classes: DataFrame, parts: int) -> list[list[int]]:
    """Deal the bits into `parts` groups of equal size, bits that go together into the same group.

    Each pair's correlation is taken over all fingerprints: a group starts with
    the strongest pair left and takes the bit that is closest to its own bits.
    Where the bits can't be shared out evenly, those left over are in no group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        a, b = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(both.ravel())], ["a", "b", "n"])

    counts = classes.select("fp").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    for a, b, n in counts:
        both[a, b] = n
    total, ones = max(classes.count(), 1), np.diag(both)
    spread = np.sqrt(np.maximum(ones * (total - ones), 1))
    near = np.abs(total * both - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(near, 0)
    left, groups = set(range(BITS)), []
    for _ in range(parts):
        free = sorted(left)
        first = free[int(np.argmax(near[np.ix_(free, free)].max(axis=1)))]
        group = [first]
        left.discard(first)
        while len(group) < BITS // parts:
            free = sorted(left)
            group.append(free[int(np.argmax(near[np.ix_(free, group)].mean(axis=1)))])
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def part_values(fps: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of one group, as a small number for each fingerprint."""
    out = np.zeros(len(fps), dtype=np.int64)
    for k, bit in enumerate(group):
        out |= ((fps >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << k
    return out


def flips(width: int, most: int) -> list[np.ndarray]:
    """For each radius from 0 to `most`, the masks that flip exactly so many of `width` bits."""
    return [np.array([sum(1 << b for b in c) for c in combinations(range(width), r)], dtype=np.uint64).view(np.int64) for r in range(most + 1)]


def thresholds(costs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the part thresholds that sum to `total` with the least candidates.

    costs[i, p, t + 1] is the number of candidates that row i meets in part p
    at threshold t; at t = -1 the part isn't probed.  Dynamic programming over
    the parts.  Returns the thresholds (rows x parts) and their total costs.
    """
    n, parts, levels = costs.shape
    sums = total + parts  # thresholds are counted from -1, so that they are never negative here
    best, took = np.full((n, sums + 1), np.inf), np.zeros((parts, n, sums + 1), dtype=np.int64)
    best[:, 0] = 0
    for p in range(parts):
        new = np.full_like(best, np.inf)
        for t in range(levels):
            if t > sums:
                break
            cost = best[:, : sums + 1 - t] + costs[:, p, t, None]
            better = cost < new[:, t:]
            new[:, t:][better] = cost[better]
            took[p][:, t:][better] = t
        best = new
    out, left = np.zeros((n, parts), dtype=np.int64), np.full(n, sums)
    for p in reversed(range(parts)):
        out[:, p] = took[p][np.arange(n), left]
        left -= out[:, p]
    return out - 1, best[:, sums]


def chance_meetings(n: int, distance: int, parts: int) -> tuple[float, float]:
    """The keys that a fingerprint probes, and the candidates it meets, among `n` evenly spread ones."""
    width = BITS // parts
    keys = np.cumsum([0, *[comb(width, r) for r in range(min(2, distance) + 1)]]).astype(float)
    probed = float(thresholds(np.tile(keys, (1, parts, 1)), distance - parts + 1)[1][0])
    return probed, probed * n / (1 << width)


def part_count(n: int, distance: int) -> int:
    """Into how many groups to deal the bits when there are `n` distinct fingerprints.

    Four narrow groups need fewer keys, three wide ones have far fewer chance
    candidates.  A key is written and shuffled, which takes about as long as
    comparing 16 candidates.
    """

    def work(parts: int) -> float:
        probed, met = chance_meetings(n, distance, parts)
        return probed + met / 16

    return min((4, 3), key=work)


def most_candidates(n: int, distance: int, parts: int, most_probed: int) -> float:
    """The candidates above which a fingerprint lies in a dense cloud: also many times what chance brings among `n`."""
    met = chance_meetings(n, distance, parts)[1]
    return max(most_probed, 8 * met) if np.isfinite(met) else most_probed


def counts_within(count: np.ndarray, most: int) -> np.ndarray:
    """out[t + 1, p, v]: how many fingerprints have a value within t bits of v in part p, for t from -1 to `most`."""
    exact = [count.astype(np.float32), *[np.zeros(count.shape, dtype=np.float32) for _ in range(most)]]
    for bit in range(count.shape[1].bit_length() - 1):
        for r in range(most, 0, -1):
            exact[r] += exact[r - 1].reshape(len(count), -1, 2, 1 << bit)[:, :, ::-1].reshape(count.shape)
    return np.cumsum([np.zeros_like(exact[0]), *exact], axis=0, dtype=np.float32)


def near_edges(classes: DataFrame, distance: int, parts: int | None = None, most_probed: int = 2080) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints `fp` at `distance` or fewer differing bits.

    If two fingerprints are so close and the parts' thresholds sum to
    distance - parts + 1, they are within the threshold in one part at least.
    Each fingerprint's thresholds are those with the fewest candidates by the
    counts of all values of each part; its candidates are then compared in full.

    The number of parts follows the number of fingerprints unless it is given.

    In a dense cloud of fingerprints each has very many candidates.  Where
    there are more than `most_probed`, and many more than chance brings among so many
    fingerprints, a fingerprint is joined with every 64-bit value
    at half the distance instead (2,080 values for 4 bits): close fingerprints
    of a cloud share such a value, and no value joins others.  Two at exactly an
    odd distance have different parity: there the odd one is also joined with
    the values one bit further away that lie at half the distance from an even one.
    """
    n = classes.count()
    parts = parts or part_count(n, distance)
    limit = most_candidates(n, distance, parts, most_probed)
    width, total = BITS // parts, distance - parts + 1
    groups = bit_groups(classes, parts)
    masks = flips(width, max(0, min(2, distance)))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, 1 << width), dtype=np.int64)
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for p, group in enumerate(groups):
                count[p] += np.bincount(part_values(fps, group), minlength=1 << width)
        part, value = np.nonzero(count)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(count.ravel()[at])], ["at", "n"])

    # At most parts * 2 ** width rows (6.3 million for three parts), however many documents there are.
    found = classes.select("fp").mapInArrow(values, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros((parts, 1 << width), dtype=np.int64)
    count.ravel()[found["at"].to_numpy()] = found["n"].to_numpy()
    shared = classes.sparkSession.sparkContext.broadcast(counts_within(count, len(masks) - 1))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                fps = batch.column(0).slice(start, 20_000).to_numpy(zero_copy_only=False).view(np.uint64)
                own = np.stack([part_values(fps, g) for g in groups], axis=1)
                costs = np.stack([shared.value[:, p, own[:, p]].T for p in range(parts)], axis=1)
                chosen, cost = thresholds(costs, total)
                dense = cost > limit
                for p in range(parts):
                    yield _keys(fps, p, own[:, p], False, dense)
                    for radius, ms in enumerate(masks):
                        for m in ms:
                            if (at := (chosen[:, p] >= radius) & ~dense).any():
                                yield _keys(fps[at], p, own[at, p] ^ m, True, dense[at])

    keyed = stored(classes.select("fp").mapInArrow(probes, "key long, fp long, probe boolean, dense boolean"), "probes")
    asks = keyed.where("probe").select("key", F.col("fp").alias("a"))
    has = keyed.where("not probe").select("key", F.col("fp").alias("b"), "dense")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Of two that both probe, the smaller finds the other.
    pairs = asks.join(has, "key").where(close & (F.col("dense") | (F.col("a") < F.col("b")))).select("a", "b")
    cloud, half = keyed.where("dense").select("fp").distinct(), flips(BITS, (distance + 1) // 2)

    def centres(fps: DataFrame, radii: list[np.ndarray]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fps = batch.column(0).to_numpy(zero_copy_only=False)
                for m in (m for masks in radii for m in masks):
                    yield pa.RecordBatch.from_arrays([pa.array(fps), pa.array(fps ^ m)], ["a", "b"])

        return fps.mapInArrow(run, "a long, b long")

    if distance % 2 == 0:
        return pairs.union(centres(cloud, half[1:]))
    odd = F.bit_count("fp") % 2 == 1
    met = centres(cloud.where(~odd), half[-2:-1]).select("b").distinct()
    further = centres(cloud.where(odd), half[-1:]).join(met, "b", "left_semi").select("a", "b")
    return pairs.union(centres(cloud, half[:-1])).union(further)


def _keys(fps: np.ndarray, part: int, value: np.ndarray, probe: bool, dense: np.ndarray) -> pa.RecordBatch:
    n = len(fps)
    return pa.RecordBatch.from_arrays([pa.array((part << 32) | value), pa.array(fps.view(np.int64)), pa.array(np.full(n, probe)), pa.array(dense)], ["key", "fp", "probe", "dense"])


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group the documents whose fingerprints are linked by few differing bits.

    `docs` needs doc_id (a whole number) and text; other columns are ignored.  Returns one
    row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links of at most `distance` bits
    reach.  A null text counts as empty; texts without words have fingerprint
    zero and are linked like any other.  Rows without doc_id take part, but name
    no group.

    Documents with one fingerprint stand for each other, so groups of copies
    cost no more than one document when links are sought.
    """
    fps = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    linked = connected_components(near_edges(classes, distance)).withColumnRenamed("node", "fp")
    groups = classes.join(linked, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "lowest")
    named = stored(groups.join(lowest, "component").select("fp", "component_id"), "fingerprint-groups")
    return fps.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
