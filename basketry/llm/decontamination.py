"""Benchmark passages in documents, found by shared q-grams and checked by alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

#: Grams are this long where a passage's edits leave such a gram whole, and shorter in short passages.
Q = 8
FILTER_BITS = 22
#: A gram with more pairs of places in text and passages counts as found in every band.
COMMON = 4096
#: Bits of the numbers that hold many passages side by side, and characters scanned before scores are read.
LANE_BITS, STEP = 1 << 15, 512


def characters(text: str) -> np.ndarray:
    """Code points in lower case, white space as plain spaces; places stay those of the text."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals become two characters
        low = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)


def grams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of each run of `q` characters."""
    factor, n = np.uint64(0x9E3779B97F4A7C15), max(len(codes) - q + 1, 0)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(q):
        h = (h ^ (h >> np.uint64(29))) * factor + codes[i : i + n].astype(np.uint64)
    h *= factor
    return h ^ (h >> np.uint64(29))


class GramTable:
    """The grams of one length of some passages, sorted by hash."""

    def __init__(self, q: int, items: np.ndarray, passages: list[np.ndarray], edits: np.ndarray, sizes: np.ndarray):
        self.q, self.items, self.edits, self.sizes = q, items, edits, sizes
        # An edit changes at most q grams; so many stay whole.
        self.least = sizes - q + 1 - edits * q
        hashed = [grams(p, q) for p in passages]
        flat = np.concatenate(hashed)
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashed])
        place = np.concatenate([np.arange(len(h)) for h in hashed])
        order = np.argsort(flat, kind="stable")
        self.keys, first = np.unique(flat[order], return_index=True)
        self.first, self.owner, self.place = np.append(first, len(flat)), owner[order], place[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def regions(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, passage) of the parts of a text that share enough grams with a passage to hold it."""
        hashed = grams(codes, self.q)
        at = np.nonzero(self.maybe[(hashed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])[0]
        near = np.minimum(np.searchsorted(self.keys, hashed[at]), len(self.keys) - 1)
        same = self.keys[near] == hashed[at]
        at, near = at[same], near[same]
        if not len(at):
            return []
        many = self.first[near + 1] - self.first[near]
        # Grams that are common in both, as in indented code, would give too many pairs of places.
        # They are taken as found wherever they are needed, so no passage is missed.
        common = np.bincount(near, minlength=len(self.keys))[near] * many > COMMON
        assumed = np.zeros(len(self.items), dtype=np.int64)
        for key in np.unique(near[common]):
            assumed += np.bincount(self.owner[self.first[key] : self.first[key + 1]], minlength=len(assumed))
        least = self.least - assumed
        found = [(0, len(codes), int(self.items[i])) for i in np.nonzero(least <= 0)[0]]
        at, near, many = at[~common], near[~common], many[~common]
        hit = np.repeat(self.first[near] - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner = self.owner[hit]
        # Passages with too few shared grams in the whole text need no closer look.
        enough = ((np.bincount(owner, minlength=len(least)) >= least) & (least > 0))[owner]
        owner, place, at = owner[enough], self.place[hit][enough], np.repeat(at, many)[enough]
        if not len(owner):
            return found
        # Edits shift a passage's grams by no more diagonals than there are edits;
        # bands of twice that width, each half over the next, hold them all.
        diagonal, width = at - place, self.edits[owner] + 1
        low = np.concatenate([diagonal // width, diagonal // width - 1]) + (1 << 30)
        twice, place = np.concatenate([owner, owner]), np.concatenate([place, place])
        order = np.lexsort((place, low, twice))
        rows = np.stack([twice[order], low[order], place[order]])
        fresh = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))  # a gram counts once in a band
        band, counts = np.unique((rows[0, fresh] << 32) | rows[1, fresh], return_counts=True)
        band = band[counts >= least[band >> 32]]
        item = band >> 32
        start = ((band & ((1 << 32) - 1)) - (1 << 30)) * (self.edits[item] + 1)
        ends = np.minimum(start + 3 * self.edits[item] + 2 + self.sizes[item], len(codes))
        return found + list(zip(np.maximum(start - self.edits[item], 0).tolist(), ends.tolist(), self.items[item].tolist()))


class PassageIndex:
    """A block of benchmark passages, with a table of grams for each gram length that they need."""

    def __init__(self, ids: list, passages: list[np.ndarray], edits: np.ndarray):
        self.ids, self.passages, self.edits = ids, passages, edits
        sizes = np.array([len(p) for p in passages], dtype=np.int64)
        q = np.minimum(Q, sizes // (edits + 1))
        self.tables = []
        for length in np.unique(q[sizes > 0]).tolist():
            own = np.nonzero((q == length) & (sizes > 0))[0]
            self.tables.append(GramTable(length, own, [passages[i] for i in own], edits[own], sizes[own]))

    @staticmethod
    def of(items: list[tuple], rate: float) -> PassageIndex:
        passages = [characters(text) for _, text in items]
        return PassageIndex([i for i, _ in items], passages, np.array([int(len(p) * rate) for p in passages], dtype=np.int64))

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of the passages in a text.

        Of ends less than the edit budget apart, the best counts, and the first of equals.
        """
        codes = characters(text)
        regions = sorted(r for t in self.tables for r in t.regions(codes))
        found: set[tuple[int, int, int, int]] = set()
        while regions:  # regions that overlap are scanned together
            low, high, wanted = regions[0][0], regions[0][1], set()
            used = 0
            for start, end, item in regions:
                if start > high:
                    break
                high, used = max(high, end), used + 1
                wanted.add(item)
            regions = regions[used:]
            part = codes[low:high]
            for lanes in self._lanes(sorted(wanted)):
                for item, end, cost in scan(part, lanes, [self.passages[i] for i in lanes], self.edits[lanes]):
                    passage, budget = self.passages[item], int(self.edits[item])
                    start = end - len(passage) if cost == 0 else end - align(passage, part[max(0, end - len(passage) - cost) : end], budget)
                    found.add((item, low + start, low + end, cost))
        return sorted(found)

    def _lanes(self, items: list[int]) -> Iterator[list[int]]:
        lanes, bits = [], 0
        for i in items:
            if lanes and bits + len(self.passages[i]) > LANE_BITS:
                yield lanes
                lanes, bits = [], 0
            lanes.append(i)
            bits += len(self.passages[i]) + 1
        if lanes:
            yield lanes


def scan(codes: np.ndarray, items: list[int], passages: list[np.ndarray], edits: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(item, end, edits) of the places where passages end in a text, within their edits.

    The columns of the edit-distance tables are kept as differences of neighbouring cells, one bit each, so a few
    operations on whole numbers take all passages a character further.  The passages lie
    side by side in these numbers, with a free bit between them.
    """
    sizes = np.array([len(p) for p in passages])
    starts = np.cumsum(sizes + 1) - sizes - 1
    places: dict[int, int] = {}
    for passage, start in zip(passages, starts.tolist()):
        own: dict[int, int] = {}
        for i, c in enumerate(passage.tolist()):
            own[c] = own.get(c, 0) | 1 << i
        for c, bits in own.items():
            places[c] = places.get(c, 0) | bits << start
    full = sum(((1 << int(n)) - 1) << s for n, s in zip(sizes, starts.tolist()))
    last = starts + sizes - 1
    size = int(last[-1]) // 8 + 1
    rises, falls, score = full, 0, sizes.astype(np.int64)
    hits = [np.zeros((3, 0), np.int64)]
    for begin in range(0, len(codes), STEP):
        ups, downs = [], []
        for c in codes[begin : begin + STEP].tolist():
            same = places.get(c, 0)
            vertical = same | falls
            across = (((same & rises) + rises) ^ rises) | same
            up, down = falls | (full & ~(across | rises)), rises & across
            ups.append((up & full).to_bytes(size, "little"))
            downs.append((down & full).to_bytes(size, "little"))
            up, down = up << 1 & full, down << 1 & full
            rises, falls = down | (full & ~(vertical | up)), up & vertical
        moved = [(np.frombuffer(b"".join(x), np.uint8).reshape(-1, size)[:, last // 8] >> (last % 8)) & 1 for x in (ups, downs)]
        block = score + np.cumsum(moved[0].astype(np.int64) - moved[1], axis=0)
        score = block[-1]
        at, lane = np.nonzero(block <= edits)
        hits.append(np.stack([lane, at + begin, block[at, lane]]))
    lane_of, at_of, cost_of = np.concatenate(hits, axis=1)
    for lane in np.unique(lane_of).tolist():
        budget, own = int(edits[lane]), lane_of == lane
        at, cost = at_of[own], cost_of[own]
        if budget:
            far = np.iinfo(np.int32).max
            column = np.full(at[-1] - at[0] + 1 + 2 * budget, far, np.int32)
            column[at - at[0] + budget] = cost
            least = np.lib.stride_tricks.sliding_window_view(column, budget).min(axis=1)
            best = (cost < least[at - at[0]]) & (cost <= least[at - at[0] + budget + 1])
            at, cost = at[best], cost[best]
        yield from ((items[lane], end + 1, edits_there) for end, edits_there in zip(at.tolist(), cost.tolist()))


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> int:
    """How many characters a passage takes at the end of a region, where it ends within `budget` edits.

    Only the diagonals that so many edits can reach are filled, from the end backwards.
    """
    far, columns = len(passage) + len(region) + 1, np.arange(2 * budget + 1)
    passage, region = passage[::-1], region[::-1]
    # Column c of row i stands for i + c - budget characters of the region.
    cost = np.where(columns >= budget, columns - budget, far)
    for i, char in enumerate(passage, 1):
        at = columns + i - budget
        inside = (at >= 1) & (at <= len(region))
        same = np.zeros(len(columns), dtype=bool)
        same[inside] = region[at[inside] - 1] == char
        best = np.minimum(cost + ~same, np.append(cost[1:] + 1, far))
        best = np.where(inside | (at == 0), best, far)
        cost = np.minimum.accumulate(best - columns) + columns
    taken = columns + len(passage) - budget
    return int(taken[np.argmin(np.where((taken >= 0) & (taken <= len(region)), cost, far))])


def passage_blocks(benchmark: DataFrame, block_characters: int) -> Iterator[list[tuple]]:
    """The benchmark's (item_id, text) rows in blocks of bounded size; null and empty texts are left out."""
    block, held = [], 0
    for row in benchmark.where("text != ''").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= block_characters:
            yield block
            block, held = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.1, block_characters: int = 4_000_000) -> DataFrame:
    """Find benchmark passages in whole documents, with up to `rate` edits a character.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are
    ignored.  Returns one row for each place: doc_id, item_id, start_at, end_at
    (characters, end exclusive) and edits.  Case and kinds of white space don't
    count as edits.  Null texts hold nothing, and null or empty passages aren't
    sought.  A passage of under 1 / `rate` characters must be there exactly.
    Of places less than the allowed edits apart, the best counts, and the first of equals.

    The benchmark is taken in blocks of about `block_characters`, each sent to all
    executors and held against all documents, so it may be of any size.
    """
    spark: SparkSession = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start_at int, end_at int, edits int"
    names = ["start_at", "end_at", "edits"]
    target = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("item_id", to_arrow_type(benchmark.schema["item_id"].dataType)), *[(n, pa.int32()) for n in names]])
    found = None
    for block in passage_blocks(benchmark, block_characters):
        index = spark.sparkContext.broadcast(PassageIndex.of(block, rate))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    rows += [(doc, index.value.ids[i], *rest) for i, *rest in index.value.find(text.as_py() or "")]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found
