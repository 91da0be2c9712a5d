"""The trie of conversation openings: every distinct sequence of first turns, who shares it and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import stored

KEY = ["depth", "p1", "p2"]
NODES = "depth int, p1 long, p2 long, up1 long, up2 long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, open boolean"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of each turn; nulls in the texts are empty.

    Turns are dealt to tasks by ranges of (conv_id, turn, hash), so one long
    conversation fills several, and each task's places follow on those before it.
    """
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["turn", "a", "b"]
    hashed = known.select("*", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = stored(hashed.repartitionByRange(parts, "conv_id", *order).withColumn("task", F.spark_partition_id()), "dealt-turns")
    sizes = dealt.groupBy("conv_id", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("conv_id", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")), "turn-offsets")
    row = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy(*order))
    placed = dealt.withColumn("row", row).join(offsets, ["conv_id", "task"])
    return placed.select("conv_id", (F.col("row") + F.col("offset")).cast("int").alias("place"), "role", "text")


def hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, h1 and h2 (hashes of place, role and text) and words of numbered turns."""
    return turns.select("conv_id", "place", F.xxhash64("place", "role", "text").alias("h1"), F.xxhash64("text", "role", "place").alias("h2"), word_count(F.col("text")).alias("words"))


def stretches(turns: DataFrame, length: int) -> DataFrame:
    """Distinct stretches of up to `length` turns, with the prefix (p1, p2) that they follow.

    hashes holds h1 and h2 of each turn in turn; n_convs conversations pass
    through a stretch and n_ends of them end with it; e1, e2 is the prefix at its end.
    A prefix is named by exclusive or over its turns' hashes, which include their places.
    """
    part = F.floor((F.col("place") - 1) / length).cast("int").alias("part")
    each = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("place", "h1", "h2", "words"))).alias("t"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    until = Window.partitionBy("conv_id").orderBy("part")
    ends = [F.bit_xor(f"x{i}").over(until).alias(f"e{i}") for i in (1, 2)]
    last = F.lead("part").over(until).isNull()
    rows = each.select("*", *ends, last.alias("last"))
    hashes = F.flatten(F.transform("t", lambda t: F.array(t["h1"], t["h2"])))
    return rows.groupBy("part", "e1", "e2").agg(
        F.first(F.col("e1").bitwiseXOR(F.col("x1"))).alias("p1"),
        F.first(F.col("e2").bitwiseXOR(F.col("x2"))).alias("p2"),
        F.first(hashes).alias("hashes"),
        F.first(F.transform("t", lambda t: t["words"])).alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("last").cast("long")).alias("n_ends"),
    )


class Tree:
    """A joined group of neighbouring rows; its top node is still growing."""

    __slots__ = ("row", "top", "n", "low", "children", "leaves", "saved", "open", "waiting")

    def __init__(self, row: int, top: int, n: int, low: int, open_: bool):
        self.row, self.top, self.n, self.low, self.open = row, top, n, low, open_
        self.children = self.leaves = self.saved = 0
        self.waiting: list[int] = []  # finished children, which lack their parent's conv_id


def forest(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The trie nodes of rows sorted by (part, p1, p2, hashes), by union-find over their neighbours' shared prefixes.

    Edges between neighbours are taken from the deepest shared prefix to the
    shallowest.  Both groups grow up to that depth, a node for each turn on the
    way, and become one: the node where they branch.  A node is finished if
    its group is known whole; those on the first or last row, above a longer
    conversation's next stretch, or at the top may go on elsewhere and stay open.
    Open nodes have the sums of their finished children only.
    """
    m = rows.num_rows
    part, p1, p2, low, n = (rows[c].to_numpy() for c in ("part", "p1", "p2", "conv_id", "n_convs"))
    hashes, words = ([x.values.to_numpy() for x in rows[c]] for c in ("hashes", "words"))
    goes_on = n > rows["n_ends"].to_numpy()
    prefix = [np.bitwise_xor.accumulate(np.concatenate([[[a, b]], h.reshape(-1, 2)])) for a, b, h in zip(p1, p2, hashes)]
    shared = np.full(max(m - 1, 0), -1)
    for i in range(m - 1):
        if part[i] == part[i + 1] and p1[i] == p1[i + 1] and p2[i] == p2[i + 1]:
            k = min(len(hashes[i]), len(hashes[i + 1]))
            differ = np.nonzero(hashes[i][:k] != hashes[i + 1][:k])[0]
            shared[i] = (differ[0] if len(differ) else k) // 2
    trees = [Tree(i, len(words[i]), int(n[i]), int(low[i]), bool(i in (0, m - 1) or goes_on[i])) for i in range(m)]
    joined = list(range(m))
    out: list[list] = []

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return i

    def grow(t: Tree, depth: int) -> None:
        """Write the nodes of a group down to (not including) `depth`."""
        path, w = prefix[t.row], words[t.row]
        while t.top > depth:
            d = t.top
            if not t.open:
                t.leaves = t.leaves or 1
                t.saved += (t.n - 1) * int(w[d - 1])
                for child in t.waiting:
                    out[child][6] = t.low
            out.append([int(part[t.row]) * length + d, *path[d].tolist(), *path[d - 1].tolist(), t.low, None, t.n, t.children, t.leaves, t.saved, int(w[d - 1]), t.open])
            t.waiting = [] if t.open else [len(out) - 1]
            t.children = int(not t.open)
            if t.open:
                t.leaves = t.saved = 0
            t.top = d - 1

    for i in np.argsort(-shared, kind="stable")[: int((shared >= 0).sum())].tolist():
        a, b = trees[root(i)], trees[root(i + 1)]
        depth = int(shared[i])
        grow(a, depth)
        grow(b, depth)
        if len(a.waiting) < len(b.waiting):
            a.waiting, b.waiting = b.waiting, a.waiting
        a.waiting += b.waiting
        joined[root(i + 1)] = root(i)
        a.n, a.low, a.open = a.n + b.n, min(a.low, b.low), a.open or b.open
        a.children, a.leaves, a.saved = a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
    for t in (trees[i] for i in range(m) if joined[i] == i):
        grow(t, 0)
        first = part[t.row] == 0  # elsewhere this node's conversations were counted as the end of the stretch before
        out.append([int(part[t.row]) * length, *prefix[t.row][0].tolist(), None, None, t.low if first else None, None, t.n if first else 0, t.children, t.leaves, t.saved, 0, True])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [pa.int32(), *[pa.int64()] * 11, pa.bool_()])], [x.split()[0] for x in NODES.split(", ")])


def tables_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of `size` rows, the last with fewer."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == size:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def merged_open_nodes(pieces: DataFrame) -> DataFrame:
    """Put the open nodes of all forests together and complete their sums.

    Pieces of one node are added up first.  Then each node passes its sums to
    the open nodes above it: in round k to the one 2^k levels up, so a path of any length takes
    as many rounds as its length has binary digits.
    """
    known = [F.max(c).alias(c) for c in ("up1", "up2", "words")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(pieces.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), *known, *sums), "open-nodes")
    above = nodes.where("up1 is not null").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("p1"), F.col("up2").alias("p2")).agg(F.count("*").alias("more"))
    n_children = F.col("n_children") + F.coalesce("more", F.lit(0))
    counted = nodes.join(above, KEY, "left").withColumn("n_children", n_children)
    leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")
    counted = stored(counted.select(*KEY, "up1", "up2", "conv_id", "n_convs", "n_children", leaves.alias("n_leaves"), saved.alias("saved_tokens")), "open-counts")
    state = counted.select(*KEY, (F.col("depth") - 1).alias("d"), F.col("up1").alias("u1"), F.col("up2").alias("u2"), "n_leaves", "saved_tokens")
    while not (rising := state.where("u1 is not null")).isEmpty():
        passed = rising.groupBy(F.col("d").alias("depth"), F.col("u1").alias("p1"), F.col("u2").alias("p2")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        further = state.select(F.col("depth").alias("d"), F.col("p1").alias("u1"), F.col("p2").alias("u2"), F.col("d").alias("d2"), F.col("u1").alias("v1"), F.col("u2").alias("v2"))
        state = state.join(passed, KEY, "left").join(further, ["d", "u1", "u2"], "left")
        total = [(F.col(c) + F.coalesce(x, F.lit(0))).alias(c) for c, x in (("n_leaves", "l"), ("saved_tokens", "s"))]
        state = stored(state.select(*KEY, F.col("d2").alias("d"), F.col("v1").alias("u1"), F.col("v2").alias("u2"), *total), "open-sums")
    return counted.drop("n_leaves", "saved_tokens").join(state.select(*KEY, "n_leaves", "saved_tokens"), KEY)


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending decimal conv_ids, joined by commas, that end at each node.

    Ids are sorted and joined in many tasks; only the joined texts of one node meet in
    one, which reads them one after the other, as the digest demands.
    """
    parts = max(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = ends.repartitionByRange(parts, *KEY, "conv_id").withColumn("task", F.spark_partition_id())
    texts = dealt.groupBy(*KEY, "task", F.floor(F.col("conv_id") / 100_000).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    order = [*KEY, "block", "task"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if key != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            if done:
                yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return texts.repartition(parts, *KEY).sortWithinPartitions(*order).select(*order, "ids").mapInArrow(run, "depth int, p1 long, p2 long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int64(), pa.string()])], [*KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = 32, forest_rows: int = 20_000) -> DataFrame:
    """Every distinct sequence of first turns as a node of a trie.

    `turns` needs conv_id (a whole number), turn, role and text;
    `conversations` may name further conv_ids, which have no turns.  Other
    columns are ignored.  Turns go by turn, null first, and equal ones by a
    hash of role and text; null roles and texts count as empty, repeated rows
    are turns of their own, and turns without conv_id are left out.  The root,
    of depth 0, stands for no turn.  No conversations give no rows.

    Returns for each node: conv_id (the smallest of its members, the
    conversations that begin with it), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (words of repeated turns that its subtree needn't hold
    again: members less one, times the words of the last turn, over all its
    nodes) and ends_sha256 (of the conv_ids that end there).

    Conversations are sorted by the hashes of their turns.  Each task joins
    neighbours by union-find, from the longest shared prefix to the shortest,
    which gives the nodes below it; the few that reach over a border
    are put together afterwards.  A row holds up to `stretch` turns and the prefix before
    them, so no conversation is gathered whole, and `forest_rows` rows are joined at a time.
    """

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (forest(rows, stretch) for rows in tables_of(batches, forest_rows))

    spark = turns.sparkSession
    placed = stored(hashed_turns(numbered_turns(turns)), "hashed-turns")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = ["part", "p1", "p2", "hashes"]
    sorted_rows = stretches(placed, stretch).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    nodes = stored(sorted_rows.select(*order, "words", "conv_id", "n_convs", "n_ends").mapInArrow(forests, NODES), "trie-nodes")

    last = placed.groupBy("conv_id").agg(F.max("place").alias("depth"), F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    pieces = nodes.where("open").drop("open", "parent_conv_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = stored(named.join(last, "conv_id", "left_anti"), "silent-conversations")
        last = last.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("p1"), F.lit(0).cast("long").alias("p2")))
        none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
        root = silent.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
        pieces = pieces.unionByName(root.select(F.lit(0).alias("depth"), zero.alias("p1"), zero.alias("p2"), none.alias("up1"), none.alias("up2"), "conv_id", "n_convs", *[zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens", "words")]))
    border = stored(merged_open_nodes(pieces), "border-nodes")

    columns = [*KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parents = border.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("up1"), F.col("p2").alias("up2"), F.col("conv_id").alias("above"))
    apart = nodes.where("not open and parent_conv_id is null").drop("parent_conv_id").unionByName(border, allowMissingColumns=True)
    adopted = apart.join(parents, ["depth", "up1", "up2"], "left").withColumnRenamed("above", "parent_conv_id")
    every = nodes.where("not open and parent_conv_id is not null").select(*columns).unionByName(adopted.select(*columns))
    found = every.join(stored(digests(last), "end-digests"), KEY, "left")
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
