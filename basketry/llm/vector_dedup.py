"""Near-duplicate vectors by learned binary codes, Hamming tables and a check of the original vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components, local_roots
from basketry.sources.scratch import stored

#: Vectors compared at a time; a cell of a table that holds more is split.
BLOCK = 1024


@dataclass
class BinaryCode:
    """Signs of rotated vectors, cut into one key for each table."""

    rotation: np.ndarray
    widths: list[int]

    def keys(self, x: np.ndarray) -> np.ndarray:
        """A key for each vector (rows) and table (columns)."""
        bits = (x @ self.rotation > 0).astype(np.int64)
        ends = np.cumsum([0, *self.widths])
        return np.stack([bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(ends, ends[1:])], axis=1)


def learn_code(sample: np.ndarray, tables: int, key_bits: int, steps: int = 40, seed: int = 7) -> BinaryCode:
    """Iterative quantisation: turn the principal axes until the signs lose least of the vectors.

    Each step takes the signs as targets and solves for the rotation that comes
    closest to them.  The vectors aren't centred: cosines are about directions
    from the origin, and a large group of close vectors would draw the centre to
    itself, where its own signs scatter.  A code longer than the vectors have dimensions is made of
    several rotations, each from another start.
    """
    rng, size = np.random.default_rng(seed), sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))[1][:, ::-1]
    turned = sample @ axes
    parts = []
    for _ in range(-(-tables * key_bits // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = u @ v
        parts.append(axes @ rotation)
    return BinaryCode(np.concatenate(parts, axis=1)[:, : tables * key_bits], [key_bits] * tables)


def shared_tables(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two codes meet in each table: neither has over one bit of the key that the other lacks."""
    return (np.bitwise_count(a & ~b) <= 1) & (np.bitwise_count(b & ~a) <= 1)


def cell_links(table: int, key: int, x: np.ndarray, codes: np.ndarray, block: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell with cosine of at least `least`.

    Where a cell is split, only pairs from different blocks count unless there
    is just one block.  A pair that meets in several cells counts in one: of the first
    table in which it meets, the cell of the bits that both keys have.
    """
    if block.min() == block.max():
        i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
    else:
        low, high = np.nonzero(block == block.min())[0], np.nonzero(block != block.min())[0]
        i, j = np.nonzero(x[low] @ x[high].T >= least)
        i, j = low[i], high[j]
    own = (codes[i, table] & codes[j, table]) == key
    i, j = i[own], j[own]
    first = ~shared_tables(codes[i, :table], codes[j, :table]).any(axis=1)
    return i[first], j[first]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal cells, from batches sorted by cell (the first column)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.nonzero(cells[1:] != cells[:-1])[0] + 1).tolist(), len(cells)]
        for a, b in zip(cuts, cuts[1:]):
            if b == a:
                continue
            if held and held[0].column(0)[0].as_py() != int(cells[a]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def near_vectors(vectors: DataFrame, least: float = 0.9, tables: int = 4, key_bits: int = 12, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors with a cosine of at least `least` and group them.

    `vectors` needs vec_id (a whole number) and embedding (an array of numbers, all of one
    length); other columns are ignored.  Returns one row per input row: vec_id,
    n_links (other rows linked directly), component_id (the smallest vec_id that
    links reach) and kept (whether that is the row itself).  Vectors that are
    null, zero, or hold null or non-finite numbers link with nothing.

    The code is learned from about `sample_rows` vectors; all are indexed.  A vector lies in
    the cell of its key in each table, and in those with one set bit cleared, so
    two meet if their keys differ by a bit.  Cosines are then taken in double
    precision, for all pairs of a cell at once, and only counts and a spanning
    forest leave the task.  With the standard tables, pairs at 0.9 are found with a probability
    of about 0.99, closer ones nearly always.  Equal vectors are compared as one.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(kind).alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    good = F.coalesce(usable, F.lit(False))
    named = stored(rows.select("vec_id", F.when(good, F.xxhash64("v")).alias("h1"), F.when(good, F.hash("v")).alias("h2")), "vector-names")
    classes = rows.where(good).groupBy(F.xxhash64("v").alias("h1"), F.hash("v").alias("h2")).agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"))
    classes = stored(classes, "vectors")
    total = classes.count()
    if not total:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    part = F.pmod(F.xxhash64("h1"), F.lit(1_000_000)) < int(1e6 * min(1, sample_rows / total)) + 1
    sample = _matrix(classes.where(part).orderBy("h1", "h2").select("v").toArrow()["v"])
    if not len(sample):
        sample = _matrix(classes.limit(1).select("v").toArrow()["v"])
    code = learn_code(sample / np.linalg.norm(sample, axis=1, keepdims=True), tables, key_bits)

    def unit(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(2))
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def places(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for t in range(tables):
            yield t, np.arange(len(codes)), codes[:, t]
            for b in range(key_bits):
                has = np.nonzero(codes[:, t] >> b & 1)[0]
                yield t, has, codes[has, t] ^ (1 << b)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((tables, 1 << key_bits), dtype=np.int64)
        for batch in batches:
            for t, _, keys in places(code.keys(unit(batch))):
                n[t] += np.bincount(keys, minlength=1 << key_bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n.size)), pa.array(n.ravel())], ["cell", "n"])

    plain = classes.select("id", "n", "v")
    # One row for each cell, at most tables * 2 ** key_bits.
    full = plain.mapInArrow(sizes, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK).collect()
    blocks = np.ones(tables << key_bits, dtype=np.int64)
    for cell, n in full:
        blocks[cell] = -(-n // BLOCK)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2_000):
                batch = whole.slice(start, 2_000)
                codes, ids = code.keys(unit(batch)), batch.column(0).to_numpy(zero_copy_only=False)
                for t, at, keys in places(codes):
                    cell = (t << key_bits) | keys
                    count = blocks[cell]
                    own = (ids[at] * 2654435761 % (1 << 31)) % count
                    for other in range(int(count.max(initial=0))):
                        on = np.nonzero(other < count)[0]
                        low, high = np.minimum(own[on], other), np.maximum(own[on], other)
                        task = (cell[on] << 40) | (low << 20) | high
                        yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(own[on]), batch.column(0).take(pa.array(at[on])), batch.column(1).take(pa.array(at[on])), batch.column(2).take(pa.array(at[on]))], ["cell", "block", "id", "n", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            if rows.num_rows < 2:
                continue
            cell, block = rows["cell"][0].as_py(), rows["block"].to_numpy()
            if (cell >> 20 & 0xFFFFF) != (cell & 0xFFFFF) and block.min() == block.max():
                continue
            x = _matrix(rows["v"])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            i, j = cell_links(cell >> 40 >> key_bits, (cell >> 40) & ((1 << key_bits) - 1), x, code.keys(x), block, least)
            if not len(i):
                continue
            n, ids = rows["n"].to_numpy(), rows["id"].to_numpy()
            links = np.bincount(i, weights=n[j], minlength=len(n)) + np.bincount(j, weights=n[i], minlength=len(n))
            at, root = np.nonzero(links)[0], local_roots(len(n), i, j)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at].astype(np.int64)), pa.array(ids[root[at]])], ["id", "links", "root"])

    cells = plain.mapInArrow(spread, f"cell long, block long, id long, n long, v {kind}")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    found = stored(cells.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(compare, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    grouped = classes.select("h1", "h2", "id", "n").join(counts, "id", "left").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lowest = stored(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "lowest")
    grouped = grouped.join(lowest, "component").select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    result = named.join(stored(grouped, "vector-groups"), ["h1", "h2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
