"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b: long) with a node of its component.

    Returns (node, component), one row per node that has an edge; two nodes get
    the same component exactly if a path joins them.  Loops and repeated edges
    are harmless, edges with a null end are left out, and no edges give no rows.

    Each round every node joins the neighbour (or itself) that comes first in a
    random order drawn anew for the round, and the graph shrinks to the chosen
    nodes.  Random orders make long chains shrink as fast as stars, so the
    number of rounds grows with the logarithm of the longest path.
    """
    pairs = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    left = stored(pairs.where("a != b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("rank"), F.col(c).alias("id"))
        both = left.select("a", "b").union(left.select("b", "a"))
        chosen = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(order("b")), F.min(order("a")))["id"].alias("into"))
        chosen = stored(chosen, "chosen")
        steps.append(chosen)
        moved = left.join(chosen.toDF("a", "new_a"), "a").join(chosen.toDF("b", "new_b"), "b")
        moved = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        left = stored(moved.where("a != b").distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0].toDF("node", "component")
    for step in steps[1:]:
        labels = labels.join(step.toDF("component", "next"), "component", "left")
        labels = labels.select("node", F.coalesce("next", "component").alias("component"))
    return stored(labels, "components")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0..n-1 over the edges (a[i], b[i])."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
