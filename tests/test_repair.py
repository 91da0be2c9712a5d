"""Closest names, rejection patterns and changes between versions against plain versions on made-up rows."""

from __future__ import annotations

import random

import pytest

from basketry.operators import repair as R
from basketry.plans import repair
from pyspark.sql import functions as F


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_products_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(R, "NAMES_AT_A_TIME", 3)
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("ab é漢", k=rng.randint(1, 7))) + "x"
    kept = [(i, name(), i % 3, 1) for i in range(60)] + [(90, "Whole  Milk", 1, 1)]
    asked = [(100 + i, name()) for i in range(25)] + [(200, "  whole milk "), (200, "whole milk"), (201, "hole MILK"), (202, "nothing like any of the others"), (203, "  "), (204, None), (None, "ab"), (5, "ab")]
    got = R.product_repair_suggestions(
        spark.createDataFrame(asked, "product_id long, product_name string"),
        spark.createDataFrame(kept, "product_id long, product_name string, aisle_id long, department_id long"),
        spark.createDataFrame([(200, 7)], "product_id long, lost_lines long"),
    ).collect()
    plain = lambda s: " ".join(x for x in s.strip(" ").lower().split(" ") if x)
    want = set()
    for i, n in asked:
        if i is not None and i >= 100 and (n or "").strip():
            near = [(edits(plain(n), plain(k[1])), k) for k in kept]
            want |= {(i, n.strip(" "), k[0], k[1], e, k[2], k[3], 7 * (i == 200)) for e, k in near if e == min(near)[0]}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_distant_names_are_compared_by_many_tasks_and_no_further_than_needed(spark, monkeypatch):
    monkeypatch.setattr(R, "COMPARISONS_PER_TASK", 100)
    known = spark.createDataFrame([(f"green tea {i:03d} g",) for i in range(200)] + [("black tea",)], "name string")
    asked = spark.createDataFrame([("green pea 0077 kg",), ("blue sea",), ("漢",)], "name string")
    reach = {r.name: r.reach for r in R.within_reach(asked, known).collect()}
    assert 3 <= reach["green pea 0077 kg"] <= 5 and 4 <= reach["blue sea"] < 8 and reach["漢"] == 9
    plans = []
    keep = R.stored
    monkeypatch.setattr(R, "stored", lambda df, name: plans.append((name, df)) or keep(df, name))
    got = {tuple(r) for r in R.closest_names(asked, known).select("name", "closest", "edits").collect()}
    near = {n: [(edits(n, k[0]), k[0]) for k in known.collect()] for n in reach}
    assert got == {(n, k, e) for n, found in near.items() for e, k in found if e == min(found)[0]}
    assert dict(plans)["closest-names"].rdd.getNumPartitions() >= 6


def test_only_the_simplest_patterns_are_given(spark):
    rows = [(1, 1, 0, "a", "prior", True)] * 6 + [(2, 1, 0, "a", "prior", False)] * 9 + [(1, 2, 0, "b", "prior", False)] * 9
    rows += [(3, 3, None, "c", "train", True)] * 4
    df = spark.createDataFrame(rows, "add_to_cart_order int, product_id long, reordered int, source_file string, source_split string, bad boolean")
    got = {r.pattern: (r.line_rows, r.rejected, r.rejected_pct, r.explained_pct) for r in R.rejection_patterns(df, F.col("bad")).collect()}
    assert got.pop("add_to_cart_order=1, product_id=1") == (6, 6, 100.0, 60.0)
    assert got.pop("add_to_cart_order=1, source_file=a") == (6, 6, 100.0, 60.0)
    assert set(got) == {"add_to_cart_order=3", "product_id=3", "reordered=null", "source_file=c", "source_split=train"}
    assert R.rejection_patterns(df.filter("not bad"), F.col("bad")).count() == 0


def test_changes_between_versions(spark):
    schema = "order_id long, product_id long, a int, b int, name string"
    old = [(i, j, i, None, "x") for i in range(30) for j in range(3)]
    new = [r for r in old if r[0] != 3] + [(99, 1, 1, 1, "y")]
    new[0], new[5], new[7] = (0, 0, None, 0, "x"), (*new[5][:2], 7, None, "X"), (*new[7][:2], None, new[7][2], "x")
    versions = [spark.createDataFrame(v, schema) for v in (old, new[::-1])]
    digests = [R.row_digests(v, ["order_id", "product_id"], 16) for v in versions]
    got = {r[:2]: (r.change, r.changed_columns) for r in R.changed_rows(*versions, *digests, ["order_id", "product_id"], 16).collect()}
    assert got == {(3, 0): ("removed", ""), (3, 1): ("removed", ""), (3, 2): ("removed", ""), (99, 1): ("added", ""), (0, 0): ("changed", "a,b"), (1, 2): ("changed", "a,name"), (2, 1): ("changed", "a,b")}
    assert R.changed_rows(versions[0], versions[0], digests[0], digests[0], ["order_id", "product_id"], 16).count() == 0


def test_changes_of_parents_are_told_for_their_rows(spark):
    told = "change string, changed_columns string"
    own = spark.createDataFrame([(1, 1, "changed", "a"), (1, 2, "added", ""), (3, 1, "removed", ""), (4, 4, "changed", "a,b")], f"order_id long, product_id long, {told}")
    rows = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (4, 4)], "order_id long, product_id long")
    orders = spark.createDataFrame([(1, "changed", "day,hour"), (3, "removed", ""), (2, "added", "")], f"order_id long, {told}")
    products = spark.createDataFrame([(3, "changed", "name")], f"product_id long, {told}")
    got = {tuple(r) for r in R.with_parent_changes(own, rows, {"order_id": orders, "product_id": products}, ["order_id", "product_id"]).collect()}
    assert got == {
        (1, 1, "changed", "a,day,hour"), (1, 2, "added", ""), (1, 3, "changed", "day,hour,name"),
        (2, 3, "changed", "name"), (3, 1, "removed", ""), (4, 4, "changed", "a,b"),
    }


def test_changed_columns_are_those_whose_values_differ(spark, small_dir):
    versions = [{tuple(r[:2]): r for r in repair.line_version(spark, small_dir, before)[0].collect()} for before in (repair.DEFAULT_CUTOFF, None)]
    for r in repair.refresh_changes(spark, small_dir).filter("change = 'changed'").collect():
        old, new = (v[tuple(r[:2])] for v in versions)
        assert r.changed_columns == ",".join(c for c in new.asDict() if old[c] != new[c])


def test_a_refresh_explains_the_difference_in_keys(spark, small_dir):
    old, _ = repair.line_version(spark, small_dir, repair.DEFAULT_CUTOFF)
    new, _ = repair.line_version(spark, small_dir)
    keys = lambda df: {tuple(r) for r in df.select("order_id", "product_id").collect()}
    changes = repair.refresh_changes(spark, small_dir).collect()
    kind = lambda k: {tuple(r[:2]) for r in changes if r.change == k}
    assert kind("added") and (keys(old) | kind("added")) - kind("removed") == keys(new)
    values = lambda df: {tuple(r[:2]): tuple(r) for r in df.select(*new.columns).collect()}
    before, after = values(old), values(new)
    assert kind("changed") == {k for k in before.keys() & after.keys() if before[k] != after[k]}
