"""Why rows are rejected, what rejected products may be, and what a refresh changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import stored

PATTERN_COLUMNS = ("add_to_cart_order", "product_id", "reordered", "source_file", "source_split")
#: Names that no close name is found for are compared with all others, so many at a time.
NAMES_AT_A_TIME = 500
COMPARISONS_PER_TASK = 2_000_000
#: Numbers of characters at the beginning or end by which names are looked up; none finds any name.
SHARED_ENDS = (0, 2, 4, 6, 8, 12, 16, 20, 24, 32)


def _subsets(items: str) -> Column:
    """Every non-empty choice from an array of texts, joined in order."""
    chosen = f"array_join(filter({items}, (x, i) -> (shiftright(m, i) & 1) = 1), ', ')"
    return F.expr(f"transform(sequence(1, shiftleft(1, size({items})) - 1), m -> {chosen})")


def rejection_patterns(rows: DataFrame, rejected: Column, columns: Sequence[str] = PATTERN_COLUMNS, least_share: float = 0.001) -> DataFrame:
    """Column values, alone or together, with which at least half of the rows are rejected.

    A pattern must also hold ``least_share`` of all rejected rows.  Patterns of which a part is one already
    are left out.  Rows are counted with repeats, and NULL is a value.

    Each value of a pattern holds that share of the rejected rows by itself, so there are few
    (1,000 a column).  Rows are counted by those values first, others apart, and only these counts are
    combined, which makes the work on combinations independent of the number of rows.
    """
    named = {c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in columns}
    bad = rows.filter(rejected)
    singles = bad.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).select("n", F.explode(F.array(*named.values())).alias("item")).groupBy("item").agg(F.sum("n").alias("n"))
    total = bad.agg(F.count(F.lit(1)).alias("all_rejected"))
    frequent = stored(singles.crossJoin(F.broadcast(total)).filter(F.col("n") >= F.col("all_rejected") * least_share).select("item"), "frequent-values")
    marked = rows.select(*[named[c].alias(c) for c in columns], F.coalesce(rejected, F.lit(False)).cast("long").alias("bad"))
    for c in columns:
        known = frequent.select(F.col("item").alias(c), F.lit(True).alias("known"))
        marked = marked.join(F.broadcast(known), c, "left").withColumn(c, F.when(F.col("known"), F.col(c))).drop("known")
    counts = marked.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    items = counts.select("n", "bad", F.array_compact(F.array(*columns)).alias("items")).filter("size(items) > 0")
    patterns = items.select("n", "bad", F.explode(_subsets("items")).alias("pattern")).groupBy("pattern").agg(F.sum("n").alias("line_rows"), F.sum("bad").alias("rejected"))
    share = F.col("rejected") >= F.col("all_rejected") * least_share
    found = stored(patterns.crossJoin(F.broadcast(total)).filter(share & (2 * F.col("rejected") >= F.col("line_rows"))), "rejection-patterns")
    parts = found.select("pattern", F.split("pattern", ", ").alias("items")).select("pattern", F.explode(_subsets("items")).alias("part")).filter("part != pattern")
    larger = parts.join(found.select(F.col("pattern").alias("part")), "part").select("pattern").distinct()
    percent = lambda a, b: F.lit(100.0) * F.col(a) / F.col(b)
    return found.join(larger, "pattern", "left_anti").select("pattern", "line_rows", "rejected", percent("rejected", "line_rows").alias("rejected_pct"), percent("rejected", "all_rejected").alias("explained_pct"))


def plain_name(name: Column) -> Column:
    """A name for comparison: lower case, no outer spaces, one space where there are several."""
    return F.regexp_replace(F.lower(F.trim(name)), " +", " ")


def closest_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each name of ``asked`` the names of ``known`` with the fewest edits: name, closest, edits.

    Both have distinct names in a column ``name``.  Names that are one edit apart become equal when at most one
    character is taken out of each, so a join on such shortened names finds
    the close ones.  The few names without any are compared with all known ones, some at a time,
    by as many tasks as the comparisons need.
    """

    def shortened(names: DataFrame, out: str) -> DataFrame:
        without = F.expr("transform(sequence(1, length(name)), i -> concat(substring(name, 1, i - 1), substring(name, i + 1)))")
        return names.select(F.col("name").alias(out), F.explode(F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, without).otherwise(F.array().cast("array<string>"))))).alias("short"))

    pairs = shortened(asked, "name").join(shortened(known, "closest"), "short").select("name", "closest").distinct()
    near = stored(pairs.withColumn("edits", F.levenshtein("name", "closest", 1)).filter("edits >= 0"), "close-names")
    left = stored(within_reach(asked.join(near, "name", "left_anti").select("name"), known), "distant-names")
    distant = left.count()
    blocks = max(1, -(-distant // NAMES_AT_A_TIME))
    # Names are few bytes but much work, so they are dealt by the number of comparisons.
    tasks = max(1, -(-known.count() * min(distant, NAMES_AT_A_TIME) // COMPARISONS_PER_TASK))
    others = known.select(F.col("name").alias("closest")).repartition(tasks)
    found = near
    for block in range(blocks):
        some = left.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block)
        compared = others.crossJoin(F.broadcast(some)).withColumn("edits", F.expr("levenshtein(name, closest, reach)"))
        found = found.unionByName(compared.filter("edits >= 0").select("name", "closest", "edits"))
    found = stored(found, "closest-names")
    fewest = found.groupBy("name").agg(F.min("edits").alias("edits"))
    return found.join(fewest, ["name", "edits"])


def within_reach(names: DataFrame, known: DataFrame) -> DataFrame:
    """Add to each name a number of edits, ``reach``, within which there is a known name.

    It is the distance to the closest of a few known names that begin or end like it.  Looking no further than
    that makes each comparison shorter and leaves hardly any pair to be kept.
    """

    def ends(df: DataFrame) -> DataFrame:
        begin = [F.concat(F.lit("<"), F.substring("name", 1, n)) for n in SHARED_ENDS]
        end = [F.concat(F.lit(">"), F.expr(f"right(name, {n})")) for n in SHARED_ENDS]
        return df.select("name", F.explode(F.array_distinct(F.array(*begin, *end))).alias("end"))

    alike = ends(known).groupBy("end").agg(F.min("name").alias("first"), F.max("name").alias("last"))
    distance = F.least(F.levenshtein("name", "first"), F.levenshtein("name", "last"))
    return ends(names).join(alike, "end").groupBy("name").agg(F.min(distance).alias("reach"))


def product_repair_suggestions(rejected: DataFrame, products: DataFrame, lost: DataFrame) -> DataFrame:
    """The kept products whose names come closest to each rejected product's.

    ``rejected`` has product_id and product_name, ``products`` the kept rows, and ``lost``
    product_id and lost_lines.  Products with a kept row need no repair, and those without a name can't have
    one.  All kept products with the fewest edits are given.
    """
    named = rejected.filter(F.col("product_id").isNotNull() & (F.trim("product_name") != "")).select("product_id", F.trim("product_name").alias("product_name")).distinct()
    open_ = stored(named.join(products, "product_id", "left_anti").withColumn("name", plain_name(F.col("product_name"))), "rejected-products")
    kept = products.select(F.col("product_id").alias("suggested_product_id"), F.col("product_name").alias("suggested_name"), plain_name(F.col("product_name")).alias("closest"), "aisle_id", "department_id")
    found = closest_names(open_.select("name").distinct(), kept.select(F.col("closest").alias("name")).distinct())
    joined = open_.join(found, "name").join(kept, "closest").join(lost, "product_id", "left")
    return joined.select("product_id", "product_name", "suggested_product_id", "suggested_name", "edits", "aisle_id", "department_id", F.coalesce("lost_lines", F.lit(0)).cast("long").alias("lost_lines"))


def row_digests(version: DataFrame, keys: Sequence[str], groups: int = 1 << 16) -> DataFrame:
    """Count, sum and exclusive or of the rows' hashes for each group of keys; the order of rows doesn't matter."""
    nulls = F.array(*[F.col(c).isNull() for c in version.columns if c not in keys])
    row = F.xxhash64(*version.columns, nulls)
    hashed = version.select(_group(keys, groups).alias("group"), row.alias("h"))
    return hashed.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h") % (1 << 31)).alias("total"), F.bit_xor("h").alias("mixed"))


def _group(keys: Sequence[str], groups: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")


def changed_rows(old: DataFrame, new: DataFrame, old_digests: DataFrame, new_digests: DataFrame, keys: Sequence[str], groups: int = 1 << 16) -> DataFrame:
    """Rows that were added, removed or changed between two versions of a table with unique ``keys``.

    Returns the keys, change, and the names of the changed columns joined by
    commas.  The digests of :func:`row_digests` are compared first, and only rows of
    groups that differ are joined.
    """
    differ = old_digests.exceptAll(new_digests).select("group").union(new_digests.exceptAll(old_digests).select("group")).distinct()
    differ = stored(differ, "changed-groups")

    def side(version: DataFrame, name: str) -> DataFrame:
        others = F.struct(*[c for c in version.columns if c not in keys])
        return version.withColumn("group", _group(keys, groups)).join(differ, "group", "left_semi").select(*keys, others.alias(name))

    both = side(old, "old").join(side(new, "new"), list(keys), "full")
    columns = [c for c in new.columns if c not in keys]
    names = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(names != "", "changed")
    told = both.select(*keys, change.alias("change"), names.alias("names")).filter("change is not null")
    return told.select(*keys, "change", F.when(F.col("change") == "changed", F.col("names")).otherwise("").alias("changed_columns"))


def with_parent_changes(own: DataFrame, rows: DataFrame, parents: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """The changes of rows that also show columns of their parents.

    ``own`` has the changes in the rows' own columns and ``parents``, by the column that names a parent, those of the
    parents, all as :func:`changed_rows` gives them; ``rows`` is the new version.  Changed columns are
    named in this order.  Only keys and names of columns are moved, not the parents' values.
    """
    touched = rows.select(*keys)
    for key, changes in parents.items():
        changed = changes.filter("change = 'changed'").select(key, F.col("changed_columns").alias(f"_{key}"))
        touched = touched.join(changed, key, "left")
    names = [f"_{key}" for key in parents]
    touched = touched.filter(F.coalesce(*names).isNotNull()).select(*keys, F.concat_ws(",", *names).alias("_parents"))
    both = own.join(touched, list(keys), "full").withColumn("change", F.coalesce("change", F.lit("changed")))
    named = F.when(F.col("change") == "changed", F.concat_ws(",", "changed_columns", "_parents")).otherwise("")
    return both.select(*keys, "change", named.alias("changed_columns"))
