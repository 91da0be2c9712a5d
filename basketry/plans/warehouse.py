"""Raw-table jobs: landing, the typed star schema, inventory and integrity counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import new_run_id, work_root
from basketry.sources.raw import SOURCES, read_source, read_sources, require_sources, source_exists, source_path
from basketry.sources.store import TableStore


def default_store(spark: SparkSession) -> TableStore:
    """The table store at ``spark.basketry.store``, where later applications find its tables.

    Without that setting it lies in the application's own part of the shared work folder.
    """
    return TableStore(spark, spark.conf.get("spark.basketry.store", None) or f"{work_root(spark)}/warehouse")


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int | None]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, rows bigint")


def land_raw_sources(spark: SparkSession, source_dir: str, store: TableStore | None = None, run_id: str | None = None) -> DataFrame:
    """Land the six exports unchanged, with a ``run_id`` column, one raw table each.

    Every source is checked for existence and declared columns before the
    first write.  Row counts are measured while writing.
    """
    store = store or default_store(spark)
    run_id = run_id or new_run_id()
    frames = read_sources(spark, source_dir)
    counts = []
    for name, df in frames.items():
        rows = store.write(df.withColumn("run_id", F.lit(run_id)), "raw", name, run_id)
        counts.append((name, rows))
    return _counts_frame(spark, counts, "source")


def table_row_counts(spark: SparkSession, source_dir: str, tables: Iterable[str] = SOURCES) -> DataFrame:
    """Rows per input table; a table that does not exist is listed with NULL rows.

    The counts of all present tables are one union of global aggregates, so
    they run as a single job.
    """
    tables = list(tables)
    present = [t for t in tables if source_exists(spark, source_path(source_dir, t))]
    parts = [spark.read.parquet(source_path(source_dir, t)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in present]
    missing = [t for t in tables if t not in present]
    if missing:
        parts.append(spark.createDataFrame([(t, None) for t in missing], "table_name string, rows bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from basketry.sources.raw import order_lines_union

    return order_lines_union(read_source(spark, source_dir, "order_lines_prior"), read_source(spark, source_dir, "order_lines_train"))


def orphan_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line file: rows whose order id is absent from the order export, and all rows.

    Lines are counted by order first, so an id on very many lines, NULL for one, is a
    single row in the left join against the distinct order ids.
    """
    order_ids = read_source(spark, source_dir, "shop_orders").select("order_id").distinct().withColumn("_hit", F.lit(True))
    by_order = _all_lines(spark, source_dir).groupBy("source_split", "order_id").agg(F.count(F.lit(1)).alias("n"))
    counted = by_order.join(order_ids, "order_id", "left").groupBy("source_split").agg(
        F.sum(F.when(F.col("_hit").isNull(), F.col("n"))).alias("orphan_lines"), F.sum("n").alias("lines")
    )
    splits = spark.createDataFrame([("prior",), ("train",)], "source_split string")
    return splits.join(counted, "source_split", "left").select(
        "source_split",
        F.coalesce("orphan_lines", F.lit(0)).cast("bigint").alias("orphan_lines"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def unknown_product_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows whose department or aisle id is not in its lookup (NULL counts as unknown)."""
    deps = read_source(spark, source_dir, "departments").select("department_id").distinct().withColumn("_d", F.lit(True))
    ais = read_source(spark, source_dir, "aisles").select("aisle_id").distinct().withColumn("_a", F.lit(True))
    products = read_source(spark, source_dir, "products")
    flagged = products.join(deps, "department_id", "left").join(ais, "aisle_id", "left").select(
        "product_id",
        "department_id",
        "aisle_id",
        F.col("_d").isNull().alias("unknown_department"),
        F.col("_a").isNull().alias("unknown_aisle"),
    )
    return flagged.filter(F.col("unknown_department") | F.col("unknown_aisle"))


def warehouse_validation_from(products: DataFrame, orders: DataFrame, lines: DataFrame, departments: DataFrame) -> DataFrame:
    """The four integrity counts that must be zero, as (check_name, violations, passed)."""
    order_ids = orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    dep_ids = departments.select("department_id").distinct().withColumn("_d", F.lit(True))
    p = products.join(dep_ids, "department_id", "left").agg(
        F.count_if(F.col("product_name").isNull()).alias("null_product_names"),
        F.count_if(F.col("_d").isNull()).alias("products_without_department"),
    )
    o = orders.agg(F.count_if(F.col("order_dow").isNull()).alias("null_order_dow"))
    by_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).join(order_ids, "order_id", "left")
    li = by_order.agg(F.coalesce(F.sum(F.when(F.col("_o").isNull(), F.col("n"))), F.lit(0)).alias("orphan_lines"))
    m = p.crossJoin(o).crossJoin(li)
    names = ["null_product_names", "null_order_dow", "orphan_lines", "products_without_department"]
    return m.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("check_name"),
                        F.col(n).cast("bigint").alias("violations"),
                        (F.col(n) == 0).alias("passed"),
                    )
                    for n in names
                ]
            )
        )
    )


def warehouse_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_validation_from(
        read_source(spark, source_dir, "products"),
        read_source(spark, source_dir, "shop_orders"),
        _all_lines(spark, source_dir),
        read_source(spark, source_dir, "departments"),
    )


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The typed star schema: three dimensions and two facts with the renamed columns."""
    require_sources(spark, source_dir)
    r = {n: read_source(spark, source_dir, n) for n in SOURCES}
    return {
        "dim_departments": r["departments"].select("department_id", F.col("department").alias("department_name")),
        "dim_aisles": r["aisles"].select("aisle_id", F.col("aisle").alias("aisle_name")),
        "dim_products": r["products"].select("product_id", "product_name", "aisle_id", "department_id"),
        "fact_orders": r["shop_orders"].select(
            "order_id",
            "user_id",
            "eval_set",
            "order_number",
            "order_dow",
            F.col("order_hour_of_day").alias("order_hour"),
            F.col("days_since_prior_order").alias("days_since_prior"),
        ),
        "fact_order_items": r["order_lines_prior"]
        .select("order_id", "product_id", "add_to_cart_order", F.col("reordered").alias("is_reordered"))
        .unionByName(
            r["order_lines_train"].select(
                "order_id", "product_id", "add_to_cart_order", F.col("reordered").alias("is_reordered")
            )
        ),
    }


def local_warehouse_load(spark: SparkSession, source_dir: str, store: TableStore | None = None, run_id: str | None = None) -> DataFrame:
    """Write the five star tables (values as typed, nothing cleaned) and validate them."""
    store = store or default_store(spark)
    run_id = run_id or new_run_id()
    counts = [(name, store.write(df, "star", name, run_id)) for name, df in star_tables(spark, source_dir).items()]
    validation = warehouse_validation_from(
        store.read("star", "dim_products"),
        store.read("star", "fact_orders").select("order_id", "order_dow"),
        store.read("star", "fact_order_items"),
        store.read("star", "dim_departments"),
    )
    store.write(validation, "star", "warehouse_validation", run_id)
    return _counts_frame(spark, counts, "table_name")


def late_line_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days between a line landing and the first landing of its order header.

    Each order has one first landing, so a task looks these up in a hash table and takes its
    lines as they come; sorting them for the join would need several times the memory.
    """
    first_seen = read_source(spark, source_dir, "shop_orders").groupBy("order_id").agg(
        F.min("ingested_at").alias("_order_at")
    )
    lines = _all_lines(spark, source_dir).join(first_seen.hint("shuffle_hash"), "order_id", "inner")
    micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("_order_at"))
    late = F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint")
    return lines.groupBy("source_split", late.alias("lateness_days")).agg(F.count(F.lit(1)).alias("lines"))


TABLE_ROW_COUNTS_SQL = """
SELECT 'departments' AS table_name, count(*) AS rows FROM departments UNION ALL
SELECT 'aisles', count(*) FROM aisles UNION ALL
SELECT 'products', count(*) FROM products UNION ALL
SELECT 'shop_orders', count(*) FROM shop_orders UNION ALL
SELECT 'order_lines_prior', count(*) FROM order_lines_prior UNION ALL
SELECT 'order_lines_train', count(*) FROM order_lines_train
"""

ORPHAN_LINE_COUNT_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)
SELECT 'prior' AS source_split, count(*) FILTER (WHERE i.order_id IS NULL) AS orphan_lines, count(*) AS lines
FROM order_lines_prior l LEFT JOIN ids i ON l.order_id = i.order_id
UNION ALL
SELECT 'train', count(*) FILTER (WHERE i.order_id IS NULL), count(*)
FROM order_lines_train l LEFT JOIN ids i ON l.order_id = i.order_id
"""

UNKNOWN_PRODUCT_DIMENSIONS_SQL = """
WITH d AS (SELECT DISTINCT department_id FROM departments WHERE department_id IS NOT NULL),
a AS (SELECT DISTINCT aisle_id FROM aisles WHERE aisle_id IS NOT NULL),
f AS (SELECT p.product_id, p.department_id, p.aisle_id, d.department_id IS NULL AS unknown_department,
             a.aisle_id IS NULL AS unknown_aisle
      FROM products p LEFT JOIN d ON p.department_id = d.department_id LEFT JOIN a ON p.aisle_id = a.aisle_id)
SELECT * FROM f WHERE unknown_department OR unknown_aisle
"""

WAREHOUSE_VALIDATION_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
lines AS (SELECT order_id FROM order_lines_prior UNION ALL SELECT order_id FROM order_lines_train),
deps AS (SELECT DISTINCT department_id FROM departments WHERE department_id IS NOT NULL),
m AS (
  SELECT (SELECT count(*) FROM products WHERE product_name IS NULL) AS null_product_names,
         (SELECT count(*) FROM shop_orders WHERE order_dow IS NULL) AS null_order_dow,
         (SELECT count(*) FROM lines l LEFT JOIN ids i ON l.order_id = i.order_id WHERE i.order_id IS NULL)
           AS orphan_lines,
         (SELECT count(*) FROM products p LEFT JOIN deps d ON p.department_id = d.department_id
          WHERE d.department_id IS NULL) AS products_without_department)
SELECT 'null_product_names' AS check_name, null_product_names AS violations, null_product_names = 0 AS passed FROM m
UNION ALL SELECT 'null_order_dow', null_order_dow, null_order_dow = 0 FROM m
UNION ALL SELECT 'orphan_lines', orphan_lines, orphan_lines = 0 FROM m
UNION ALL SELECT 'products_without_department', products_without_department, products_without_department = 0 FROM m
"""

LATE_LINE_ARRIVALS_SQL = """
WITH first_seen AS (SELECT order_id, min(ingested_at) AS order_at FROM shop_orders GROUP BY 1),
lines AS (SELECT order_id, ingested_at, 'prior' AS source_split FROM order_lines_prior
          UNION ALL SELECT order_id, ingested_at, 'train' FROM order_lines_train)
SELECT l.source_split, floor((epoch_us(l.ingested_at) - epoch_us(f.order_at)) / 86400000000.0::DOUBLE)::BIGINT
         AS lateness_days, count(*) AS lines
FROM lines l JOIN first_seen f ON l.order_id = f.order_id GROUP BY 1, 2
"""
