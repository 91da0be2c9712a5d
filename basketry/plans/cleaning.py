"""Cleaning stage: read the raw exports and build the cleaned layer lazily.

All functions taking ``(spark, source_dir)`` read the six exports under
``source_dir`` and return a DataFrame; nothing is computed until an action.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning as C
from basketry.operators.dates import add_order_dates
from basketry.plans.stages import materialized, source_state
from basketry.session import new_run_id
from basketry.sources.raw import read_source


@dataclass(frozen=True)
class CleanLayer:
    departments: C.Cleaned
    aisles: C.Cleaned
    products: C.Cleaned
    orders: C.Cleaned
    order_lines: C.Cleaned
    kept_orders: DataFrame

    def entities(self) -> list[C.Cleaned]:
        return [self.departments, self.aisles, self.products, self.orders, self.order_lines]

    def quarantine(self, run_id: str) -> DataFrame:
        return C.union_quarantine(self.entities(), run_id)


_LAYERS: dict[tuple, CleanLayer] = {}


# Tables whose rows carry the time at which they were loaded.
LOADED_OVER_TIME = ("shop_orders", "order_lines_prior", "order_lines_train")


def build_clean_layer_frames(spark: SparkSession, source_dir: str, materialize: bool = True, before: str | None = None) -> CleanLayer:
    """The five cleaned entities in dependency order, each checked against cleaned parents.

    With ``materialize`` every entity's flagged rows (each input row once,
    with its reason) are written once and read back, so the
    kept and the quarantined rows come from one evaluation of the rules, and
    the large plans are cut at entity boundaries.  The materialised layer is
    built once for each state of the source folder.  With ``before`` (a UTC time) it
    holds only the orders and lines loaded before then.
    """
    if not materialize:
        return _build_layer(spark, source_dir, False, before)
    key = (source_state(spark, source_dir), before)
    if key not in _LAYERS:
        _LAYERS[key] = _build_layer(spark, source_dir, True, before)
    return _LAYERS[key]


def _build_layer(spark: SparkSession, source_dir: str, materialize: bool, before: str | None) -> CleanLayer:
    def read(name: str) -> DataFrame:
        rows = read_source(spark, source_dir, name)
        return rows.filter(F.col("ingested_at") < F.to_timestamp(F.lit(before))) if before and name in LOADED_OVER_TIME else rows

    def keep(name: str, df: DataFrame) -> DataFrame:
        stage = f"{name}_before_{before}" if before else name
        return materialized(spark, source_dir, stage, lambda: df) if materialize else df

    return clean_layer(read, keep)


def clean_layer(read: Callable[[str], DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> CleanLayer:
    """Clean the raw tables that ``read`` returns by name; ``keep`` stores a stage's rows and reads them back.

    Tables that don't depend on each other are cleaned side by side, so the
    many short steps of the small ones take no time of their own.
    """

    def stage(name: str, c: C.Cleaned) -> C.Cleaned:
        return c.rebase(keep(f"flagged_{name}", c.flagged))

    def clean_orders() -> tuple[C.Cleaned, DataFrame]:
        orders = stage("orders", C.clean_orders(read("shop_orders")))
        return orders, keep("kept_orders", orders.kept)

    with ThreadPoolExecutor(4) as side_by_side:
        dated = side_by_side.submit(clean_orders)
        lines = side_by_side.submit(lambda: C.unique_lines(read("order_lines_prior"), read("order_lines_train")))
        aisle_stage = side_by_side.submit(lambda: stage("aisles", C.clean_aisles(read("aisles"))))
        departments = stage("departments", C.clean_departments(read("departments")))
        aisles = aisle_stage.result()
        products = stage("products", C.clean_products(read("products"), departments.kept, aisles.kept))
        orders, kept_orders = dated.result()
        lines = stage("order_lines", C.with_parents(lines.result(), kept_orders, products.kept))
    return CleanLayer(departments, aisles, products, orders, lines, kept_orders)


def cleaned_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_clean_layer_frames(spark, source_dir).departments.kept


def cleaned_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_clean_layer_frames(spark, source_dir).aisles.kept


def cleaned_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_clean_layer_frames(spark, source_dir).products.kept


def cleaned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_clean_layer_frames(spark, source_dir).kept_orders


def cleaned_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_clean_layer_frames(spark, source_dir).order_lines.kept


def estimated_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order id, customer and estimated date of every kept order."""
    return cleaned_orders(spark, source_dir).select("order_id", "user_id", "est_order_date")


def random_anchor_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates from the hashed anchor and gap sum only, without weekday alignment."""
    flagged = build_clean_layer_frames(spark, source_dir).orders.flagged
    undated = C.kept_orders_undated(flagged)
    return add_order_dates(undated, out_col="approx_date", align_weekday=False).select(
        "order_id", "user_id", "order_number", "approx_date"
    )


def quarantine_rows(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Every rejected row of all five entities with its first failed rule."""
    return build_clean_layer_frames(spark, source_dir).quarantine(run_id or new_run_id())


def order_lines_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both raw line files as one set, tagged prior or train, values unchanged."""
    from basketry.sources.raw import order_lines_union as union

    return union(
        read_source(spark, source_dir, "order_lines_prior"), read_source(spark, source_dir, "order_lines_train")
    )


def entity_counts(layer: CleanLayer) -> DataFrame:
    """Raw, kept and quarantined row counts per entity, one aggregate per table."""
    frames = []
    for part in layer.entities():
        frames.append(
            part.flagged.agg(
                F.count(F.lit(1)).alias("raw"),
                F.count_if(F.col(C.REASON).isNull()).alias("kept"),
                F.count_if(F.col(C.REASON).isNotNull()).alias("quarantined"),
            ).select(F.lit(part.entity).alias("entity"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
