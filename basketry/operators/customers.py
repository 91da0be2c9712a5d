"""When customers buy a product again, and how many different customers buy over any span of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sketches of this size estimate distinct customers with a standard error of about 0.8 percent.
SKETCH_BITS = 14


def reorder_waiting_times(lines: DataFrame) -> DataFrame:
    """The share of a product's purchases that aren't followed by another after so many days.

    ``lines`` has user_id, product_id and est_order_date; lines of one customer, product and
    day are one purchase.  A purchase waits for the customer's next one of the product.  The last
    one stays open: all that is known is that it wasn't repeated up to the customer's last day with any line.
    Each product has a row for every wait that occurs: ``at_risk`` purchases waited at least that long,
    ``reorders`` of them just as long, and ``not_reordered`` multiplies the shares that
    went on waiting, so open purchases count for as long as they were watched.

    Purchases of a customer and product are one array of days, no longer than the calendar.
    """
    days = lines.groupBy("user_id", "product_id").agg(F.sort_array(F.collect_set("est_order_date")).alias("days"))
    last = days.groupBy("user_id").agg(F.max(F.element_at("days", -1)).alias("last_day"))
    n = F.size("days")
    waits = F.zip_with(F.slice("days", 1, n - 1), F.slice("days", 2, n - 1), lambda a, b: F.struct(F.datediff(b, a).alias("days"), F.lit(1).alias("again")))
    open_ = F.struct(F.datediff("last_day", F.element_at("days", -1)).alias("days"), F.lit(0).alias("again"))
    known = days.join(last, "user_id").select("product_id", F.explode(F.concat(waits, F.array(open_))).alias("w"))
    counts = known.groupBy("product_id", F.col("w.days").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.sum("w.again").alias("reorders"))
    longer = Window.partitionBy("product_id").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).filter("reorders > 0")
    shorter = Window.partitionBy("product_id").orderBy("days")
    left = F.product(1 - F.col("reorders") / F.col("at_risk")).over(shorter)
    return at_risk.select("product_id", "days", "at_risk", "reorders", left.alias("not_reordered"))


def daily_customers(lines: DataFrame) -> DataFrame:
    """Lines and a sketch of the customers for each department and day: ds, department, lines, customers.

    Rows made from different lines may stand side by side, also for one day, so
    new lines are summarised by themselves and appended.
    """
    return lines.groupBy(F.col("est_order_date").alias("ds"), F.col("department_name").alias("department")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def day_blocks(daily: DataFrame, levels: int) -> DataFrame:
    """Summaries of aligned blocks of 1, 2, 4, ... days for each department and for ALL of them.

    Returns level, block (the day number divided by 2^level), department, lines and customers.
    """
    merged = [F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers")]
    department = F.explode(F.array("department", F.lit("ALL")))
    blocks = daily.select("ds", department.alias("department"), "lines", "customers").groupBy(_day_number(F.col("ds")).alias("block"), "department").agg(*merged)
    every = [blocks.select(F.lit(0).alias("level"), "block", "department", "lines", "customers")]
    for level in range(1, levels):
        wider = every[-1].groupBy(F.floor(F.col("block") / 2).cast("int").alias("block"), "department").agg(*merged)
        every.append(wider.select(F.lit(level).alias("level"), "block", "department", "lines", "customers"))
    out = every[0]
    for e in every[1:]:
        out = out.unionByName(e)
    return out


def span_blocks(first: Column, last: Column, levels: int) -> Column:
    """The fewest aligned blocks (level, block) that make up the days from ``first`` to ``last``.

    At each level at most one block at either end doesn't fit into the next wider ones.
    The widest level takes as many as remain.
    """

    def at(level: int) -> Column:
        size = 1 << level
        low, high = F.ceil(_day_number(first) / size).cast("int"), F.floor((_day_number(last) + 1) / size).cast("int")
        ends = F.array_compact(F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1)))
        blocks = F.sequence(low, high - 1) if level == levels - 1 else ends
        return F.when(low < high, F.transform(blocks, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block"))))

    return F.flatten(F.array_compact(F.array(*map(at, range(levels)))))


def customers_in_spans(blocks: DataFrame, spans: DataFrame, levels: int) -> DataFrame:
    """Lines and estimated distinct customers of each department in each span of days.

    ``spans`` has first_ds, last_ds and any other columns.  Returns them with
    department, lines and customers, for departments with lines in the span.
    """
    pieces = spans.withColumn("_b", F.explode(span_blocks(F.col("first_ds"), F.col("last_ds"), levels))).select(*spans.columns, "_b.*")
    found = pieces.join(blocks, ["level", "block"]).groupBy(*spans.columns, "department").agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("estimate"))
    return found.select(*spans.columns, "department", "lines", F.least("estimate", "lines").alias("customers"))


def active_customers(daily: DataFrame, blocks: DataFrame, levels: int, window_days: tuple[int, ...] = (1, 7, 28, 91, 364)) -> DataFrame:
    """Lines and different customers of the last 1, 7, ... days, on every day, for each department and for ALL."""
    days = daily.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("ds"))
    spans = days.select(F.explode(F.array(*map(F.lit, window_days))).alias("window_days"), "ds")
    dated = spans.select("window_days", "ds", F.expr("date_sub(ds, window_days - 1)").alias("first_ds"), F.col("ds").alias("last_ds"))
    found = customers_in_spans(blocks, dated, levels).select("window_days", "ds", "department", "lines", "customers")
    names = daily.select("department").distinct().select(F.explode(F.array("department", F.lit("ALL"))).alias("department")).distinct()
    every = names.join(F.broadcast(spans), how="cross")  # a row for each department and day of the calendar
    filled = every.join(found, ["window_days", "ds", "department"], "left")
    return filled.select("window_days", "ds", "department", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "customers")])
