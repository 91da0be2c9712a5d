"""Calendar dates for orders that only carry relative gaps.

Orders record the customer's sequence number, weekday and the days since the
previous order, but no date.  A date is rebuilt per customer from:

* an anchor of 0-89 days after 2024-01-01, taken from Spark's 64-bit xxHash
  of the customer id (so it is the same on any cluster and for any ordering
  of the input);
* optionally a shift of 0-6 days that puts order 1 on its recorded weekday;
* the running sum of gaps over the customer's orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Day zero of the estimated calendar, its weekday (Sunday = 0), the anchor
# window length and the hash seed mixed into the customer id.
START_DATE = "2024-01-01"
START_DOW = 1
ANCHOR_DAYS = 90
ANCHOR_SEED = 42


def anchor_days(user_id: Column | str) -> Column:
    """``pmod(xxhash64(user_id as BIGINT, 42), 90)``: users 1, 2, 3 get 16, 4, 73."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.pmod(F.xxhash64(u.cast("bigint"), F.lit(ANCHOR_SEED)), F.lit(ANCHOR_DAYS))


# Orders per block of a customer's sequence numbers: running sums are taken
# within a block and then shifted by the totals of the earlier blocks.
SEQ_BLOCK = 1024


def add_order_dates(
    orders: DataFrame,
    out_col: str = "est_order_date",
    align_weekday: bool = True,
    user_col: str = "user_id",
    seq_col: str = "order_number",
    dow_col: str = "order_dow",
    gap_col: str = "days_since_prior",
    tie_col: str = "order_id",
) -> DataFrame:
    """Add an estimated date to every order.

    ``date = START_DATE + trunc(anchor + shift + running_gap_sum)`` where the
    running sum treats a NULL gap as 0 and includes the current order, over
    the customer's orders by sequence number then order id.  With
    ``align_weekday`` the shift is ``pmod(first_dow - pmod(anchor + 1, 7), 7)``
    (0 for a customer without order 1); without it the shift is 0.

    The running sum is a two-level prefix sum so that no customer, however
    long the history, is processed by a single task: a window runs within
    blocks of ``SEQ_BLOCK`` sequence numbers, and a small per-(customer,
    block) table supplies each block's offset and the weekday of order 1.
    For histories shorter than a block the result is the plain running sum.
    """
    gap0 = F.coalesce(F.col(gap_col), F.lit(0.0))
    seq = F.col(seq_col)
    blocked = orders.withColumn("_blk", F.floor(seq / F.lit(SEQ_BLOCK)))
    w = Window.partitionBy(user_col, "_blk").orderBy(seq.asc(), F.col(tie_col).asc())
    local = blocked.withColumn("_local", F.sum(gap0).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_block = blocked.groupBy(user_col, "_blk").agg(
        F.sum(gap0).alias("_bt"),
        F.min(F.when(seq == 1, F.struct(F.col(tie_col).alias("t"), F.col(dow_col).alias("d")))).alias("_f"),
    )
    wb = Window.partitionBy(user_col).orderBy("_blk")
    offsets = per_block.select(
        user_col,
        "_blk",
        F.coalesce(F.sum("_bt").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_off"),
        F.min("_f").over(Window.partitionBy(user_col)).getField("d").alias("_first_dow"),
    )
    anchor = anchor_days(user_col)
    if align_weekday:
        shift = F.coalesce(
            F.pmod(F.col("_first_dow") - F.pmod(anchor + F.lit(START_DOW), F.lit(7)), F.lit(7)), F.lit(0)
        )
    else:
        shift = F.lit(0)
    offset = (anchor + shift).cast("double") + (F.col("_off") + F.col("_local"))
    return (
        local.join(offsets, [user_col, "_blk"])
        .withColumn(out_col, F.date_add(F.to_date(F.lit(START_DATE)), offset.cast("int")))
        .drop("_blk", "_local", "_off", "_first_dow")
    )
