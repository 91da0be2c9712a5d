"""Ordered groups that are cut into chunks, so that a group of any size is shared out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import stored


def in_chunks(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Store `df` with a column `chunk`: the rows of a group in order, cut wherever a partition ends.

    Rows are dealt to partitions by ranges of (group, order), so a group that
    holds a third of all rows fills many chunks, one after the other.  A window
    over (group, chunk) sees one partition's rows at most; what it needs from
    the chunks before comes from one row for each chunk.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return stored(df.repartitionByRange(parts, group, *order).withColumn("chunk", F.spark_partition_id()), name)
