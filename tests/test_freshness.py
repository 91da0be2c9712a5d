"""Stages follow their source folder, and hot keys are resolved like any other."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from basketry.plans import marts
from basketry.plans.models import in_training_order
from basketry.sources.raw import SOURCE_SCHEMAS


def test_rows_that_land_later_in_a_session_are_counted(spark, small_dir, tmp_path):
    for name in SOURCE_SCHEMAS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = marts.headline_counts(spark, str(tmp_path)).first()
    more = spark.read.parquet(f"{small_dir}/shop_orders.parquet").withColumn("order_id", F.col("order_id") + 10**15)
    more.write.mode("append").parquet(f"{tmp_path}/shop_orders.parquet")
    after = marts.headline_counts(spark, str(tmp_path)).first()
    assert (after.total_orders, after.total_lines) == (2 * before.total_orders, before.total_lines)
    shutil.rmtree(tmp_path)


def test_training_rows_keep_their_partition_and_order(spark):
    rows = spark.range(900).select((F.col("id") % 9).cast("string").alias("department"), (F.col("id") / 9).cast("int").alias("ds"))
    placed = lambda df: in_training_order(df).select("*", F.spark_partition_id()).collect()
    assert placed(rows) == placed(rows.orderBy(F.rand(3)).repartition(5))
