"""Keep the cleaned orders, the wide line table and daily demand current from landing files.

Spark's own file sink collects what arrives: each micro-batch is judged row by
row and appended to the folder of its table, and the sink's log and the
checkpoint beside it see to it that a batch redone after a stop counts once.
:meth:`StreamedTables.refresh` then works out the current tables from all rows
that have arrived, with the operators of the batch jobs.  A late order 1 thus
moves its customer's earlier dates, a line that came before its order joins it,
and late lines change old days of demand, whatever the files' order and cut.

A micro-batch costs as much as its own rows.  A refresh costs as much as
cleaning the whole history, so its interval is a choice of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators import cleaning as C
from basketry.operators.marts import department_daily_demand
from basketry.session import new_run_id
from basketry.sources.raw import SOURCE_SCHEMAS, data_columns
from basketry.sources.scratch import stored
from basketry.sources.store import TableStore

LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("source_split", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LAYER = "streamed"
# All lines that have arrived, each with its order and product or the reason why it is rejected.
JUDGED_LINES = "judged_order_lines"


class StreamedTables:
    """Tables under one shared folder, fed by one landing folder of orders and one of order lines."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame | None = None):
        """``products`` is the cleaned catalogue, which only order lines need."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products
        self.store = TableStore(spark, f"{self.root}/tables")

    # -- arriving rows ---------------------------------------------------------
    def take_orders(self, landing_dir: str, files_per_batch: int = 1000) -> None:
        """Take in the order files that landed since the last call, and stop."""
        self._take("orders", landing_dir, SOURCE_SCHEMAS["shop_orders"], C.flag_order_rows, files_per_batch)

    def take_lines(self, landing_dir: str, files_per_batch: int = 1000) -> None:
        """Take in the files of order lines that landed since the last call, and stop."""
        self._take("order_lines", landing_dir, LINE_SCHEMA, C.flag_line_rows, files_per_batch)

    def _take(self, table: str, landing_dir: str, schema: T.StructType, judge: Callable[[DataFrame], DataFrame], files_per_batch: int) -> None:
        landed = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
        sink = judge(landed).writeStream.format("parquet").option("compression", "zstd").option("checkpointLocation", f"{self.root}/checkpoints/{table}")
        # Raises where the stream failed.
        sink.trigger(availableNow=True).start(f"{self.root}/arrived/{table}").awaitTermination()

    def _arrived(self, table: str, schema: T.StructType, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """All rows taken in so far, each with the reason of the row rule that it breaks."""
        none = judge(self.spark.createDataFrame([], schema))
        log = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/arrived/{table}/_spark_metadata")
        if not log.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
            return none
        return self.spark.read.schema(none.schema).parquet(f"{self.root}/arrived/{table}")

    # -- current tables --------------------------------------------------------
    def refresh(self) -> None:
        """Bring orders, order_lines, daily_demand and quarantine up to date with all that has arrived.

        All are written before the first is published, so a refresh that fails
        leaves the tables as they were.  A line without a known order is in the
        quarantine until a refresh after its order's arrival.  Lines are stored once, with
        the reason of each rejected one, and :meth:`read` picks the kept ones.

        Without a catalogue only orders and their quarantine are worked out.
        """
        run_id = new_run_id()
        rows: dict[str, int] = {}

        def staged(df: DataFrame, name: str) -> DataFrame:
            rows[name] = self.store.stage(df, LAYER, name, run_id)
            return self.spark.read.schema(df.schema).parquet(self.store.run_path(LAYER, name, run_id))

        flagged = C.flag_order_duplicates(self._arrived("orders", SOURCE_SCHEMAS["shop_orders"], C.flag_order_rows))
        orders = C.Cleaned("orders", stored(flagged, "streamed-orders"), C.keep_orders, tuple(data_columns("shop_orders")), True)
        dated = staged(orders.kept, "orders")
        judged = [orders]
        if self.products is not None:
            unique = C.flag_line_duplicates(self._arrived("order_lines", LINE_SCHEMA, C.flag_line_rows))
            lines = C.with_parents(unique, dated, self.products)
            lines = lines.rebase(staged(lines.flagged, JUDGED_LINES))
            staged(department_daily_demand(lines.kept), "daily_demand")
            judged.append(lines)
        staged(C.union_quarantine(judged, run_id), "quarantine")
        for name, n in rows.items():
            self.store.publish(LAYER, name, run_id, n)

    def read(self, table: str) -> DataFrame:
        """orders, order_lines, daily_demand or quarantine, as of the last refresh."""
        if table == "order_lines":
            return C.keep_order_lines(self.store.read(LAYER, JUDGED_LINES))
        return self.store.read(LAYER, table)
