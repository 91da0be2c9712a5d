"""A versioned Parquet table store on any Hadoop-compatible file system.

Each write goes to a fresh run folder, ``<root>/<layer>/<table>/runs/<run_id>``,
so nothing is ever deleted or overwritten in place.  A table becomes visible
only when its run is *published*: a one-row record appended to the table's
``_published`` log.  Readers take the latest published run.  This gives the
"check, then publish" order that Parquet lacks on its own: a failed check
leaves the previous version in place, and a re-run replaces it atomically.

Append-only history tables (check results, alerts) use :meth:`append`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


class TableNotFoundError(LookupError):
    """No published version of the table exists."""


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def run_path(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.table_dir(layer, name)}/runs/{run_id}"

    def _log_path(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_published"

    # -- writing -----------------------------------------------------------
    def stage(self, df: DataFrame, layer: str, name: str, run_id: str) -> int:
        """Write ``df`` into a new run folder without publishing it.

        Returns the number of rows written, measured while writing.
        """
        obs = Observation(f"rows_{layer}_{name}_{run_id}".replace("-", "_").replace(".", "_"))
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").option("compression", "zstd").parquet(self.run_path(layer, name, run_id))
        return int(obs.get["rows"])

    def publish(self, layer: str, name: str, run_id: str, rows: int | None = None) -> None:
        """Make a staged run the current version of the table."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(run_id, now, rows)], _PUBLISH_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log_path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, run_id: str) -> int:
        """Stage and publish in one step (for tables without a gate)."""
        rows = self.stage(df, layer, name, run_id)
        self.publish(layer, name, run_id, rows)
        return rows

    def append(self, df: DataFrame, layer: str, name: str) -> int:
        """Append rows to a history table (never rewritten)."""
        obs = Observation(f"append_{layer}_{name}".replace("-", "_"))
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            f"{self.table_dir(layer, name)}/history"
        )
        return int(obs.get["rows"])

    # -- reading -----------------------------------------------------------
    def current_run(self, layer: str, name: str) -> str | None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._log_path(layer, name))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        log = self.spark.read.schema(_PUBLISH_SCHEMA).json(self._log_path(layer, name))
        row = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
        return None if row is None else row["run_id"]

    def exists(self, layer: str, name: str) -> bool:
        return self.current_run(layer, name) is not None

    def require(self, *tables: tuple[str, str]) -> None:
        """Fail with one error naming every (layer, name) that has no published version."""
        absent = [f"{layer}.{name}" for layer, name in tables if not self.exists(layer, name)]
        if absent:
            raise TableNotFoundError(f"no published version under {self.root}: {', '.join(absent)}")

    def read(self, layer: str, name: str) -> DataFrame:
        run_id = self.current_run(layer, name)
        if run_id is None:
            raise TableNotFoundError(f"{layer}.{name} has no published version under {self.root}")
        return self.spark.read.parquet(self.run_path(layer, name, run_id))

    def read_history(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_dir(layer, name)}/history")
