"""The six raw order exports: declared columns, existence and header checks.

Exports land as one Parquet dataset per source.  Every source is read with
its declared column list; a dataset whose column names differ fails the read
before any row is processed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each raw export, in file order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType(
        [T.StructField("department_id", T.LongType()), T.StructField("department", T.StringType())]
    ),
    "aisles": T.StructType([T.StructField("aisle_id", T.LongType()), T.StructField("aisle", T.StringType())]),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("aisle_id", T.LongType()),
            T.StructField("department_id", T.LongType()),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("eval_set", T.StringType()),
            T.StructField("order_number", T.IntegerType()),
            T.StructField("order_dow", T.IntegerType()),
            T.StructField("order_hour_of_day", T.IntegerType()),
            T.StructField("days_since_prior_order", T.DoubleType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "order_lines_prior": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("add_to_cart_order", T.IntegerType()),
            T.StructField("reordered", T.IntegerType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
}
SOURCE_SCHEMAS["order_lines_train"] = SOURCE_SCHEMAS["order_lines_prior"]

SOURCES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Columns that describe how a row landed rather than what it says.
LINEAGE_COLUMNS = ("source_file", "ingested_at")

# Rows parsed from text also carry the text, as JSON, and the names of the columns that couldn't be read.
TEXT, UNREADABLE = "_text", "_unreadable"


class MissingSourcesError(FileNotFoundError):
    """One or more raw exports are absent; the message names all of them."""


class SourceSchemaError(ValueError):
    """A raw export's column names differ from the declared ones."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def data_columns(name: str) -> list[str]:
    """The columns of a source that carry data, without landing lineage."""
    return [f.name for f in SOURCE_SCHEMAS[name].fields if f.name not in LINEAGE_COLUMNS]


def source_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can list a dataset at ``path`` (works on any file system)."""
    try:
        # Resolving the schema lists the files and reads one footer; no job runs.
        _ = spark.read.parquet(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def missing_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCES) -> list[str]:
    return [n for n in names if not source_exists(spark, source_path(source_dir, n))]


def require_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCES) -> None:
    """Fail with one error naming every absent source, before anything is read."""
    absent = missing_sources(spark, source_dir, names)
    if absent:
        raise MissingSourcesError(f"missing raw sources in {source_dir}: {', '.join(absent)}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared columns and types.

    The column names must match the declaration exactly (order aside); the
    values are returned unchanged, cast only where the file stores a narrower
    type than declared.
    """
    schema = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(source_path(source_dir, name))
    declared = [f.name for f in schema.fields]
    if sorted(df.columns) != sorted(declared):
        raise SourceSchemaError(f"{name}: columns {df.columns} do not match declared {declared}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCES) -> dict[str, DataFrame]:
    names = list(names)
    require_sources(spark, source_dir, names)
    return {n: read_source(spark, source_dir, n) for n in names}


def order_lines_union(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both line files as one set, each row tagged with its file's split."""
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    tagged = [
        df.select(*cols, F.lit(split).alias("source_split"), "source_file", "ingested_at", *[c for c in (TEXT, UNREADABLE) if c in df.columns])
        for split, df in (("prior", prior), ("train", train))
    ]
    return tagged[0].unionByName(tagged[1])
