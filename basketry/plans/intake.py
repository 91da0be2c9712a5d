"""Intake of exports that come as CSV text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import REASON
from basketry.plans.cleaning import CleanLayer, clean_layer
from basketry.session import new_run_id
from basketry.sources.csv import parsed, read_raw_csv
from basketry.sources.raw import SOURCES, MissingSourcesError
from basketry.sources.scratch import stored
from basketry.sources.store import TableStore


def land_csv_exports(spark: SparkSession, folder: str, store: TableStore) -> None:
    """Land ``<folder>/<name>.csv`` of all six exports as tables of text, unchanged.

    Absent files are named in one error before anything is written; a wrong header in
    any file fails the load, and that table isn't published.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    paths = {name: f"{folder.rstrip('/')}/{name}.csv" for name in SOURCES}
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    absent = [path for path in paths.values() if not files.exists(hadoop.Path(path))]
    if absent:
        raise MissingSourcesError(f"missing CSV exports: {', '.join(absent)}")
    texts = {name: read_raw_csv(spark, path, name) for name, path in paths.items()}
    run_id = new_run_id()
    for name, text in texts.items():
        store.write(text, "text", name, run_id)


def clean_landed_text(store: TableStore) -> CleanLayer:
    """Parse and clean the landed text; rejected rows keep their text for the quarantine.

    Cleaning passes over its rows several times, and parsing them costs more than all of that, so
    parsed rows are stored first.
    """
    return clean_layer(lambda name: stored(parsed(store.read("text", name), name), f"parsed-{name}"), lambda name, df: stored(df, name))


def outcomes(layer: CleanLayer) -> DataFrame:
    """How many input rows of each entity were kept, and how many were rejected for each reason."""
    parts = [e.flagged.select(F.lit(e.entity).alias("entity"), F.coalesce(REASON, F.lit("kept")).alias("outcome")) for e in layer.entities()]
    return reduce(DataFrame.unionByName, parts).groupBy("entity", "outcome").agg(F.count(F.lit(1)).alias("rows"))
