"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketry.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into the shared work folder and read it back.

    Later steps start from the files, so a lost executor repeats none of the
    work before them, and joins with the result can be split where a key is hot.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
