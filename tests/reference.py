"""Run reference SQL in DuckDB and compare its rows with a DataFrame's."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ["departments", "aisles", "products", "shop_orders", "order_lines_prior", "order_lines_train"]


def run_duckdb(source_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL with the raw exports registered as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (str, bytes)) and pd.isna(x)) else _norm(x) for x in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    assert rows_of(got) == rows_of(duck_df)
