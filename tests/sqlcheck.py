"""Runs reference SQL in DuckDB over a folder of Parquet tables."""

from pathlib import Path

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    with duckdb_over(folder) as con:
        return con.execute(sql).df()
