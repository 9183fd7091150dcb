"""DuckDB over the source tables, for the tests that compare with reference SQL."""

from __future__ import annotations

import os

import duckdb

from coursetrail import schemas


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the seven source tables of ``source_dir`` as views."""
    con = duckdb.connect()
    for t in schemas.SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet/**/*.parquet')"
                    if os.path.isdir(f"{source_dir}/{t}.parquet")
                    else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con
