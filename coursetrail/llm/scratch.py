"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursetrail.session import scratch_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written as Parquet to a new shared folder and read from there.

    What follows no longer depends on the steps before it, so a lost executor costs only its
    own tasks. The folder belongs to the session's checkpoint folder and is cleared with it.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
