"""Reading the LMS source exports.

An export folder holds one Parquet dataset per source table, named
``<table>.parquet`` (a file or a folder of part files). Each table holds one or
more full daily exports told apart by ``snapshot_at``. Every read uses the
declared source schema, so a drifting file cannot change column types. A table
partitioned by ``snapshot_at`` (``snapshot_at=<stamp>`` folders, as
:func:`coursetrail.sources.database.copy_tables_to_export` writes) reads the
same, and reading one export then prunes to its folder.

A manifest, :data:`MANIFEST_TABLE`, may announce how many rows each table of an export has. It is
written last. A stream needs it to tell an empty table from one that is still on its way.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursetrail import schemas
from coursetrail.functions import ntz_literal


MANIFEST_TABLE = "lms_export"
MANIFEST = T.StructType([
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str,
                snapshot_at: _dt.datetime | None = None) -> DataFrame:
    """One source table with its declared schema; only one export if ``snapshot_at`` is given.

    The export filter prunes partition folders when the table is partitioned by
    ``snapshot_at``, and is otherwise pushed into the Parquet scan, where
    row-group statistics skip the other exports' rows.
    """
    df = spark.read.schema(schemas.SOURCE_SCHEMAS[table]).parquet(table_path(source_dir, table))
    if snapshot_at is not None:
        df = df.where(F.col("snapshot_at") == ntz_literal(snapshot_at))
    return df


class ExportSource:
    """The seven source tables of one export folder, optionally narrowed to one export."""

    def __init__(self, spark: SparkSession, source_dir: str, snapshot_at: _dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.snapshot_at = snapshot_at

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.snapshot_at)

    def at(self, snapshot_at: _dt.datetime) -> "ExportSource":
        return ExportSource(self.spark, self.source_dir, snapshot_at)


def export_times(spark: SparkSession, source_dir: str,
                 tables: Iterable[str] = schemas.SOURCE_TABLES, after: _dt.datetime | None = None) -> list[_dt.datetime]:
    """Every distinct ``snapshot_at`` in the export folder, or only those after a given one, oldest first.

    Only the one column is read from each table, and the result holds one value
    per daily export, so it is small enough to bring to the driver.
    """
    stamps = None
    for t in tables:
        s = read_source(spark, source_dir, t).select("snapshot_at").where(F.col("snapshot_at").isNotNull())
        if after is not None:
            s = s.where(F.col("snapshot_at") > ntz_literal(after))
        stamps = s if stamps is None else stamps.unionByName(s)
    rows = stamps.distinct().orderBy("snapshot_at").collect()
    return [r.snapshot_at for r in rows]
