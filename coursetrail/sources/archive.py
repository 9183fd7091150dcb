"""An archive of the daily exports that keeps each one as its changes against the one before.

Most rows of a full daily copy are those of the day before. The archive writes the first export whole and of each later
one only the rows that came or went, with how many copies::

    <archive>/changes/<table>/attempt=<uuid>/snapshot_at=<stamp>/    (the table's columns, copies)
    <archive>/log/                                                   one row per table and export

An export is archived once the log names it, so a job that stopped half-way leaves nothing that is read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursetrail import schemas
from coursetrail.functions import ntz_literal
from coursetrail.sources.exports import export_times, read_source
from coursetrail.sources.fs import path_exists

LOG_SCHEMA = "table_name string, snapshot_at timestamp_ntz, added long, removed long, unchanged long, path string"


def _columns(table: str) -> list[str]:
    return [f.name for f in schemas.SOURCE_SCHEMAS[table] if f.name != "snapshot_at"]


def archive_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One row per table and archived export: rows added, removed and unchanged, and where its changes lie."""
    folder = f"{archive_dir}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], LOG_SCHEMA)


def _held(spark: SparkSession, archive_dir: str, table: str, snapshot_at: _dt.datetime) -> DataFrame:
    """The distinct rows of an archived export with their ``copies``: the sum of all changes up to it."""
    logged = archive_log(spark, archive_dir).where((F.col("table_name") == table) & (F.col("snapshot_at") <= ntz_literal(snapshot_at)))
    schema = T.StructType([*schemas.SOURCE_SCHEMAS[table].fields, T.StructField("copies", T.LongType())])
    reader = spark.read.schema(schema).option("basePath", f"{archive_dir}/changes/{table}")
    changes = reader.parquet(*sorted(r.path for r in logged.select("path").distinct().collect()))
    return (changes.where(F.col("snapshot_at") <= ntz_literal(snapshot_at))
            .groupBy(*_columns(table)).agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0))


def rebuild_export(spark: SparkSession, archive_dir: str, table: str, snapshot_at: _dt.datetime) -> DataFrame:
    """One table of an archived export as it was, repeated rows included."""
    if archive_log(spark, archive_dir).where(F.col("snapshot_at") == ntz_literal(snapshot_at)).isEmpty():
        raise ValueError(f"{archive_dir} holds no export of {snapshot_at}")
    rows = _held(spark, archive_dir, table, snapshot_at)
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*_columns(table), ntz_literal(snapshot_at).alias("snapshot_at")))


def _changes(spark: SparkSession, source_dir: str, archive_dir: str, table: str, last: _dt.datetime | None,
             pending: list[_dt.datetime]) -> DataFrame:
    """The rows that came (``copies`` > 0) or went (< 0) with each pending export.

    Each row counts for its own export and against the next one, so one aggregation compares all neighbours.
    """
    counts = [(ts, ts, 1) for ts in pending] + [(ts, following, -1) for ts, following in zip(pending, pending[1:])]
    steps = spark.createDataFrame(counts, "snapshot_at timestamp_ntz, _at timestamp_ntz, copies long")
    rows = read_source(spark, source_dir, table).join(F.broadcast(steps), "snapshot_at").drop("snapshot_at")
    if last is not None:
        before = _held(spark, archive_dir, table, last)
        rows = rows.unionByName(before.withColumn("copies", -F.col("copies")).withColumn("_at", ntz_literal(pending[0])))
    return (rows.groupBy(*_columns(table), F.col("_at").alias("snapshot_at"))
            .agg(F.sum("copies").alias("copies")).where(F.col("copies") != 0))


def archive_exports(spark: SparkSession, source_dir: str, archive_dir: str) -> DataFrame:
    """Archive every export of ``source_dir`` that is later than the last archived one; returns the log without paths.

    Exports are the distinct stamps of all seven tables. Values compare exactly and two NULLs are equal, so a changed
    row counts as one removed and one added. Exports already archived may be gone from ``source_dir``.
    """
    last = archive_log(spark, archive_dir).agg(F.max("snapshot_at")).first()[0]
    pending = export_times(spark, source_dir, after=last)
    entries = []
    attempt = uuid.uuid4().hex
    for table in schemas.SOURCE_TABLES if pending else ():
        path = f"{archive_dir}/changes/{table}/attempt={attempt}"
        changes = _changes(spark, source_dir, archive_dir, table, last, pending)
        changes.write.mode("errorifexists").partitionBy("snapshot_at").parquet(path)
        written = spark.read.schema(changes.schema).parquet(path).groupBy("snapshot_at").agg(
            F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed"))
        moved = {r.snapshot_at: (r.added, r.removed) for r in written.collect()}
        sizes = dict(read_source(spark, source_dir, table).groupBy("snapshot_at").count().collect())
        for ts in pending:
            added, removed = moved.get(ts, (0, 0))
            entries.append((table, ts, added, removed, sizes.get(ts, 0) - added, path))
    if entries:
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{archive_dir}/log")
    return archive_log(spark, archive_dir).drop("path")
