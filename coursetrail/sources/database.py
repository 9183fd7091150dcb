"""Copying the live LMS database into a dated export.

:func:`jdbc_table_reader` reads each source table over JDBC in parallel slices
of about equal size; :func:`copy_tables_to_export` stamps the rows with the export
time and appends them to ``<out_dir>/<table>.parquet/``, the layout the sync
reads. Each table's rows are read once, so the export is as consistent as the
database's own reads allow; the sync's integrity checks catch rows that point
at rows another table did not yet have.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import ntz_literal
from coursetrail.sources.exports import MANIFEST, MANIFEST_TABLE, table_path

# Column each source table is sliced on for a parallel JDBC read.
PARTITION_COLUMNS: dict[str, str] = {
    "lms_user": "id",
    "lms_course": "id",
    "lms_context": "id",
    "lms_role_assignments": "userid",
    "lms_user_lastaccess": "userid",
    "lms_grade_items": "id",
    "lms_grade_grades": "userid",
}

# Source table names in the LMS database.
DATABASE_TABLES: dict[str, str] = {
    "lms_user": "mdl_user",
    "lms_course": "mdl_course",
    "lms_context": "mdl_context",
    "lms_role_assignments": "mdl_role_assignments",
    "lms_user_lastaccess": "mdl_user_lastaccess",
    "lms_grade_items": "mdl_grade_items",
    "lms_grade_grades": "mdl_grade_grades",
}


def slice_conditions(ids: DataFrame, column: str, slices: int) -> list[str]:
    """SQL conditions that cut a table into up to ``slices`` parts with about equally many rows each.

    ``ids`` holds the column alone. The bounds are approximate quantiles, so ids that bunch up don't make one
    large part. Every row, those without an id too, is in exactly one part. An id with many rows can't be cut.
    """
    shares = [k / slices for k in range(1, slices)]
    bounds = sorted(set(ids.approxQuantile(column, shares, 1 / (10 * slices)))) if shares else []
    cuts = [int(b) for b in bounds]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *inner, f"{column} > {cuts[-1]}"]


def jdbc_table_reader(spark: SparkSession, url: str, properties: dict[str, str],
                      num_partitions: int = 64) -> Callable[[str], DataFrame]:
    """A reader of source tables over JDBC, each in ``num_partitions`` slices of about equally many rows.

    The slices' bounds come from one read of the id column alone (see :func:`slice_conditions`).
    """
    def read(table: str) -> DataFrame:
        db_table, column = DATABASE_TABLES[table], PARTITION_COLUMNS[table]
        ids = spark.read.jdbc(url, f"(SELECT {column} FROM {db_table}) ids", properties=properties)
        columns = [f.name for f in schemas.SOURCE_SCHEMAS[table].fields if f.name != "snapshot_at"]
        return spark.read.jdbc(url, db_table, predicates=slice_conditions(ids, column, num_partitions), properties=properties).select(*columns)
    return read


def copy_tables_to_export(spark: SparkSession, read_table: Callable[[str], DataFrame], out_dir: str,
                          snapshot_at: _dt.datetime) -> DataFrame:
    """Append every source table, stamped ``snapshot_at``, to the export folder.

    Each table is partitioned by ``snapshot_at``, one folder per export, so a
    run of the sync lists and reads only its own export's files however many
    days the folder holds. A manifest with each table's row count, taken from
    what was written, is written last. Returns its (table_name, rows).
    """
    counts = None
    for table, schema in schemas.SOURCE_SCHEMAS.items():
        df = read_table(table)
        out = df.select(*[
            (ntz_literal(snapshot_at) if f.name == "snapshot_at" else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        path = table_path(out_dir, table)
        out.write.mode("append").partitionBy("snapshot_at").parquet(path)
        written = (spark.read.schema(schema).parquet(path)
                   .where(F.col("snapshot_at") == ntz_literal(snapshot_at))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(table).alias("table_name"), "rows"))
        counts = written if counts is None else counts.unionByName(written)
    manifest = table_path(out_dir, MANIFEST_TABLE)
    stamped = counts.withColumn("snapshot_at", ntz_literal(snapshot_at))
    stamped.select(*MANIFEST.names).coalesce(1).write.mode("append").parquet(manifest)
    return (spark.read.schema(MANIFEST).parquet(manifest)
            .where(F.col("snapshot_at") == ntz_literal(snapshot_at)).select("table_name", "rows"))
