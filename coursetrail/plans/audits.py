"""Data-quality audits of the source exports and of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import fold, full_name, ntz_literal
from coursetrail.operators.integrity import check_unique, check_users
from coursetrail.operators.series import ordered_arrays
from coursetrail.sources.exports import export_times, read_source
from coursetrail.sources.warehouse import Warehouse

# Source columns that refer to another source table: (table, column, parent
# table, parent column, condition on the referring rows).
REFERENCES: tuple[tuple[str, str, str, str, str | None], ...] = (
    ("lms_role_assignments", "userid", "lms_user", "id", None),
    ("lms_role_assignments", "contextid", "lms_context", "id", None),
    ("lms_user_lastaccess", "userid", "lms_user", "id", None),
    ("lms_user_lastaccess", "courseid", "lms_course", "id", None),
    ("lms_grade_items", "courseid", "lms_course", "id", None),
    ("lms_grade_grades", "userid", "lms_user", "id", None),
    ("lms_grade_grades", "itemid", "lms_grade_items", "id", None),
    ("lms_context", "instanceid", "lms_course", "id", f"contextlevel = {schemas.COURSE_CONTEXT_LEVEL}"),
)


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source key values held by more than one row of one export.

    (table_name, snapshot_at, key1, key2, copies); key2 is NULL for one-column keys.
    """
    out = None
    for table, keys in schemas.SOURCE_KEYS.items():
        df = read_source(spark, source_dir, table)
        dup = check_unique(df, ["snapshot_at", *keys]).select(
            F.lit(table).alias("table_name"), "snapshot_at",
            F.col(keys[0]).cast("long").alias("key1"),
            (F.col(keys[1]).cast("long") if len(keys) > 1 else F.lit(None).cast("long")).alias("key2"),
            F.col("copies").cast("long").alias("copies"))
        out = dup if out is None else out.unionByName(dup)
    return out


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference and export, how many referring rows find no parent row in the same export.

    (table_name, column_name, snapshot_at, orphans), zeros included. Referring
    rows are first counted per key value, so a value held by a large share of
    the rows is one row by the time it meets the parent keys.
    """
    exports = export_times(spark, source_dir)
    grid_rows = [(t, c, ts) for t, c, _, _, _ in REFERENCES for ts in exports]
    grid = spark.createDataFrame(grid_rows, "table_name string, column_name string, snapshot_at timestamp_ntz")
    counts = None
    for table, column, parent, parent_col, condition in REFERENCES:
        refs = read_source(spark, source_dir, table)
        if condition:
            refs = refs.where(condition)
        per_key = (refs.where(F.col(column).isNotNull())
                   .groupBy("snapshot_at", F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n")))
        parents = read_source(spark, source_dir, parent).select("snapshot_at", F.col(parent_col).alias("_key"))
        orphans = (per_key.join(parents, ["snapshot_at", "_key"], "left_anti")
                   .groupBy("snapshot_at").agg(F.sum("_n").alias("orphans"))
                   .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           "snapshot_at", "orphans"))
        counts = orphans if counts is None else counts.unionByName(orphans)
    return (grid.join(counts, ["table_name", "column_name", "snapshot_at"], "left")
            .select("table_name", "column_name", "snapshot_at",
                    F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans")))


def namesake_users(wh: Warehouse) -> DataFrame:
    """Folded full names shared by two or more warehouse users: (name_key, users, user_ids)."""
    users = wh.table("users").select("id", fold(full_name("firstname", "lastname")).alias("name_key"))
    shared = (users.groupBy("name_key").agg(F.count(F.lit(1)).alias("users"))
              .where(F.col("users") > 1))
    members = users.join(shared.select("name_key"), "name_key", "left_semi")
    ids = ordered_arrays(members, "name_key", ["id"], ["id"])
    return (shared.join(ids, "name_key")
            .select("name_key", F.col("users").cast("long").alias("users"),
                    F.col("id").cast("array<int>").alias("user_ids")))


def _export_index(exports: list[_dt.datetime], col: str) -> "F.Column":
    """Position (1-based) of an export stamp among ``exports``; the list holds one stamp per export."""
    mapping = F.create_map(*[x for i, ts in enumerate(exports, 1) for x in (ntz_literal(ts), F.lit(i))])
    return F.element_at(mapping, F.col(col))


def lingering_deleted_users(spark: SparkSession, wh: Warehouse, source_dir: str) -> DataFrame:
    """Users the newest export deleted or dropped but the warehouse keeps.

    (user_id, deleted_since, history_rows): deleted_since is the first export
    after the user's last accepting run in which the row is deleted or missing;
    history_rows counts the enrolment history rows stamped at or after it.
    """
    exports = export_times(spark, source_dir, tables=("lms_user",))
    if not exports:
        return spark.createDataFrame([], "user_id int, deleted_since timestamp_ntz, history_rows bigint")
    newest = exports[-1]
    lms_user = read_source(spark, source_dir, "lms_user")
    live_newest = (lms_user.where((F.col("snapshot_at") == ntz_literal(newest)) & (F.col("deleted") == 0))
                   .select(F.col("id").cast("long").alias("user_id")))
    stored = wh.table("users").select(F.col("id").cast("long").alias("user_id"))
    candidates = stored.join(live_newest, "user_id", "left_anti")
    accepted = check_users(lms_user.where(F.col("deleted") == 0)).where(F.col("reason").isNull())
    last_accept = (accepted.groupBy(F.col("id").alias("user_id"))
                   .agg(F.max(_export_index(exports, "snapshot_at")).alias("_last_accept")))
    live = (lms_user.where(F.col("deleted") == 0)
            .groupBy(F.col("id").alias("user_id"))
            .agg(F.collect_set(_export_index(exports, "snapshot_at")).alias("_live")))
    stamps = F.array(*[ntz_literal(ts) for ts in exports])
    found = (candidates.join(last_accept, "user_id").join(live, "user_id", "left")
             .where(F.col("_last_accept") < len(exports))
             .withColumn("_after", F.filter(
                 F.sequence(F.col("_last_accept") + 1, F.lit(len(exports))),
                 lambda i: ~F.coalesce(F.array_contains(F.col("_live"), i), F.lit(False))))
             .select("user_id", F.element_at(stamps, F.element_at("_after", 1)).alias("deleted_since")))
    history = wh.table("user_course_history").select(F.col("user_id").cast("long").alias("user_id"), "updated_at")
    counted = (history.join(found, "user_id")
               .where(F.col("updated_at") >= F.col("deleted_since"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("history_rows")))
    return (found.join(counted, "user_id", "left")
            .select(F.col("user_id").cast("int").alias("user_id"), "deleted_since",
                    F.coalesce(F.col("history_rows"), F.lit(0)).cast("long").alias("history_rows")))


HISTORY_TABLES: tuple[str, ...] = ("user_course_history", "course_grade_history")


def history_id_problems(history: DataFrame, table_name: str) -> DataFrame:
    """Id faults of one history table: (table_name, problem, run_ts, id, rows).

    ``repeated``: an id held by more than one row; run_ts is the first run
    holding it and rows how many rows hold it. ``not_growing``: a run whose
    smallest id is not above every id of the runs before it; id is that
    smallest id and rows the run's row count. Both read only (id, updated_at).
    The repeat check is one aggregate by id, combined map-side; the growth
    check aggregates to one row per run first, so its ordered window sees as
    many rows as there are runs.
    """
    ids = history.select("id", F.col("updated_at").alias("run_ts"))
    repeated = (ids.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.min("run_ts").alias("run_ts"))
                .where(F.col("rows") > 1)
                .select(F.lit(table_name).alias("table_name"), F.lit("repeated").alias("problem"),
                        "run_ts", "id", "rows"))
    per_run = ids.groupBy("run_ts").agg(F.min("id").alias("id"), F.max("id").alias("_top"),
                                        F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
    not_growing = (per_run.withColumn("_before", F.max("_top").over(before))
                   .where(F.col("id") <= F.col("_before"))
                   .select(F.lit(table_name).alias("table_name"), F.lit("not_growing").alias("problem"),
                           "run_ts", "id", "rows"))
    return repeated.unionByName(not_growing)


def id_audit(wh: Warehouse) -> DataFrame:
    """Id faults of both history tables (see :func:`history_id_problems`); empty for a sound warehouse."""
    found = [history_id_problems(wh.table(t), t) for t in HISTORY_TABLES]
    return found[0].unionByName(found[1])
