"""Maintenance jobs that remove rows the way the warehouse's keys prescribe.

Parquet cannot delete in place, so a job writes new versions of the affected
(table, run) pairs and commits them; older versions stay on disk but are no
longer read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import ntz_literal
from coursetrail.operators.integrity import ROLE_DEFAULTS, apply_defaults
from coursetrail.sources.exports import export_times, read_source
from coursetrail.sources.warehouse import Warehouse


def delete_course_enrolments(wh: Warehouse, course_id: int) -> DataFrame:
    """Delete a course's whole enrolment history and the grade rows that cascade with it.

    The grade history has two separate cascading keys: one on the user and one
    on the course. Deleting the course's enrolment rows therefore removes every
    grade row of each user who had such a row (in any course, even if the user
    keeps other enrolments) and every grade row of the course. Returns the
    deleted grade rows (user_id, course_id, grade, updated_at), repeats kept,
    computed before the new versions are committed.
    """
    gone_users = (wh.table("user_course_history").where(F.col("course_id") == course_id)
                  .select("user_id").distinct().withColumn("_gone", F.lit(True)))

    def in_course(rows: DataFrame) -> DataFrame:
        return rows.withColumn("gone", F.col("course_id") == course_id)

    def cascade(rows: DataFrame) -> DataFrame:
        flagged = rows.join(gone_users, "user_id", "left")
        return flagged.withColumn("gone", (F.col("course_id") == course_id) | F.col("_gone").isNotNull())

    deleted = cascade(wh.table("course_grade_history")).where("gone").select("user_id", "course_id", "grade", "updated_at")
    attempt = wh.new_attempt()
    # The compact tables follow the histories, for every run, so that reports as of an earlier run agree.
    for table in ("user_course_history", "current_enrolments", "past_enrolments"):
        attempt.remove(table, in_course)
    for table in ("course_grade_history", "grade_periods", "past_grades"):
        attempt.remove(table, cascade)
    attempt.commit()
    return deleted


def purge_deleted_users(spark: SparkSession, wh: Warehouse, source_dir: str) -> DataFrame:
    """Remove users the newest export marks deleted, unless enrolment history refers to them.

    Candidates are warehouse users whose row in the newest export has
    ``deleted = 1``; users missing from that export are not candidates.
    Returns (user_id, purged) and commits a users table without the purged ones.
    """
    exports = export_times(spark, source_dir, tables=("lms_user",))
    users = wh.table("users")
    if not exports or not wh.reported_runs():
        return spark.createDataFrame([], "user_id int, purged boolean")
    newest = ntz_literal(exports[-1])
    deleted_now = (read_source(spark, source_dir, "lms_user")
                   .where((F.col("snapshot_at") == newest) & (F.col("deleted") == 1))
                   .select(F.col("id").alias("_id")).distinct())
    candidates = users.select("id").join(deleted_now, users.id.cast("long") == deleted_now._id, "left_semi")
    referenced = (wh.table("current_enrolments").select(F.col("user_id").alias("_ref")).distinct()
                  .withColumn("_referenced", F.lit(True)))
    decided = (candidates.join(referenced, candidates.id == referenced._ref, "left")
               .select(F.col("id").alias("user_id"), F.col("_referenced").isNull().alias("purged")))
    purged = decided.where("purged").select(F.col("user_id").alias("id"))
    remaining = users.join(purged, "id", "left_anti")
    attempt = wh.new_attempt()
    attempt.write("users", remaining, wh.reported_runs()[-1][1])
    attempt.commit()
    return decided


def sync_roles(wh: Warehouse, lms_role_assignments: DataFrame) -> DataFrame:
    """Add every role that assignments use and the warehouse lacks; returns the roles table.

    Only the id of such a role is known, so its other columns take their declared defaults. Ids beyond INT are left
    out. Stored roles never change, so running this again adds nothing.
    """
    roles = wh.roles()
    used = (lms_role_assignments.where(F.col("roleid").between(schemas.INT_MIN, schemas.INT_MAX))
            .select(F.col("roleid").cast("int").alias("id")).distinct())
    new = apply_defaults(used.join(roles, "id", "left_anti"), schemas.ROLES, ROLE_DEFAULTS)
    attempt = wh.new_attempt()
    attempt.write("roles", roles.unionByName(new), wh.last_run_ts() or _dt.datetime(1970, 1, 1))
    attempt.commit()
    return wh.roles()


def purge_courses_and_roles(spark: SparkSession, wh: Warehouse, source_dir: str) -> DataFrame:
    """Remove courses that the newest course export lacks, and roles, unless enrolment history refers to them.

    Returns (table_name, id, purged), one row per candidate: the source exports no roles, so every role is one.
    Hidden courses are still in the source. History rows always stay.
    """
    exports = export_times(spark, source_dir, tables=("lms_course",))
    in_source = (read_source(spark, source_dir, "lms_course", exports[-1]) if exports else read_source(spark, source_dir, "lms_course"))
    history = wh.table("current_enrolments")  # holds every id of the history
    attempt, decided = wh.new_attempt(), None
    stamp = wh.last_run_ts() or _dt.datetime(1970, 1, 1)
    for table, column in (("courses", "course_id"), ("roles", "role_id")):
        rows = wh.table(table)
        candidates = rows.select("id")
        if table == "courses":
            candidates = candidates.join(in_source.select("id").distinct(), "id", "left_anti")
        referenced = history.select(F.col(column).alias("id")).distinct().withColumn("_used", F.lit(True))
        found = candidates.join(referenced, "id", "left").select(F.lit(table).alias("table_name"), "id", F.col("_used").isNull().alias("purged"))
        if table == "roles" or wh.reported_runs():
            attempt.write(table, rows.join(found.where("purged"), "id", "left_anti"), stamp)
        decided = found if decided is None else decided.unionByName(found)
    attempt.commit()
    return decided
