"""The histories in compact form: one row per unbroken stretch of runs instead of one per run.

Every run extends the stretches it finds again, so the compact tables grow with what changes, not with the number of
runs. The reports read them: a stretch stands for ``copies`` equal history rows in each of its runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.sources.warehouse import Warehouse


def run_stamps(wh: Warehouse, as_of_run_id: int | None = None) -> Column:
    """The stamps of all reported runs in order, as one array; run number n is its n-th entry."""
    stamps = [ts.isoformat(" ") for run_id, ts in wh.reported_runs() if as_of_run_id is None or run_id <= as_of_run_id]
    if not stamps:
        return F.array().cast("array<timestamp_ntz>")
    return F.split(F.lit(",".join(stamps)), ",").cast("array<timestamp_ntz>")


def enrolment_periods(wh: Warehouse, as_of_run_id: int | None = None) -> DataFrame:
    """(user_id, course_id, role_id, seen_access, first_no, last_no) of every stretch of the enrolment history."""
    past = wh.table("past_enrolments", as_of_run_id)
    return wh.table("current_enrolments", as_of_run_id).select(*past.columns).unionByName(past)


def grade_periods(wh: Warehouse, as_of_run_id: int | None = None) -> DataFrame:
    """(user_id, course_id, grade, first_no, last_no, copies) of every stretch of the grade history."""
    past = wh.table("past_grades", as_of_run_id)
    return wh.table("grade_periods", as_of_run_id).select(*past.columns).unionByName(past)


def per_run(periods: DataFrame, stamps: Column) -> DataFrame:
    """Each stretch once for each of its runs, with the run's stamp as ``updated_at``."""
    length = F.col("last_no") - F.col("first_no") + 1
    return periods.withColumn("updated_at", F.explode(F.slice(stamps, F.col("first_no"), length)))


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Each row ``times`` times."""
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), times.cast("int")))).drop("_copy")


def compact_history(wh: Warehouse) -> DataFrame:
    """Both histories as stretches of runs.

    (history, user_id, course_id, role_id, grade, first_run, last_run, copies, last_access, current): each run from
    first_run to last_run holds the enrolment, or the grade, in ``copies`` rows. last_access is the enrolment's in
    last_run. A stretch is current if no other role or grade of its user and course was stored in a later run.
    """
    stamps = run_stamps(wh)
    enrolments = enrolment_periods(wh).select(
        F.lit("enrolment").alias("history"), "user_id", "course_id", "role_id", F.lit(None).cast("decimal(5,2)").alias("grade"),
        "first_no", "last_no", F.lit(1).cast("long").alias("copies"), F.col("seen_access").alias("last_access"))
    grades = grade_periods(wh).select(
        F.lit("grade").alias("history"), "user_id", "course_id", F.lit(None).cast("int").alias("role_id"), "grade",
        "first_no", "last_no", "copies", F.lit(None).cast("timestamp_ntz").alias("last_access"))
    rows = enrolments.unionByName(grades)
    newest = rows.groupBy("history", "user_id", "course_id").agg(F.max("last_no").alias("_newest"))
    return rows.join(newest, ["history", "user_id", "course_id"]).select(
        "history", "user_id", "course_id", "role_id", "grade", F.element_at(stamps, F.col("first_no")).alias("first_run"),
        F.element_at(stamps, F.col("last_no")).alias("last_run"), "copies", "last_access", (F.col("last_no") == F.col("_newest")).alias("current"))
