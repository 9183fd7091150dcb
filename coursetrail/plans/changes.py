"""Change feeds: what each run inserted, changed, added or removed. Every run writes its own part."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursetrail.sources.warehouse import Warehouse


def user_changes(wh: Warehouse) -> DataFrame:
    """Per run, the users the upsert inserted or changed: (run_ts, user_id, action)."""
    return wh.table("user_changes")


def course_changes(wh: Warehouse) -> DataFrame:
    """Per run, the courses the upsert inserted or changed, i.e. where timecreated moved: (run_ts, course_id, action)."""
    return wh.table("course_changes")


def enrolment_changes(wh: Warehouse) -> DataFrame:
    """Per run after the first, enrolments added or removed since the previous run: (run_ts, user_id, course_id, role_id, change)."""
    return wh.table("enrolment_changes")


def grade_changes(wh: Warehouse) -> DataFrame:
    """Per run after the first, grades that changed, appeared or disappeared since the previous run.

    (run_ts, user_id, course_id, old_grade, new_grade); a run's grade for a user and course is the largest it accepted.
    """
    return wh.table("grade_changes")
