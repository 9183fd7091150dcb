"""Reports over the warehouse: name search, rosters, grade listings and chart series.

Every report reads only reported runs; ``as_of_run_id`` reads the warehouse as
it stood after that run. Search text is matched ignoring case and accents, with
``%`` and ``_`` as wildcards and empty text matching everything. Nothing is
deduplicated: the grade history stores each grade twice per run, and the
listings return every stored row. The rows come from the compact tables (see
:mod:`coursetrail.plans.periods`), so a report's cost doesn't grow with every run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import full_name, grade_value, json_record, name_matches, ntz_literal
from coursetrail.operators.history import latest_student_pairs
from coursetrail.operators.series import ordered_arrays
from coursetrail.plans import periods
from coursetrail.sources.warehouse import Warehouse

SUGGESTIONS = 10


def _matching_users(wh: Warehouse, text: str, as_of: int | None) -> DataFrame:
    users = wh.table("users", as_of)
    return users.where(name_matches(full_name("firstname", "lastname"), text))


def _matching_courses(wh: Warehouse, text: str, as_of: int | None) -> DataFrame:
    return wh.table("courses", as_of).where(name_matches("fullname", text))


def autocomplete_users(wh: Warehouse, text: str, min_chars: int = 0, limit: int = SUGGESTIONS,
                       as_of_run_id: int | None = None) -> DataFrame:
    """Up to ``limit`` users whose full name contains ``text``, lowest ids first: (id, name)."""
    users = _matching_users(wh, text, as_of_run_id)
    if len(text) < min_chars:
        users = users.where(F.lit(False))
    return (users.select("id", full_name("firstname", "lastname").alias("name"))
            .orderBy("id").limit(limit))


def autocomplete_courses(wh: Warehouse, text: str, min_chars: int = 0, limit: int = SUGGESTIONS,
                         as_of_run_id: int | None = None) -> DataFrame:
    """Up to ``limit`` courses whose full name contains ``text``, hidden ones too: (id, name)."""
    courses = _matching_courses(wh, text, as_of_run_id)
    if len(text) < min_chars:
        courses = courses.where(F.lit(False))
    return courses.select("id", F.col("fullname").alias("name")).orderBy("id").limit(limit)


def all_courses(wh: Warehouse, as_of_run_id: int | None = None) -> DataFrame:
    """Every course in the warehouse, hidden and vanished ones included: (id, fullname)."""
    return wh.table("courses", as_of_run_id).select("id", "fullname")


def _stored_grades(wh: Warehouse, as_of: int | None) -> DataFrame:
    """(user_id, course_id, grade, rows): every grade with how many history rows it stands for."""
    runs = F.col("last_no") - F.col("first_no") + 1
    return periods.grade_periods(wh, as_of).select("user_id", "course_id", "grade", (runs * F.col("copies")).alias("rows"))


def _each_row(grades: DataFrame) -> DataFrame:
    return periods.repeated(grades, F.col("rows")).drop("rows")


def _grades_per_run(wh: Warehouse, as_of: int | None, wanted: DataFrame) -> DataFrame:
    """(user_id, course_id, grade, updated_at), one row per history row whose user or course is ``wanted``."""
    found = periods.grade_periods(wh, as_of).join(wanted, wanted.columns, "left_semi")
    return periods.repeated(periods.per_run(found, periods.run_stamps(wh, as_of)), F.col("copies"))


def grades_by_user(wh: Warehouse, user_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Every stored grade of the users whose full name matches: (course_name, grade)."""
    users = _matching_users(wh, user_name, as_of_run_id).select(F.col("id").alias("user_id"))
    courses = wh.table("courses", as_of_run_id).select(F.col("id").alias("course_id"),
                                                       F.col("fullname").alias("course_name"))
    return (_stored_grades(wh, as_of_run_id)
            .join(users, "user_id", "left_semi")
            .join(courses, "course_id")
            .select("course_name", "grade", "rows").transform(_each_row))


def all_grades_by_course(wh: Warehouse, course_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Every stored grade in the courses whose name matches: (course_name, grade)."""
    courses = _matching_courses(wh, course_name, as_of_run_id).select(
        F.col("id").alias("course_id"), F.col("fullname").alias("course_name"))
    return (_stored_grades(wh, as_of_run_id)
            .join(courses, "course_id")
            .select("course_name", "grade", "rows").transform(_each_row))


def _current_students(wh: Warehouse, course_name: str | None, as_of: int | None) -> DataFrame:
    """(user_id, course_id) whose latest enrolment rows, across roles, include a student row."""
    history = wh.table("current_enrolments", as_of)
    if course_name is not None:
        # The course is part of the ranking key, so filtering it first is safe;
        # the role filter must wait until after the ranking.
        courses = _matching_courses(wh, course_name, as_of).select(F.col("id").alias("course_id"))
        history = history.join(courses, "course_id", "left_semi")
    return latest_student_pairs(history, schemas.STUDENT_ROLE)


def users_by_course(wh: Warehouse, course_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Students of the matching courses by their latest enrolment rows: (firstname, lastname, shortname).

    ``shortname`` is the student role's. A user appears once per matching course;
    someone who is only a teacher in the latest run drops out, and a student
    whose assignment ended stays listed with the old row.
    """
    pairs = _current_students(wh, course_name, as_of_run_id)
    users = wh.table("users", as_of_run_id).select(F.col("id").alias("user_id"), "firstname", "lastname")
    # Every listed row has the student role; its short name is one row of the
    # three-row roles lookup, applied as a literal.
    role = wh.roles().where(F.col("id") == schemas.STUDENT_ROLE).select("shortname").first()
    out = pairs.join(users, "user_id")
    if role is None:
        out = out.where(F.lit(False))
    return out.select("firstname", "lastname", F.lit(role.shortname if role else None).cast("string").alias("shortname"))


def all_students_by_course(wh: Warehouse, course_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """As :func:`users_by_course`, names only: (firstname, lastname)."""
    pairs = _current_students(wh, course_name, as_of_run_id)
    users = wh.table("users", as_of_run_id).select(F.col("id").alias("user_id"), "firstname", "lastname")
    return pairs.join(users, "user_id").select("firstname", "lastname")


def current_rosters(wh: Warehouse, as_of_run_id: int | None = None) -> DataFrame:
    """Every course's current students, one row per pair: (course_id, user_id)."""
    return _current_students(wh, None, as_of_run_id).select("course_id", "user_id")


def grade_series_by_user(wh: Warehouse, user_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Chart series per matching user: one bar per stored grade, labelled by course.

    (user_id, labels, values), bars ordered by updated_at, course_id, grade.
    """
    users = _matching_users(wh, user_name, as_of_run_id).select(F.col("id").alias("user_id"))
    courses = wh.table("courses", as_of_run_id).select(F.col("id").alias("course_id"),
                                                       F.col("fullname").alias("label"))
    rows = (_grades_per_run(wh, as_of_run_id, users)
            .join(courses, "course_id")
            .select("user_id", "updated_at", "course_id", "grade", "label",
                    grade_value("grade").alias("value")))
    out = ordered_arrays(rows, "user_id", ["updated_at", "course_id", "grade"], ["label", "value"])
    return out.select("user_id", F.col("label").alias("labels"), F.col("value").alias("values"))


def grade_series_by_course(wh: Warehouse, course_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Chart series per matching course: one bar per stored grade, labelled by the student's full name.

    (course_id, labels, values), bars ordered by updated_at, user_id, grade.
    """
    courses = _matching_courses(wh, course_name, as_of_run_id).select(F.col("id").alias("course_id"))
    users = wh.table("users", as_of_run_id).select(F.col("id").alias("user_id"),
                                                   full_name("firstname", "lastname").alias("label"))
    rows = (_grades_per_run(wh, as_of_run_id, courses)
            .join(users, "user_id")
            .select("course_id", "updated_at", "user_id", "grade", "label",
                    grade_value("grade").alias("value")))
    out = ordered_arrays(rows, "course_id", ["updated_at", "user_id", "grade"], ["label", "value"])
    return out.select("course_id", F.col("label").alias("labels"), F.col("value").alias("values"))


def grade_distribution_by_course(wh: Warehouse, course_name: str, as_of_run_id: int | None = None) -> DataFrame:
    """Per matching course and run, the spread of the grades stored that run.

    (course_id, course_name, run_ts, grades, min_grade, max_grade, avg_grade):
    ``grades`` counts stored rows, repeats included; the average is over the
    same rows, rounded once, half away from zero, from the exact quotient of
    the decimal sum by the count, to two decimals. A chart can show each run's spread without
    shipping every grade row, and the aggregate combines map-side, so a course
    holding many grades costs no more than a small one.
    """
    courses = _matching_courses(wh, course_name, as_of_run_id).select(
        F.col("id").alias("course_id"), F.col("fullname").alias("course_name"))
    stored = (periods.grade_periods(wh, as_of_run_id).join(courses.select("course_id"), "course_id", "left_semi")
              .groupBy("course_id", "grade", "first_no", "last_no").agg(F.sum("copies").alias("copies")))
    return (periods.per_run(stored, periods.run_stamps(wh, as_of_run_id))
            .groupBy("course_id", F.col("updated_at").alias("run_ts"))
            .agg(F.sum("copies").alias("grades"), F.min("grade").alias("min_grade"),
                 F.max("grade").alias("max_grade"),
                 F.round(F.sum(F.col("grade") * F.col("copies")) / F.sum("copies"), 2).cast("decimal(5,2)").alias("avg_grade"))
            .join(courses, "course_id")
            .select("course_id", "course_name", "run_ts", "grades", "min_grade", "max_grade", "avg_grade"))


def stale_enrolments(wh: Warehouse, days: int, as_of_run_id: int | None = None) -> DataFrame:
    """Enrolments of the latest run not accessed within ``days`` days before that run.

    (course_id, user_id, role_id, last_access, idle_days), one row per teacher
    or student enrolment the latest reported run (up to ``as_of_run_id``)
    stored whose last course access is NULL (never accessed) or more than
    ``days`` days before the run; idle_days counts the whole days from the last
    access to the run and is NULL for never. Only that run's history files are
    read, and the filter runs as they are scanned: no shuffle, whatever the
    size of the history.
    """
    runs = [r for r in wh.reported_runs() if as_of_run_id is None or r[0] <= as_of_run_id]
    if not runs:
        return wh.spark.createDataFrame([], "course_id int, user_id int, role_id int, "
                                            "last_access timestamp_ntz, idle_days bigint")
    run_id, run_ts = runs[-1]
    cutoff = ntz_literal(run_ts - _dt.timedelta(days=days))
    return (wh.appended_in("user_course_history", run_id)
            .where(F.col("last_access").isNull() | (F.col("last_access") < cutoff))
            .select("course_id", "user_id", "role_id", "last_access",
                    F.extract(F.lit("DAY"), ntz_literal(run_ts) - F.col("last_access"))
                    .cast("long").alias("idle_days")))


def student_transcripts(wh: Warehouse) -> DataFrame:
    """Every course a user was ever a student of, with the current grade and state.

    (user_id, course_id, student_name, course_name, grade, graded_at, last_access, enrolled): ids keep namesakes apart. grade and
    graded_at are NULL without a grade; last_access is that of the latest run that held the student; enrolled says
    whether that is the newest run.
    """
    newest = len(wh.reported_runs())
    students = wh.table("current_enrolments").where(F.col("role_id") == schemas.STUDENT_ROLE).select(
        "user_id", "course_id", F.col("seen_access").alias("last_access"), (F.col("last_no") == newest).alias("enrolled"))
    users = wh.table("users").select(F.col("id").alias("user_id"), full_name("firstname", "lastname").alias("student_name"))
    courses = wh.table("courses").select(F.col("id").alias("course_id"), F.col("fullname").alias("course_name"))
    grades = wh.table("current_grades").withColumnRenamed("updated_at", "graded_at")
    return (students.join(grades, ["user_id", "course_id"], "left").join(users, "user_id").join(courses, "course_id")
            .select("user_id", "course_id", "student_name", "course_name", "grade", "graded_at", "last_access", "enrolled"))


def _previous_runs(wh: Warehouse) -> DataFrame:
    """(run_ts, _previous): each run's stamp and that of the run before; one row per run."""
    stamps = [ts for _, ts in wh.reported_runs()]
    return wh.spark.createDataFrame(list(zip(stamps, [None, *stamps])), "run_ts timestamp_ntz, _previous timestamp_ntz")


def course_daily_activity(wh: Warehouse) -> DataFrame:
    """Per run and course: its students, its teachers, and the students who visited since the run before.

    (run_ts, course_id, students, teachers, active_students); active_students is NULL in the first run. A visit counts
    if it is later than the previous run and not later than this one. One aggregate, combined before the shuffle.
    """
    students = F.col("role_id") == schemas.STUDENT_ROLE
    history = (wh.table("user_course_history").select("course_id", "role_id", "last_access", F.col("updated_at").alias("run_ts"))
               .join(F.broadcast(_previous_runs(wh)), "run_ts"))
    visited = (F.col("last_access") > F.col("_previous")) & (F.col("last_access") <= F.col("run_ts"))
    return (history.groupBy("run_ts", "course_id", "_previous")
            .agg(F.count_if(students).alias("students"), F.count_if(F.col("role_id") == schemas.TEACHER_ROLE).alias("teachers"),
                 F.count_if(students & visited).alias("_active"))
            .select("run_ts", "course_id", "students", "teachers", F.when(F.col("_previous").isNotNull(), F.col("_active")).alias("active_students")))


def export_json(df: DataFrame, out_dir: str) -> DataFrame:
    """Write a report's rows as JSON Lines to ``out_dir`` and return the written lines as ``json``.

    NULLs are written as null and decimals as strings; text keeps every
    Unicode character.
    """
    df.select(json_record(df).alias("value")).write.mode("errorifexists").text(out_dir)
    return df.sparkSession.read.text(out_dir).select(F.col("value").alias("json"))
