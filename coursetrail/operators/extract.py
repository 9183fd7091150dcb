"""Extracts of the source exports: the candidate rows of each sync stage.

Every extract keeps ``snapshot_at`` and joins within an export, so the same
plan serves one export (a daily run) or all exports at once (audits, the
per-export extract reports). Source ids stay BIGINT here; range checks come
later so that out-of-range ids are reported, not lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import access_time


def extract_users(lms_user: DataFrame) -> DataFrame:
    """Live accounts: ``deleted = 0``, with the four copied text columns."""
    return (lms_user.where(F.col("deleted") == 0)
            .select("snapshot_at", "id", "firstname", "lastname", "email", "city"))


def extract_courses(lms_course: DataFrame) -> DataFrame:
    """Every course, hidden ones included."""
    return lms_course.select("snapshot_at", "id", "fullname", "shortname", "category", "visible",
                             "startdate", "enddate", "summary")


def filter_roles(df: DataFrame, roles: Sequence[int] = schemas.ENROLLED_ROLES,
                 col: str = "roleid") -> DataFrame:
    """Keep rows whose role is one of ``roles`` (teachers and students by default)."""
    return df.where(F.col(col).isin(*roles))


def course_total_items(lms_grade_items: DataFrame) -> DataFrame:
    """Grade items that hold a course total (``itemtype = 'course'``, exact)."""
    return lms_grade_items.where(F.col("itemtype") == "course")


def _with_flag(ids: DataFrame, known: DataFrame | None, key: str, flag: str) -> DataFrame:
    """``ids`` with a boolean ``flag``: is ``key`` among ``known``'s ids (always true without ``known``)."""
    if known is None:
        return ids.withColumn(flag, F.lit(True))
    k = known.select(F.col("id").cast("long").alias(key)).distinct().withColumn(flag, F.lit(True))
    return (ids.join(k, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def resolve_assignments(lms_role_assignments: DataFrame, lms_context: DataFrame, lms_course: DataFrame,
                        context_level: int | None = None, roles: Sequence[int] = schemas.ENROLLED_ROLES,
                        known_courses: DataFrame | None = None) -> DataFrame:
    """(snapshot_at, user_id, course_id, role_id, course_known) of each assignment that reaches a course.

    An assignment reaches a course through the context whose id is its
    contextid and whose instanceid is the course id, at any context level
    unless ``context_level`` is given. ``course_known`` tells whether the id is
    in ``known_courses`` (a warehouse table); the flag is attached to the
    context side, which is dimension-sized, before it meets the large
    assignment table. Rows are not yet distinct.
    """
    ctx = lms_context
    if context_level is not None:
        ctx = ctx.where(F.col("contextlevel") == context_level)
    courses = _with_flag(lms_course.select("snapshot_at", F.col("id").alias("course_id")).distinct(),
                         known_courses, "course_id", "course_known")
    ctx_course = (ctx.select("snapshot_at", F.col("id").alias("contextid"), F.col("instanceid").alias("course_id"))
                  .join(courses, ["snapshot_at", "course_id"]))
    return (filter_roles(lms_role_assignments, roles)
            .select("snapshot_at", F.col("userid").alias("user_id"), "contextid", F.col("roleid").alias("role_id"))
            .join(ctx_course, ["snapshot_at", "contextid"])
            .select("snapshot_at", "user_id", "course_id", "role_id", "course_known"))


def extract_enrolments(lms_role_assignments: DataFrame, lms_context: DataFrame, lms_course: DataFrame,
                       lms_user: DataFrame, lms_user_lastaccess: DataFrame,
                       context_level: int | None = None, tz: str = "UTC",
                       known_users: DataFrame | None = None,
                       known_courses: DataFrame | None = None) -> DataFrame:
    """One row per distinct (snapshot_at, user_id, course_id, role_id) with its last course access.

    The access is the pair's largest ``timeaccess``, and NULL if that is
    negative or above 2^31 - 1. The user must have a row in the same export,
    deleted or not. With ``known_users`` / ``known_courses`` the rows also carry
    ``user_known`` / ``course_known``.

    Assignments and visits meet in one aggregate by user and course, of a few
    numbers a pair. All rows are dealt out by user first, which the aggregate
    and the join to the users both reuse.
    """
    assigned = resolve_assignments(lms_role_assignments, lms_context, lms_course, context_level, known_courses=known_courses)
    visits = lms_user_lastaccess.select("snapshot_at", F.col("userid").alias("user_id"), F.col("courseid").alias("course_id"), "timeaccess")
    roles = [f"_role{role}" for role in schemas.ENROLLED_ROLES]
    pairs = (assigned.unionByName(visits, allowMissingColumns=True)
             .repartition("snapshot_at", "user_id")
             .groupBy("snapshot_at", "user_id", "course_id")
             .agg(*[F.max(F.when(F.col("role_id") == role, F.col("role_id"))).alias(c) for role, c in zip(schemas.ENROLLED_ROLES, roles, strict=True)],
                  F.max("timeaccess").alias("_max_access"), F.max("course_known").alias("course_known"))
             .where(F.coalesce(*roles).isNotNull()))
    users = _with_flag(lms_user.select("snapshot_at", F.col("id").alias("user_id")).distinct(),
                       known_users, "user_id", "user_known")
    cols = ["snapshot_at", "user_id", "course_id", "role_id", "last_access"]
    if known_users is not None or known_courses is not None:
        cols += ["user_known", "course_known"]
    # A hash table of the partition's users spares sorting its many pairs.
    return (pairs.join(users.hint("shuffle_hash"), ["snapshot_at", "user_id"])
            .withColumn("role_id", F.explode(F.array(*roles))).where(F.col("role_id").isNotNull())
            .withColumn("last_access", access_time("_max_access", tz))
            .select(*cols))


def extract_grades(lms_grade_grades: DataFrame, lms_grade_items: DataFrame,
                   known_users: DataFrame | None = None, known_courses: DataFrame | None = None) -> DataFrame:
    """(snapshot_at, user_id, course_id, grade) for every grade of a course-total item, unrounded.

    One row per pair of a grade row and a matching course item, so a course with
    two total items gives its users two rows. With ``known_users`` /
    ``known_courses`` (tables with ``user_id`` / ``course_id``, such as the
    enrolment history) the rows also carry ``user_known`` / ``course_known``;
    the course flag rides on the item side, which is dimension-sized.
    """
    items = course_total_items(lms_grade_items).select(
        "snapshot_at", F.col("id").alias("itemid"), F.col("courseid").alias("course_id"))
    flagged = known_users is not None or known_courses is not None
    if flagged:
        kc = None if known_courses is None else known_courses.select(F.col("course_id").alias("id"))
        items = _with_flag(items, kc, "course_id", "course_known")
    grades = (lms_grade_grades.select("snapshot_at", "itemid", F.col("userid").alias("user_id"),
                                      F.col("finalgrade").alias("grade"))
              .join(items, ["snapshot_at", "itemid"]))
    if not flagged:
        return grades.select("snapshot_at", "user_id", "course_id", "grade")
    ku = None if known_users is None else known_users.select(F.col("user_id").alias("id"))
    return (_with_flag(grades, ku, "user_id", "user_known")
            .select("snapshot_at", "user_id", "course_id", "grade", "user_known", "course_known"))
