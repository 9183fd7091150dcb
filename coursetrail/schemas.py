"""Table schemas of the source exports and of the warehouse.

Source exports are raw copies of seven LMS tables. Every column is read as
nullable; ``snapshot_at`` tells one daily export from the next.

The warehouse holds two type-1 dimensions (``users``, ``courses``), a static
lookup (``roles``) and two append-only history tables. Stored tables carry a
``run_id`` partition; the schemas below are the columns a reader sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "lms_user": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("deleted", T.IntegerType()),
        T.StructField("lastaccess", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_course": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("shortname", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("visible", T.IntegerType()),
        T.StructField("startdate", T.LongType()),
        T.StructField("enddate", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_context": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("contextlevel", T.IntegerType()),
        T.StructField("instanceid", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_role_assignments": T.StructType([
        T.StructField("userid", T.LongType()),
        T.StructField("contextid", T.LongType()),
        T.StructField("roleid", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_user_lastaccess": T.StructType([
        T.StructField("userid", T.LongType()),
        T.StructField("courseid", T.LongType()),
        T.StructField("timeaccess", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_grade_items": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("courseid", T.LongType()),
        T.StructField("itemtype", T.StringType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
    "lms_grade_grades": T.StructType([
        T.StructField("itemid", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("finalgrade", T.DecimalType(10, 5)),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Key columns of the source tables that hold one row per key in an export.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "lms_user": ("id",),
    "lms_course": ("id",),
    "lms_context": ("id",),
    "lms_grade_items": ("id",),
    "lms_grade_grades": ("itemid", "userid"),
    "lms_user_lastaccess": ("userid", "courseid"),
}

# ---------------------------------------------------------------- warehouse

USERS = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("firstname", T.StringType(), False),
    T.StructField("lastname", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
])

COURSES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("fullname", T.StringType(), False),
    T.StructField("shortname", T.StringType(), False),
    T.StructField("category", T.IntegerType()),
    T.StructField("visible", T.ByteType()),
    T.StructField("startdate", T.TimestampNTZType()),
    T.StructField("enddate", T.TimestampNTZType()),
    T.StructField("summary", T.StringType()),
    T.StructField("timecreated", T.TimestampNTZType(), False),
])

ROLES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("shortname", T.StringType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("sortorder", T.LongType(), False),
    T.StructField("archetype", T.StringType(), False),
])

USER_COURSE_HISTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("role_id", T.IntegerType(), False),
    T.StructField("last_access", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

COURSE_GRADE_HISTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("grade", T.DecimalType(5, 2), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

# One row per enrolment key ever accepted. last_access merges NULL-strictly
# (NULL if any accepted value was NULL); last_access_known keeps the greatest
# known value. Its distinct user and course ids are exactly those of
# user_course_history, which the grade stage's key checks rely on.
# first_no and last_no number the runs, from 1, of the key's latest unbroken
# stretch in the history, and seen_access is its last_access in the last of them.
CURRENT_ENROLMENTS = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("role_id", T.IntegerType(), False),
    T.StructField("last_access", T.TimestampNTZType()),
    T.StructField("last_access_known", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType(), False),
    T.StructField("seen_access", T.TimestampNTZType()),
    T.StructField("first_no", T.IntegerType(), False),
    T.StructField("last_no", T.IntegerType(), False),
])

# The latest stretch of each distinct (user_id, course_id, grade) of the grade
# history; each of its runs holds the grade ``copies`` times.
GRADE_PERIODS = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("grade", T.DecimalType(5, 2), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
    T.StructField("first_no", T.IntegerType(), False),
    T.StructField("last_no", T.IntegerType(), False),
    T.StructField("copies", T.LongType(), False),
])

# Stretches that ended before the same key came back, one row each, appended by
# the run that it came back in.
PAST_ENROLMENTS = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("role_id", T.IntegerType(), False),
    T.StructField("seen_access", T.TimestampNTZType()),
    T.StructField("first_no", T.IntegerType(), False),
    T.StructField("last_no", T.IntegerType(), False),
])

PAST_GRADES = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("grade", T.DecimalType(5, 2), False),
    T.StructField("first_no", T.IntegerType(), False),
    T.StructField("last_no", T.IntegerType(), False),
    T.StructField("copies", T.LongType(), False),
])

ENROLMENT_CHANGES = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("role_id", T.IntegerType(), False),
    T.StructField("change", T.StringType(), False),
])

GRADE_CHANGES = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("old_grade", T.DecimalType(5, 2)),
    T.StructField("new_grade", T.DecimalType(5, 2)),
])

REJECTS = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("reason", T.StringType(), False),
])

RUN_REPORT = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("extracted", T.LongType(), False),
    T.StructField("accepted", T.LongType(), False),
    T.StructField("rejected", T.LongType(), False),
    # Bookkeeping: the largest history id handed out once this stage ran.
    T.StructField("last_id", T.LongType(), False),
])

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "courses": COURSES,
    "roles": ROLES,
    "user_course_history": USER_COURSE_HISTORY,
    "course_grade_history": COURSE_GRADE_HISTORY,
}

# The three roles the warehouse is seeded with: (id, shortname). name and
# description are empty, archetype equals shortname, sortorder equals id.
ROLE_SEED: tuple[tuple[int, str], ...] = ((1, "manager"), (3, "teacher"), (5, "student"))

# Role ids copied by the enrolment stage: teachers and students.
ENROLLED_ROLES: tuple[int, ...] = (3, 5)
STUDENT_ROLE = 5
TEACHER_ROLE = 3
COURSE_CONTEXT_LEVEL = 50

# Column limits of the warehouse DDL.
INT_MIN, INT_MAX = -2147483648, 2147483647
TINYINT_MIN, TINYINT_MAX = -128, 127
USER_TEXT_MAX_CHARS = 255
COURSE_FULLNAME_MAX_CHARS = 255
COURSE_SHORTNAME_MAX_CHARS = 100
SUMMARY_MAX_BYTES = 65535
GRADE_MIN, GRADE_MAX = "-999.99", "999.99"
# FROM_UNIXTIME accepts 0 .. 2^31 - 1 and gives NULL outside.
ACCESS_TIME_MAX_EPOCH = 2147483647

STAGES: tuple[str, ...] = ("users", "courses", "enrolments", "grades")
