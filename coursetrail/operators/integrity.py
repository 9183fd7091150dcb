"""Integrity checks that decide which candidate rows a stage accepts.

Each check yields a reason; the first failing check wins, in the order
``null``, ``domain``, ``unknown_user``, ``foreign_key``. A row whose ``reason``
is NULL is accepted. Range checks run on the raw source values, so an overflow
is reported as ``domain`` and never turns into a NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import to_grade


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in checks])


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def outside(col: str, low: int, high: int) -> Column:
    """True where a non-NULL value lies outside [low, high]."""
    return F.col(col).isNotNull() & ~F.col(col).between(low, high)


def outside_int(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | outside(c, schemas.INT_MIN, schemas.INT_MAX)
    return cond


def longer_than(col: str, max_chars: int) -> Column:
    """True where the text has more than ``max_chars`` characters (code points)."""
    return F.coalesce(F.length(col) > max_chars, F.lit(False))


def longer_than_bytes(col: str, max_bytes: int) -> Column:
    return F.coalesce(F.octet_length(col) > max_bytes, F.lit(False))


def check_users(users: DataFrame) -> DataFrame:
    """Adds ``reason`` to user candidates: NULL text or id, id beyond INT, text over 255 characters."""
    text = ["firstname", "lastname", "email", "city"]
    too_long = F.lit(False)
    for c in text:
        too_long = too_long | longer_than(c, schemas.USER_TEXT_MAX_CHARS)
    return users.withColumn("reason", first_failure(
        (any_null(["id", *text]), "null"),
        (outside_int("id") | too_long, "domain"),
    ))


def check_courses(courses: DataFrame) -> DataFrame:
    """Adds ``reason`` to course candidates, per the courses table's column limits."""
    return courses.withColumn("reason", first_failure(
        (any_null(["id", "fullname", "shortname"]), "null"),
        (outside_int("id", "category")
         | outside("visible", schemas.TINYINT_MIN, schemas.TINYINT_MAX)
         | longer_than("fullname", schemas.COURSE_FULLNAME_MAX_CHARS)
         | longer_than("shortname", schemas.COURSE_SHORTNAME_MAX_CHARS)
         | longer_than_bytes("summary", schemas.SUMMARY_MAX_BYTES), "domain"),
    ))


def check_enrolments(extract: DataFrame) -> DataFrame:
    """Adds ``reason`` to enrolment candidates: ids beyond INT, unknown user, unknown course.

    ``extract`` carries ``user_known`` and ``course_known``, whether the ids are
    in the warehouse's users and courses after this run's user and course
    stages (see :func:`coursetrail.operators.extract.extract_enrolments`).
    """
    return extract.withColumn("reason", first_failure(
        (any_null(["user_id", "course_id", "role_id"]), "null"),
        (outside_int("user_id", "course_id", "role_id"), "domain"),
        (~F.col("user_known"), "unknown_user"),
        (~F.col("course_known"), "foreign_key"),
    )).drop("user_known", "course_known")


def check_grades(extract: DataFrame) -> DataFrame:
    """Adds ``reason`` to grade candidates.

    ``null`` for a NULL grade or course; ``domain`` for ids beyond INT or a grade
    that rounds outside -999.99 .. 999.99; ``foreign_key`` if the user, or the
    course, occurs nowhere in the enrolment history (checked separately).
    ``extract`` carries ``user_known`` and ``course_known`` for the last check
    (see :func:`coursetrail.operators.extract.extract_grades`).
    """
    return extract.withColumn("reason", first_failure(
        (any_null(["user_id", "course_id", "grade"]), "null"),
        (outside_int("user_id", "course_id") | to_grade("grade").isNull(), "domain"),
        (~F.col("user_known") | ~F.col("course_known"), "foreign_key"),
    )).drop("user_known", "course_known")


def key_before(cols: Sequence[str], bound: Column) -> Column:
    """True where (cols) sorts before the struct ``bound``, ascending with NULLs first."""
    result = F.lit(False)
    equal_so_far = F.lit(True)
    for c in cols:
        v, b = F.col(c), bound[c]
        less = (v.isNull() & b.isNotNull()) | (v.isNotNull() & b.isNotNull() & (v < b))
        result = result | (equal_so_far & less)
        equal_so_far = equal_so_far & v.eqNullSafe(b)
    return result


def apply_error_policy(checked: DataFrame, on_error: str, key_cols: Sequence[str]) -> DataFrame:
    """``'skip'`` keeps every passing row. ``'abort'`` stops at the first failing row in key order.

    Under ``'abort'`` the smallest key of a rejected row is found with one
    global aggregate (a single row, brought to the driver) and applied as a
    literal bound; passing rows at or after it get reason ``'aborted'``. With no
    rejected row, every row passes.
    """
    if on_error == "skip":
        return checked
    if on_error != "abort":
        raise ValueError(f"on_error must be 'skip' or 'abort', not {on_error!r}")
    # min over structs orders NULL fields first, matching the key order.
    first_bad = (checked.where(F.col("reason").isNotNull())
                 .agg(F.min(F.struct(*[F.col(c) for c in key_cols])).alias("k"))
                 .collect()[0].k)
    if first_bad is None:
        return checked
    types = {f.name: f.dataType for f in checked.schema.fields}
    bound = F.struct(*[F.lit(first_bad[c]).cast(types[c]).alias(c) for c in key_cols])
    return checked.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & ~key_before(key_cols, bound), F.lit("aborted"))
         .otherwise(F.col("reason")),
    )


# Column defaults of the warehouse DDL for columns a batch may omit.
COURSE_DEFAULTS: dict[str, object] = {"visible": 1}
# A role's description has no declared default and is left empty, as in the seeded roles.
ROLE_DEFAULTS: dict[str, object] = {"name": "", "shortname": "", "description": "", "sortorder": 0, "archetype": ""}


def apply_defaults(df: DataFrame, schema, defaults: dict[str, object]) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks: their default, else NULL.

    Only absent columns are filled; an explicit NULL in a present column stays
    NULL, as in an INSERT that names the column.
    """
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in present:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``copies``: the audit of a primary key."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
