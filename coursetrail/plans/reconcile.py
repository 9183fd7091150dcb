"""Compare the warehouse with the newest export and list every difference.

Both sides are first reduced to one digest per key range. Only ranges whose digests differ are compared row by row,
so a warehouse that agrees with its source costs two aggregations and no join of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions import epoch_to_timestamp
from coursetrail.operators import extract as X
from coursetrail.operators.history import dedupe_by_key
from coursetrail.plans.sync import COURSE_PAYLOAD, SyncOptions, enrolment_extract, grade_extract
from coursetrail.sources.exports import ExportSource, export_times
from coursetrail.sources.warehouse import Warehouse

RANGES = 4096
IDS = ("user_id", "course_id", "role_id")


def _digests(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
    """Rows and two independent checksums of each key range, whatever the order of its rows."""
    values = [F.col(c) for c in rows.columns]
    return (rows.groupBy(_range(keys).alias("range"))
            .agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*values, *_nulls(values))),
                          F.bit_xor(F.xxhash64(F.lit("second"), *values, *_nulls(values)))).alias(side)))


def _nulls(values: list[Column]) -> list[Column]:
    """Which values are NULL: the hash alone passes over them, so (1, NULL) and (NULL, 1) would look alike."""
    return [v.isNull() for v in values]


def _range(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(RANGES))


def differences(source: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, difference): 'missing' keys are only in ``source``, 'extra' ones only in ``stored``, 'different' ones hold other values.

    Both tables have the same columns and one row per key; two NULLs are equal.
    """
    stored = stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema.fields])
    digests = _digests(source, keys, "_source").join(_digests(stored, keys, "_stored"), "range", "full_outer")
    # At most RANGES rows, whatever the tables' size.
    differing = F.broadcast(digests.where(~F.col("_source").eqNullSafe(F.col("_stored"))).select("range"))

    def suspects(rows: DataFrame, side: str) -> DataFrame:
        values = F.struct(F.lit(1), *[c for c in rows.columns if c not in keys])
        return (rows.withColumn("range", _range(keys)).join(differing, "range", "left_semi").select(*keys, values.alias(side)))

    difference = (F.when(F.col("_stored").isNull(), F.lit("missing")).when(F.col("_source").isNull(), F.lit("extra"))
                  .otherwise(F.lit("different")))
    return (suspects(source, "_source").join(suspects(stored, "_stored"), keys, "full_outer")
            .where(~F.col("_source").eqNullSafe(F.col("_stored"))).select(*keys, difference.alias("difference")))


def reconcile_with_source(spark: SparkSession, wh: Warehouse, source_dir: str) -> DataFrame:
    """Every user, course, enrolment and grade in which the warehouse and the newest export differ.

    (entity, user_id, course_id, role_id, difference); ids that don't apply are NULL. Users are the live ones. Courses
    are compared without their change stamp. Enrolments are those of each user and course's latest run. Of several
    grades of a user in a course the largest counts, rounded as the warehouse stores it; rows without a grade or course are
    passed over. Repeated source rows count once.
    """
    exports = export_times(spark, source_dir)
    if not exports:
        return spark.createDataFrame([], "entity string, user_id long, course_id long, role_id long, difference string")
    source = ExportSource(spark, source_dir, exports[-1])

    users = dedupe_by_key(X.extract_users(source.table("lms_user")).drop("snapshot_at"), ["id"])
    courses = dedupe_by_key(source.table("lms_course").select("id", *COURSE_PAYLOAD), ["id"])
    for date in ("startdate", "enddate"):
        courses = courses.withColumn(date, epoch_to_timestamp(date))
    enrolments = enrolment_extract(source, SyncOptions()).select(*IDS, "last_access")
    grades = (grade_extract(source).where("grade is not null and course_id is not null")
              .groupBy("user_id", "course_id").agg(F.max(F.round("grade", 2)).alias("grade")))

    current = wh.table("current_enrolments")
    newest = current.groupBy("user_id", "course_id").agg(F.max("last_no").alias("last_no"))
    current = (current.join(newest, ["user_id", "course_id", "last_no"])
               .select(*IDS, F.col("seen_access").alias("last_access")))

    pairs = [("user", users.withColumnRenamed("id", "user_id"), wh.table("users").withColumnRenamed("id", "user_id"), ["user_id"]),
             ("course", courses.withColumnRenamed("id", "course_id"), wh.table("courses").withColumnRenamed("id", "course_id"), ["course_id"]),
             ("enrolment", enrolments, current, list(IDS)),
             ("grade", grades, wh.table("current_grades"), ["user_id", "course_id"])]
    found = None
    for entity, in_source, in_warehouse, keys in pairs:
        rows = differences(in_source, in_warehouse, keys)
        part = rows.select(F.lit(entity).alias("entity"), *[(F.col(c) if c in keys else F.lit(None)).cast("long").alias(c) for c in IDS], "difference")
        found = part if found is None else found.unionByName(part)
    return found
