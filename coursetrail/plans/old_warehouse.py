"""Taking over the histories of an existing warehouse whose rows were stamped one by one.

A job that stamps each row as it inserts it leaves no common stamp by which to tell its runs apart. The reports need one:
what a run stored is equally new. The job pauses between runs, so a run reaches from one long pause to the next. Each
run found is stored like a run of the daily sync, and later runs build on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions import ntz_literal
from coursetrail.plans.sync import ENROLMENT_KEY, GRADE_ORDER, RunContext, StageOutcome, SyncOptions, store_enrolments, store_grades
from coursetrail.session import scratch_folder
from coursetrail.sources.warehouse import Warehouse

PAUSE = _dt.timedelta(hours=24)


def run_starts(stamps: DataFrame, pause: _dt.timedelta = PAUSE) -> list[_dt.datetime]:
    """The earliest of the ``updated_at`` stamps, and each that follows on a pause of at least ``pause``, in order.

    The driver gets the first and last stamp of each hour that has any, not the stamps.
    """
    if pause < _dt.timedelta(hours=1):
        raise ValueError("a pause between runs must last an hour or more")
    hour = F.substring(F.col("updated_at").cast("string"), 1, 13)
    hours = stamps.groupBy(hour.alias("hour")).agg(F.min("updated_at").alias("begin"), F.max("updated_at").alias("end")).orderBy("begin").collect()
    return [h.begin for k, h in enumerate(hours) if k == 0 or h.begin - hours[k - 1].end >= pause]


def import_histories(spark: SparkSession, wh: Warehouse, users: DataFrame, courses: DataFrame, roles: DataFrame,
                     enrolments: DataFrame, grades: DataFrame, pause: _dt.timedelta = PAUSE) -> DataFrame:
    """Store an old warehouse's tables in the new warehouse ``wh``, run by run, and return both histories.

    ``enrolments`` (user_id, course_id, role_id, last_access, updated_at) and ``grades`` (user_id, course_id, grade,
    updated_at) keep every row, repeats included, under their run's earliest stamp. A run that holds an enrolment
    several times counts as its latest access. An import that was stopped goes on after its last stored run. Returns
    (history, user_id, course_id, role_id, last_access, grade, run_ts).
    """
    starts = run_starts(enrolments.select("updated_at").unionByName(grades.select("updated_at")), pause)
    begun = F.array(*[ntz_literal(ts) for ts in starts]) if starts else F.array().cast("array<timestamp_ntz>")
    staged = {}
    # Each old table is read once; every run then reads only its own folder.
    for name, rows, columns in (("enrolments", enrolments, [*ENROLMENT_KEY, "last_access"]), ("grades", grades, GRADE_ORDER)):
        run = F.array_max(F.filter(begun, lambda ts: ts <= F.col("updated_at")))
        tagged = rows.select(*columns, F.array_position(begun, run).cast("int").alias("run"))
        folder = scratch_folder(spark, f"old-{name}")
        tagged.write.partitionBy("run").parquet(folder)
        staged[name] = spark.read.schema(tagged.schema).parquet(folder)

    next_ids = {"enrolments": wh.next_id("enrolments"), "grades": wh.next_id("grades")}
    for number, run_ts in enumerate(starts, 1):
        last = wh.last_run_ts()
        if last is not None and run_ts <= last:
            continue
        ctx = RunContext(spark, wh, None, run_ts, SyncOptions(), dict(next_ids))
        try:
            for table, rows in (("users", users), ("courses", courses), ("roles", roles)) if number == 1 else ():
                ctx.write(table, rows)
            found = staged["enrolments"].where(F.col("run") == number).drop("run")
            store_enrolments(ctx, found, wh.snapshot("current_enrolments"), found.groupBy(*ENROLMENT_KEY).agg(F.max("last_access").alias("last_access")))
            store_grades(ctx, staged["grades"].where(F.col("run") == number).drop("run"), wh.snapshot("grade_periods"), copies=1)
            for stage in ("enrolments", "grades"):
                stored = ctx.next_ids[stage] - next_ids[stage]
                ctx.outcomes.append(StageOutcome(stage, "done", stored, stored, 0, last_id=ctx.next_ids[stage] - 1))
            ctx.finish()
            next_ids = ctx.next_ids
        finally:
            ctx.release()

    stored = wh.table("user_course_history").withColumn("history", F.lit("enrolment")).unionByName(
        wh.table("course_grade_history").withColumn("history", F.lit("grade")), allowMissingColumns=True)
    return stored.select("history", *ENROLMENT_KEY, "last_access", "grade", F.col("updated_at").alias("run_ts"))
