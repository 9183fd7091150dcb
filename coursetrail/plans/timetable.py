"""Exam slots for courses, so that no student has two exams at once.

Courses with a common student conflict. They take slots one after another, each the smallest that no
conflicting course has taken, so none could move to a smaller one. This goes block by block: a
task sees one block of courses with their conflicts and the slots taken before, never the whole graph.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.schemas import STUDENT_ROLE
from coursetrail.session import scratch_folder
from coursetrail.sources.warehouse import Warehouse

#: Courses that take their slots in one task, about. Their conflicts with each other are at most its square.
COURSES_AT_ONCE = 2_000


def smallest_free_slots(courses: pd.DataFrame) -> pd.DataFrame:
    """(course_id, slot) for one block of (course_id, conflicts, taken, near), the courses with most conflicts first."""
    slots: dict[int, int] = {}
    for c in courses.sort_values(["conflicts", "course_id"], ascending=[False, True]).itertuples():
        used = {*c.taken, *(slots[n] for n in c.near if n in slots)}
        slots[c.course_id] = next(s for s in range(1, len(used) + 2) if s not in used)
    return pd.DataFrame({"course_id": list(slots), "slot": list(slots.values())}).astype("int32")


def exam_slots(students: DataFrame, courses_at_once: int = COURSES_AT_ONCE) -> DataFrame:
    """(course_id, students, conflicts, slot) for every course of ``students`` (course_id, user_id).

    ``conflicts`` counts the other courses with a common student. Repeated rows count once. The same
    students always give the same slots.
    """
    spark = students.sparkSession

    def written(df: DataFrame, purpose: str) -> DataFrame:
        folder = scratch_folder(spark, purpose)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    taking = written(students.select("course_id", "user_id").distinct(), "exam-students")
    other = taking.select(F.col("course_id").alias("other_id"), "user_id")
    clashes = written(taking.join(other, "user_id").where("course_id <> other_id").select("course_id", "other_id").distinct(), "exam-clashes")
    courses = written(taking.groupBy("course_id").agg(F.count("*").alias("students"))
                      .join(clashes.groupBy("course_id").agg(F.count("*").alias("conflicts")), "course_id", "left")
                      .fillna(0, ["conflicts"]), "exam-courses")
    blocks = max(1, -(-courses.count() // courses_at_once))

    def block_of(course: str) -> Column:
        return F.pmod(F.xxhash64(course), F.lit(blocks))

    slots = spark.createDataFrame([], "course_id int, slot int")
    for block in range(blocks):
        here = clashes.where(block_of("course_id") == block)
        near = here.where(block_of("other_id") == block).groupBy("course_id").agg(F.collect_list("other_id").alias("near"))
        taken = (here.join(slots.withColumnRenamed("course_id", "other_id"), "other_id")
                 .groupBy("course_id").agg(F.collect_set("slot").alias("taken")))
        rows = (courses.where(block_of("course_id") == block).join(near, "course_id", "left").join(taken, "course_id", "left")
                .select("course_id", "conflicts", *(F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in ("taken", "near"))))
        found = rows.groupBy(block_of("course_id")).applyInPandas(smallest_free_slots, "course_id int, slot int")
        slots = slots.unionByName(written(found, "exam-slots"))
    return courses.join(slots, "course_id").select("course_id", "students", "conflicts", "slot")


def exam_timetable(wh: Warehouse) -> DataFrame:
    """Exam slots for the courses that had students in the latest run."""
    runs = wh.reported_runs()
    if not runs:
        return wh.spark.createDataFrame([], "course_id int, students bigint, conflicts bigint, slot int")
    return exam_slots(wh.appended_in("user_course_history", runs[-1][0]).where(F.col("role_id") == STUDENT_ROLE))
