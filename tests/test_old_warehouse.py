"""Histories stamped row by row, taken over run by run; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import RUN2, run1_tables, write_exports

from coursetrail import schemas
from coursetrail.plans import reports
from coursetrail.plans.old_warehouse import import_histories, run_starts
from coursetrail.plans.sync import run_daily_sync
from coursetrail.sources.warehouse import Warehouse

DAY = dt.datetime(2024, 12, 30, 3)


def later(**by):
    return DAY + dt.timedelta(**by)


def test_runs_begin_after_long_pauses(spark):
    def starts(*stamps):
        return run_starts(spark.createDataFrame([(s,) for s in stamps], "updated_at timestamp_ntz"))

    # A run may cross hours and midnight; a pause a second short of a day doesn't end it.
    assert starts(later(hours=47, seconds=-1), DAY, later(hours=23), later(hours=71)) == [DAY, later(hours=71)]
    assert starts() == []
    with pytest.raises(ValueError, match="an hour or more"):
        run_starts(spark.createDataFrame([], "updated_at timestamp_ntz"), dt.timedelta(minutes=5))


def test_reports_and_later_runs_build_on_imported_runs(spark, scratch):
    users = spark.createDataFrame([(1, "João", "Silva", "a", "b"), (3, "Maria", "Lima", "c", "d")], schemas.USERS)
    courses = spark.createDataFrame([(10, "Cálculo I", "C1", 1, 1, None, None, None, DAY)], schemas.COURSES)
    visit = dt.datetime(2024, 12, 1)
    enrolments = spark.createDataFrame([
        (1, 10, 5, visit, DAY), (1, 10, 5, None, later(minutes=1)),  # the same enrolment twice in one run
        (3, 10, 3, None, later(hours=30)), (3, 10, 5, None, later(hours=31))],  # teacher first, student an hour later
        "user_id int, course_id int, role_id int, last_access timestamp_ntz, updated_at timestamp_ntz")
    grades = spark.createDataFrame([(1, 10, Decimal("70.00"), later(minutes=2)), (1, 10, Decimal("70.00"), later(minutes=2))],
                                   "user_id int, course_id int, grade decimal(5,2), updated_at timestamp_ntz")
    wh = Warehouse(spark, f"{scratch}/wh").init()
    for _ in range(2):  # the second import finds everything stored
        rows = import_histories(spark, wh, users, courses, wh.roles(), enrolments, grades).collect()
        second = later(hours=30)
        assert sorted(map(tuple, rows), key=repr) == sorted([
            ("enrolment", 1, 10, 5, visit, None, DAY), ("enrolment", 1, 10, 5, None, None, DAY),
            ("enrolment", 3, 10, 3, None, None, second), ("enrolment", 3, 10, 5, None, None, second),
            *[("grade", 1, 10, None, None, Decimal("70.00"), DAY)] * 2], key=repr)
    assert {r.firstname for r in reports.all_students_by_course(wh, "calculo").collect()} == {"João", "Maria"}
    assert [r.grade for r in reports.grades_by_user(wh, "joao").collect()] == [Decimal("70.00")] * 2

    wh = run_daily_sync(spark, write_exports(spark, f"{scratch}/in", {RUN2: run1_tables()}), wh.root)
    assert len(wh.reported_runs()) == 3
    ids = [r.id for r in wh.table("user_course_history").orderBy("updated_at", "id").collect()]
    assert ids == list(range(1, 11))
    assert sorted(r.grade for r in reports.grades_by_user(wh, "joao").collect())[:2] == [Decimal("70.00")] * 2
