"""Run stamps, refused exports, late arrivals and safe deletes, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import RUN1, RUN2, golden_exports, run1_tables, run2_tables, write_exports

from coursetrail import jobs
from coursetrail.plans.maintenance import delete_course_enrolments
from coursetrail.plans.sync import run_daily_sync
from coursetrail.sources.warehouse import Warehouse


def accepted(wh: Warehouse) -> dict:
    return {(r.run_ts, r.stage): r.accepted for r in wh.run_report().collect()}


def test_exports_within_one_second_are_separate_runs(spark, scratch):
    early, late = RUN1.replace(microsecond=250_000), RUN1.replace(microsecond=750_000)
    write_exports(spark, f"{scratch}/in", {early: run1_tables(), late: run2_tables()})
    found = accepted(run_daily_sync(spark, f"{scratch}/in", f"{scratch}/wh"))
    assert {k: found[early, k] for k in ("users", "courses", "enrolments", "grades")} == {
        "users": 4, "courses": 3, "enrolments": 6, "grades": 2}
    assert found[late, "users"] == 3


def test_unknown_export_is_refused_and_commits_nothing(spark, scratch):
    golden_exports(spark, f"{scratch}/in", runs=1)
    with pytest.raises(ValueError, match="no export"):
        run_daily_sync(spark, f"{scratch}/in", f"{scratch}/wh", snapshot_at=RUN2)
    assert Warehouse(spark, f"{scratch}/wh").reported_runs() == []


def test_a_report_sees_an_export_that_came_later(spark, scratch):
    golden_exports(spark, scratch, runs=1)
    assert jobs.sync_users(spark, scratch).where("id = 1").first().city == "Recife"
    write_exports(spark, scratch, {RUN2: run2_tables()})
    assert jobs.sync_users(spark, scratch).where("id = 1").first().city == "Olinda"


def test_a_course_may_start_in_any_year(spark, scratch):
    tables = run1_tables()
    year_900 = int((dt.datetime(900, 1, 1) - dt.datetime(1970, 1, 1)).total_seconds())
    tables["lms_course"] = [(10, "Cálculo I", "C1", 1, 1, year_900, 1 << 62, None)]
    write_exports(spark, f"{scratch}/in", {RUN1: tables})
    row = run_daily_sync(spark, f"{scratch}/in", f"{scratch}/wh").table("courses").selectExpr("year(startdate) y", "enddate").first()
    assert (row.y, row.enddate) == (900, None)


def test_delete_keeps_other_courses_across_a_clock_change(spark, scratch):
    skipped_hour = dt.datetime(2026, 3, 8, 2, 30)  # does not exist on New York clocks
    write_exports(spark, f"{scratch}/in", {skipped_hour: run1_tables()})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wh = run_daily_sync(spark, f"{scratch}/in", f"{scratch}/wh")
        delete_course_enrolments(wh, 10)
        left = sorted((r.user_id, r.course_id) for r in wh.table("user_course_history").collect())
        assert left == [(1, 20), (5, 20)]
        assert wh.table("current_grades").count() == 0  # users 1 and 2 had rows in the course
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
