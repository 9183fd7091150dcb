"""Compact history, single stages, reconciliation and roles, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import RUN1, RUN2, golden_exports, run1_tables, run2_tables, write_exports
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.plans import maintenance, reports
from coursetrail.plans.periods import compact_history
from coursetrail.plans.reconcile import reconcile_with_source
from coursetrail.plans.sync import run_daily_sync, run_stage
from coursetrail.sources.database import slice_conditions
from coursetrail.sources.exports import ExportSource, read_source
from coursetrail.sources.warehouse import Warehouse

RUN3, RUN4 = dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)


@pytest.fixture(scope="module")
def four_runs(spark, tmp_path_factory):
    """Exports 1 and 4 are alike; the enrolments and grades that 2 changes come back in 4. Export 3 repeats 2."""
    folder = str(tmp_path_factory.mktemp("runs"))
    exports = {RUN1: run1_tables(), RUN2: run2_tables(), RUN3: run2_tables(), RUN4: run1_tables()}
    return run_daily_sync(spark, write_exports(spark, f"{folder}/in", exports), f"{folder}/wh"), f"{folder}/in"


def test_stretches_of_runs(four_runs):
    wh, _ = four_runs
    rows = {(r.user_id, r.course_id, r.role_id, r.grade, r.first_run): (r.last_run, r.copies, r.current) for r in compact_history(wh).collect()}
    g = Decimal
    assert rows == {
        (1, 10, 5, None, RUN1): (RUN4, 1, True), (1, 20, 5, None, RUN1): (RUN4, 1, True), (5, 20, 5, None, RUN1): (RUN4, 1, True),
        (3, 10, 3, None, RUN1): (RUN4, 1, True),
        (2, 10, 5, None, RUN1): (RUN1, 1, False), (2, 10, 5, None, RUN4): (RUN4, 1, True),  # left and came back
        (3, 10, 5, None, RUN1): (RUN1, 1, False), (3, 10, 5, None, RUN4): (RUN4, 1, True),
        (1, 10, None, g("87.13"), RUN1): (RUN1, 2, False), (1, 10, None, g("90.00"), RUN2): (RUN3, 2, False),
        (1, 10, None, g("87.13"), RUN4): (RUN4, 2, True), (2, 20, None, g("60.00"), RUN1): (RUN4, 2, True)}


def test_reports_as_of_any_run_follow_from_the_stretches(four_runs):
    wh, _ = four_runs
    for run_id, _ in wh.reported_runs():
        history = wh.table("course_grade_history", run_id).groupBy("grade").count().collect()
        listed = reports.all_grades_by_course(wh, "", as_of_run_id=run_id).groupBy("grade").count().collect()
        assert sorted(map(tuple, history)) == sorted(map(tuple, listed))


def test_removed_enrolments_leave_every_run(four_runs, spark, tmp_path):
    wh = four_runs[0].branch(str(tmp_path / "wh"), after=4)
    maintenance.delete_course_enrolments(wh, 10)
    assert {(r.user_id, r.course_id) for r in compact_history(wh).where("history = 'enrolment'").collect()} == {(1, 20), (5, 20)}
    first = wh.reported_runs()[0][0]
    assert {r.firstname for r in reports.all_students_by_course(wh, "calculo", as_of_run_id=first).collect()} == {"João", "Ana"}
    assert wh.table("user_course_history").where("course_id = 10").count() == 0
    assert four_runs[0].table("user_course_history").where("course_id = 10").count() > 0  # the other branch keeps its rows


def test_each_stage_alone(four_runs, spark, tmp_path):
    wh, src = four_runs
    expected = {"users": (4, 4), "courses": (3, 3), "enrolments": (7, 6), "grades": (6, 2)}
    for stage in schemas.STAGES:
        branch = wh.branch(str(tmp_path / stage), after=3)
        before = {t: branch.versions(t) for t in ("users", "courses", "user_course_history", "course_grade_history")}
        out = run_stage(spark, branch, ExportSource(spark, src), RUN4, stage)
        assert (out.status, out.extracted, out.accepted) == ("done", *expected[stage])
        own = {"enrolments": "user_course_history", "grades": "course_grade_history"}.get(stage, stage)
        assert {t for t in before if branch.versions(t) != before[t]} == {own}
    with pytest.raises(ValueError, match="not after the last run"):
        run_stage(spark, wh, ExportSource(spark, src), RUN4, "users")
    # On an empty warehouse no enrolment has a known user, and no grade an enrolment.
    for stage, extracted in (("enrolments", 7), ("grades", 6)):
        empty = wh.branch(str(tmp_path / f"empty-{stage}"), after=0)
        out = run_stage(spark, empty, ExportSource(spark, src), RUN1, stage)
        assert (out.status, out.extracted, out.accepted) == ("done", extracted, 0)


def test_planted_faults_are_found(spark, tmp_path):
    src = golden_exports(spark, str(tmp_path / "in"), runs=1)
    wh = run_daily_sync(spark, src, str(tmp_path / "wh"))

    def found():
        rows = reconcile_with_source(spark, wh, src).collect()
        return {(r.entity, r.user_id, r.course_id, r.role_id, r.difference) for r in rows}

    # The sync itself refused a deleted user's enrolment and grades that are too large or whose user isn't enrolled.
    refused = {("enrolment", 4, 10, 5, "missing"), ("grade", 2, 10, None, "missing"), ("grade", 4, 10, None, "missing"), ("grade", 5, 30, None, "missing")}
    assert found() == refused
    attempt = wh.new_attempt()
    users, courses, enrolments = wh.table("users"), wh.table("courses"), wh.table("current_enrolments")
    attempt.write("users", users.where("id <> 3").withColumn("city", F.when(F.col("id") == 1, "Lima").otherwise(F.col("city"))), RUN1)
    attempt.write("courses", courses.unionByName(courses.where("id = 10").withColumn("id", F.lit(77))), RUN1)
    attempt.write("current_enrolments", enrolments.withColumn("seen_access", F.when(F.col("user_id") != 1, F.col("seen_access"))), RUN1)
    attempt.commit()
    assert found() - refused == {("user", 1, None, None, "different"), ("user", 3, None, None, "missing"), ("course", None, 77, None, "extra"),
                                 ("enrolment", 1, 10, 5, "different")}


def test_roles_are_completed_once_and_purged_unless_used(four_runs, spark, tmp_path):
    wh, src = four_runs
    branch = wh.branch(str(tmp_path / "wh"), after=4)
    assignments = read_source(spark, src, "lms_role_assignments")
    for _ in range(2):
        roles = {r.id: tuple(r)[1:] for r in maintenance.sync_roles(branch, assignments).collect()}
        assert roles == {1: ("", "manager", "", 1, "manager"), 3: ("", "teacher", "", 3, "teacher"), 5: ("", "student", "", 5, "student"),
                         4: ("", "", "", 0, "")}
    purged = {(r.table_name, r.id): r.purged for r in maintenance.purge_courses_and_roles(spark, branch, src).collect()}
    assert purged == {("roles", 1): True, ("roles", 3): False, ("roles", 4): True, ("roles", 5): False}
    assert {r.id for r in Warehouse(spark, branch.root).table("roles").collect()} == {3, 5}
    assert wh.table("roles").count() == 3


def test_transcripts_and_activity(four_runs):
    wh = four_runs[0].branch(f"{four_runs[0].root}-after-2", after=2)
    rows = {(r.user_id, r.course_id): tuple(r)[2:] for r in reports.student_transcripts(wh).collect()}
    visit = dt.datetime(2024, 1, 2)
    assert rows[1, 10] == ("João Silva", "Cálculo I", Decimal("90.00"), RUN2, visit, True)
    assert rows[2, 10] == ("Joana Souza", "Cálculo I", None, None, None, False)  # left after the first run
    assert rows[3, 10][-1] is False and rows[5, 20][2:] == (None, None, None, True) and len(rows) == 5
    activity = {(r.run_ts, r.course_id): tuple(r)[2:] for r in reports.course_daily_activity(wh).collect()}
    assert activity == {(RUN1, 10): (3, 1, None), (RUN1, 20): (2, 0, None), (RUN2, 10): (1, 1, 0), (RUN2, 20): (2, 0, 0)}


def test_database_slices_are_even_and_hold_every_row_once(spark):
    # Most ids lie close together, a few far beyond, and some are missing.
    ids = spark.range(2000).selectExpr("CASE WHEN id < 1900 THEN id WHEN id < 1990 THEN id * 1000000 END AS userid")
    sizes = [ids.where(condition).count() for condition in slice_conditions(ids, "userid", 8)]
    assert len(sizes) == 8 and sum(sizes) == 2000 and max(sizes) < 320
    assert slice_conditions(ids.limit(0), "userid", 8) == ["1 = 1"] and slice_conditions(ids, "userid", 1) == ["1 = 1"]


def test_a_job_that_another_overtook_commits_nothing(four_runs, spark, tmp_path):
    root = four_runs[0].branch(str(tmp_path / "wh"), after=1).root
    slow, fast = Warehouse(spark, root), Warehouse(spark, root)
    users = slow.table("users")
    attempt = slow.new_attempt()
    attempt.write("users", users.where("id = 1"), RUN1)
    maintenance.sync_roles(fast, read_source(spark, four_runs[1], "lms_role_assignments"))
    with pytest.raises(RuntimeError, match="another job"):
        attempt.commit()
    assert Warehouse(spark, root).table("users").count() == 4
