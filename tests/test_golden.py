"""The daily job and its reports on a hand-sized two-run scenario."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursetrail.plans import changes, maintenance, reports
from coursetrail.plans.sync import SyncOptions, run_daily_sync
from coursetrail.sources.warehouse import Warehouse, run_id_of
from golden import RUN1, RUN2, golden_exports, run1_tables, write_exports


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return golden_exports(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def wh(spark, golden_dir, tmp_path_factory):
    return run_daily_sync(spark, golden_dir, str(tmp_path_factory.mktemp("wh")))


RUN1_ID = run_id_of(RUN1)


def test_users_after_each_run(wh):
    assert rows(wh.table("users", RUN1_ID), "id") == [(1,), (2,), (3,), (5,)]
    after = {r.id: r.city for r in wh.table("users").collect()}
    assert sorted(after) == [1, 2, 3, 5]
    assert after[1] == "Olinda"


def test_courses_dates_and_timecreated(wh):
    c1 = {r.id: r for r in wh.table("courses", RUN1_ID).collect()}
    assert len(c1) == 3
    assert c1[10].startdate == dt.datetime(2024, 1, 1)
    assert c1[10].enddate == dt.datetime(1970, 1, 1)
    assert c1[20].startdate is None
    c2 = {r.id: r for r in wh.table("courses").collect()}
    assert c2[30].fullname == "História Geral"
    assert {i: r.timecreated for i, r in c2.items()} == {10: RUN1, 20: RUN1, 30: RUN2}


def test_enrolment_history(wh):
    hist = wh.table("user_course_history")
    run1 = rows(hist.where(F.col("updated_at") == RUN1), "user_id", "course_id", "role_id")
    run2 = rows(hist.where(F.col("updated_at") == RUN2), "user_id", "course_id", "role_id")
    assert run1 == [(1, 10, 5), (1, 20, 5), (2, 10, 5), (3, 10, 3), (3, 10, 5), (5, 20, 5)]
    assert run2 == [(1, 10, 5), (1, 20, 5), (3, 10, 3), (5, 20, 5)]
    access = {(r.user_id, r.course_id): r.last_access for r in hist.collect()}
    assert access[(1, 10)] == dt.datetime(2024, 1, 2)
    assert access[(3, 10)] == dt.datetime(2024, 1, 3)
    assert access[(1, 20)] is None and access[(5, 20)] is None


def test_grade_history_stores_each_grade_twice(wh):
    g = wh.table("course_grade_history")
    assert rows(g.where(F.col("updated_at") == RUN1), "user_id", "course_id", "grade") == [
        (1, 10, Decimal("87.13")), (1, 10, Decimal("87.13")), (2, 20, Decimal("60.00")), (2, 20, Decimal("60.00"))]
    assert rows(g.where(F.col("updated_at") == RUN2), "user_id", "course_id", "grade") == [
        (1, 10, Decimal("90.00")), (1, 10, Decimal("90.00")), (2, 20, Decimal("60.00")), (2, 20, Decimal("60.00"))]


def test_history_ids_unique_and_growing(wh):
    for table in ("user_course_history", "course_grade_history"):
        got = wh.table(table).select("id", "updated_at").collect()
        ids = [r.id for r in got]
        assert len(set(ids)) == len(ids)
        assert max(r.id for r in got if r.updated_at == RUN1) < min(r.id for r in got if r.updated_at == RUN2)
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_rejects_and_report(wh):
    rej = wh.table("rejects")
    per = {(r.run_ts, r.stage): r["count"] for r in rej.groupBy("run_ts", "stage").count().collect()}
    assert per == {(RUN1, "enrolments"): 1, (RUN1, "grades"): 4, (RUN2, "enrolments"): 1, (RUN2, "grades"): 4}
    reasons = rows(rej.where(F.col("run_ts") == RUN1), "stage", "user_id", "course_id", "reason")
    assert reasons == [("enrolments", 4, 10, "unknown_user"), ("grades", 1, 20, "null"),
                       ("grades", 2, 10, "domain"), ("grades", 4, 10, "foreign_key"),
                       ("grades", 5, 30, "foreign_key")]
    rep = {(r.run_ts, r.stage): (r.status, r.extracted, r.accepted, r.rejected) for r in wh.run_report().collect()}
    assert rep[(RUN1, "users")] == ("done", 4, 4, 0)
    assert rep[(RUN1, "courses")] == ("done", 3, 3, 0)
    assert rep[(RUN1, "enrolments")] == ("done", 7, 6, 1)
    assert rep[(RUN1, "grades")] == ("done", 6, 2, 4)
    assert rep[(RUN2, "users")] == ("done", 3, 3, 0)


def test_rosters(wh):
    after1 = rows(reports.all_students_by_course(wh, "calculo i", as_of_run_id=RUN1_ID), "firstname")
    assert after1 == [("Ana",), ("Joana",), ("João",), ("João",), ("Maria",)]
    after2 = rows(reports.all_students_by_course(wh, "calculo i"), "firstname")
    # Maria is only a teacher in the latest run; Joana's ended assignment lingers.
    assert after2 == [("Ana",), ("Joana",), ("João",), ("João",)]
    short = rows(reports.users_by_course(wh, "calculo i"), "shortname")
    assert short == [("student",)] * 4


def test_name_search(wh):
    assert rows(reports.autocomplete_users(wh, "joa"), "id", "name") == [(1, "João Silva"), (2, "Joana Souza")]
    assert rows(reports.autocomplete_users(wh, "j_ao"), "id", "name") == [(1, "João Silva")]
    assert rows(reports.autocomplete_users(wh, "JOÃO"), "id") == [(1,)]
    assert rows(reports.autocomplete_users(wh, "jo", min_chars=3), "id") == []
    assert rows(reports.autocomplete_courses(wh, "HIST"), "id", "name") == [(30, "História Geral")]
    assert len(reports.autocomplete_users(wh, "").collect()) == 4


def test_grade_reports(wh):
    assert rows(reports.grades_by_user(wh, "joao"), "course_name", "grade") == [
        ("Cálculo I", Decimal("87.13"))] * 2 + [("Cálculo I", Decimal("90.00"))] * 2
    assert rows(reports.all_grades_by_course(wh, "ii"), "course_name", "grade") == [
        ("Cálculo II", Decimal("60.00"))] * 4
    series = {r.user_id: (r.labels, r["values"]) for r in reports.grade_series_by_user(wh, "joao").collect()}
    assert series == {1: (["Cálculo I"] * 4, [87.13, 87.13, 90.0, 90.0])}
    by_course = {r.course_id: (r.labels, r["values"]) for r in reports.grade_series_by_course(wh, "calculo").collect()}
    assert by_course == {10: (["João Silva"] * 4, [87.13, 87.13, 90.0, 90.0]),
                         20: (["Joana Souza"] * 4, [60.0] * 4)}


def test_change_feeds(wh):
    assert rows(changes.user_changes(wh).where(F.col("run_ts") == RUN2), "user_id", "action") == [(1, "update")]
    assert rows(changes.course_changes(wh).where(F.col("run_ts") == RUN2), "course_id", "action") == [(30, "update")]
    assert rows(changes.enrolment_changes(wh), "user_id", "course_id", "role_id", "change") == [
        (2, 10, 5, "removed"), (3, 10, 5, "removed")]
    assert rows(changes.grade_changes(wh), "user_id", "course_id", "old_grade", "new_grade") == [
        (1, 10, Decimal("87.13"), Decimal("90.00"))]


def test_current_tables(wh):
    cur = {(r.user_id, r.course_id, r.role_id): r for r in wh.table("current_enrolments").collect()}
    assert cur[(2, 10, 5)].updated_at == RUN1
    assert cur[(1, 10, 5)].updated_at == RUN2 and cur[(1, 10, 5)].last_access == dt.datetime(2024, 1, 2)
    grades = {(r.user_id, r.course_id): (r.grade, r.updated_at) for r in wh.table("current_grades").collect()}
    assert grades == {(1, 10): (Decimal("90.00"), RUN2), (2, 20): (Decimal("60.00"), RUN2)}


def test_replaying_an_export_changes_nothing(spark, golden_dir, wh):
    before = len(wh.commits())
    run_daily_sync(spark, golden_dir, wh.root)
    run_daily_sync(spark, golden_dir, wh.root, snapshot_at=RUN1)
    assert len(Warehouse(spark, wh.root).commits()) == before


def test_abort_stops_at_first_bad_key(spark, tmp_path):
    src = golden_exports(spark, str(tmp_path / "src"), runs=1)
    w = run_daily_sync(spark, src, str(tmp_path / "wh"), SyncOptions(on_error="abort"))
    assert rows(w.table("course_grade_history"), "user_id", "course_id", "grade") == [
        (1, 10, Decimal("87.13"))] * 2
    rep = {r.stage: (r.extracted, r.accepted, r.rejected) for r in w.run_report().collect()}
    assert rep["grades"] == (6, 1, 5)


def test_course_level_contexts_only(spark, tmp_path):
    src = golden_exports(spark, str(tmp_path / "src"), runs=1)
    w = run_daily_sync(spark, src, str(tmp_path / "wh"), SyncOptions(context_level=50))
    assert 5 not in {r.user_id for r in w.table("user_course_history").collect()}


def test_delete_enrolments_cascades_to_grades(spark, tmp_path):
    src = golden_exports(spark, str(tmp_path / "src"), runs=1)
    w = run_daily_sync(spark, src, str(tmp_path / "wh"))
    deleted = rows(maintenance.delete_course_enrolments(w, 20), "user_id", "course_id")
    # Users 1 and 5 lose all grades through the user key, course 20 its grades through the course key.
    assert deleted == [(1, 10), (1, 10), (2, 20), (2, 20)]
    w2 = Warehouse(spark, w.root)
    assert w2.table("course_grade_history").count() == 0
    assert 20 not in {r.course_id for r in w2.table("user_course_history").collect()}


def test_purge_refuses_users_with_history(spark, tmp_path):
    exports = {RUN1: run1_tables()}
    t2 = run1_tables()
    t2["lms_user"] = [(u[0],) + u[1:5] + (1,) + u[6:] if u[0] in (1, 4) else u for u in t2["lms_user"]]
    exports[RUN2] = t2
    src = write_exports(spark, str(tmp_path / "src"), exports)
    w = run_daily_sync(spark, src, str(tmp_path / "wh"))
    out = rows(maintenance.purge_deleted_users(spark, w, src), "user_id", "purged")
    assert out == [(1, False)]
    assert 1 in {r.id for r in Warehouse(spark, w.root).table("users").collect()}
