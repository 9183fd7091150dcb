"""Jobs that change the warehouse, or want other options, build on the runs that the daily sync has already done."""

from __future__ import annotations

import pytest
from golden import golden_exports

from coursetrail import jobs
from coursetrail.plans import sync
from coursetrail.sources.warehouse import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    folder = golden_exports(spark, str(tmp_path_factory.mktemp("runs") / "in"))
    return jobs.synced_warehouse(spark, folder), folder


def test_deletions_need_no_sync_of_their_own_and_leave_the_warehouse_alone(spark, synced, monkeypatch):
    wh, folder = synced
    before = {t: wh.table(t).count() for t in ("users", "courses", "roles", "user_course_history", "course_grade_history")}
    monkeypatch.setattr(jobs, "DELETED_COURSE_ID", 10)
    monkeypatch.setattr(sync, "run_export", lambda *_: pytest.fail("an export was applied again"))
    assert jobs.delete_course_enrolments(spark, folder).count() > 0
    assert {(r.table_name, r.id) for r in jobs.purge_courses_and_roles(spark, folder).where("purged").collect()} >= {("roles", 1)}
    jobs.purge_deleted_users(spark, folder).collect()
    after = jobs.synced_warehouse(spark, folder)
    assert {t: after.table(t).count() for t in before} == before


@pytest.mark.parametrize("options, again", [
    (sync.SyncOptions(tz="America/Sao_Paulo"), {"courses"}),
    (sync.SyncOptions(context_level=50), {"enrolments", "grades"}),
    (sync.SyncOptions(copies=1), {"grades"}),
    (sync.SyncOptions(on_error="abort"), {"grades"}),
])
def test_other_options_rerun_only_the_stages_they_change(spark, synced, tmp_path, monkeypatch, options, again):
    usual, folder = synced
    whole = sync.run_daily_sync(spark, folder, str(tmp_path / "whole"), options)
    ran = set()
    for stage in ("users", "courses", "enrolments", "grades"):
        def noted(*args, _stage=stage, _run=getattr(sync, f"{stage}_stage"), **kw):
            ran.add(_stage)
            return _run(*args, **kw)
        monkeypatch.setattr(sync, f"{stage}_stage", noted)
    wh = jobs.synced_warehouse(spark, folder, options)
    assert ran == again and wh.root != usual.root

    def rows(of, table):
        return sorted(map(repr, of.table(table).drop("id" if "history" in table else "last_id").collect()))

    for table in (*TABLE_SCHEMAS, "current_grades"):
        assert rows(wh, table) == rows(whole, table), table
