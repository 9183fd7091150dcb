"""The stream-fed daily job: restarts, replayed exports, late and partial exports."""

from __future__ import annotations

import datetime as dt

from coursetrail import schemas
from coursetrail.plans.sync import run_daily_sync
from coursetrail.sources.exports import MANIFEST, MANIFEST_TABLE, table_path
from coursetrail.sources.warehouse import Warehouse
from coursetrail.streaming.sync_stream import ready_exports, refused_exports, run_sync_stream
from golden import RUN1, RUN2, run1_tables, run2_tables, write_exports


def _report(wh: Warehouse):
    return sorted(tuple(r) for r in wh.run_report().collect())


def test_restart_replay_and_refusal(spark, tmp_path):
    src, whd, ckpt = str(tmp_path / "src"), str(tmp_path / "wh"), str(tmp_path / "ckpt")

    write_exports(spark, src, {RUN1: run1_tables()})
    wh = run_sync_stream(spark, src, whd, ckpt)
    assert {r[0] for r in _report(wh)} == {RUN1}

    # A restart with the next export waiting applies exactly that export.
    write_exports(spark, src, {RUN2: run2_tables()})
    wh = run_sync_stream(spark, src, whd, ckpt)
    batch = run_daily_sync(spark, src, str(tmp_path / "batch"))
    assert _report(wh) == _report(batch)
    for table in ("users", "courses", "rejects", "current_enrolments", "current_grades"):
        assert sorted(map(tuple, wh.table(table).collect())) == sorted(map(tuple, batch.table(table).collect()))
    for table in ("user_course_history", "course_grade_history"):
        a = sorted(map(tuple, wh.table(table).drop("id").collect()))
        assert a == sorted(map(tuple, batch.table(table).drop("id").collect()))
    commits = len(wh.commits())

    # The same export delivered again changes nothing.
    write_exports(spark, src, {RUN1: run1_tables()})
    wh = run_sync_stream(spark, src, whd, ckpt)
    assert len(wh.commits()) == commits

    # An export older than the last applied one is refused.
    older = dt.datetime(2024, 12, 31)
    write_exports(spark, src, {older: run1_tables()})
    wh = run_sync_stream(spark, src, whd, ckpt)
    assert len(wh.commits()) == commits
    assert [r.snapshot_at for r in refused_exports(spark, whd).collect()] == [older]

    # An export is applied only once all seven tables have arrived, even across restarts.
    later = dt.datetime(2025, 1, 3)
    tables = run2_tables()
    write_exports(spark, src, {later: {"lms_user": tables["lms_user"]}})
    wh = run_sync_stream(spark, src, whd, ckpt)
    assert len(wh.commits()) == commits
    write_exports(spark, src, {later: {t: tables[t] for t in schemas.SOURCE_TABLES if t != "lms_user"}})
    wh = run_sync_stream(spark, src, whd, ckpt)
    assert wh.last_run_ts() == later


def _announce(spark, src, ts, tables):
    rows = [(ts, t, len(tables.get(t, []))) for t in schemas.SOURCE_TABLES]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(table_path(src, MANIFEST_TABLE))


def test_announced_exports_with_an_empty_table_and_late_files(spark, tmp_path):
    src, whd, ckpt = str(tmp_path / "src"), str(tmp_path / "wh"), str(tmp_path / "ckpt")
    first = run1_tables() | {"lms_user_lastaccess": []}
    write_exports(spark, src, {RUN1: first})
    assert _report(run_sync_stream(spark, src, whd, ckpt)) == []  # the empty table may still be on its way
    _announce(spark, src, RUN1, first)
    assert len(_report(run_sync_stream(spark, src, whd, ckpt))) == 4

    # All seven tables have delivered rows, but half of the assignments come in a later file.
    second = run2_tables()
    half = second["lms_role_assignments"][:3]
    _announce(spark, src, RUN2, second)
    write_exports(spark, src, {RUN2: second | {"lms_role_assignments": half}})
    assert len(_report(run_sync_stream(spark, src, whd, ckpt))) == 4
    write_exports(spark, src, {RUN2: {"lms_role_assignments": second["lms_role_assignments"][3:]}})
    streamed = run_sync_stream(spark, src, whd, ckpt)
    batch = run_daily_sync(spark, src, str(tmp_path / "batch"))
    assert _report(streamed) == _report(batch) and len(_report(batch)) == 8
    for table in ("users", "courses", "rejects", "current_enrolments", "grade_periods"):
        assert sorted(map(repr, streamed.table(table).collect())) == sorted(map(repr, batch.table(table).collect()))


def test_when_exports_are_ready():
    one, two, three = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    whole = {t: (5, None) for t in schemas.SOURCE_TABLES}
    part = {"lms_user": (5, None)}
    assert ready_exports({one: part}, None) == []
    assert ready_exports({one: part, two: whole}, None) == [one, two]  # what is missing from the first is empty
    assert ready_exports({one: whole, two: whole, three: part}, one) == [two]
    waiting = {"lms_user": (5, 9), "lms_course": (1, 1)}
    assert ready_exports({one: waiting, two: whole}, None) == []
    assert ready_exports({one: {"lms_user": (10, 9), "lms_course": (0, 0)}, two: whole}, None) == [one, two]
