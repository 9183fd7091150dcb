"""The archive of exports, corrected exports and prepared suggestions, on the two hand-sized exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import RUN1, RUN2, run1_tables, run2_tables, write_exports

from coursetrail import schemas
from coursetrail.plans import reports, suggestions
from coursetrail.plans.restate import restate_export
from coursetrail.plans.sync import run_daily_sync
from coursetrail.sources.archive import archive_exports, rebuild_export
from coursetrail.sources.exports import read_source
from coursetrail.sources.warehouse import TABLE_SCHEMAS

RUN3 = dt.datetime(2025, 1, 3)


def rows_of(df):
    return sorted(map(tuple, df.drop("id").collect() if "updated_at" in df.columns else df.collect()), key=repr)


def corrected_tables():
    """The first export with user 5's surname mended, a grade corrected and user 2's enrolment taken back."""
    t = run1_tables()
    t["lms_user"] = [(u[0], u[1], "Costa Reis", *u[3:]) if u[0] == 5 else u for u in t["lms_user"]]
    t["lms_grade_grades"] = [(1, 1, Decimal("88")) if g[:2] == (1, 1) else g for g in t["lms_grade_grades"]]
    t["lms_role_assignments"] = [a for a in t["lms_role_assignments"] if a != (2, 100, 5)]
    return t


def test_a_restated_warehouse_is_the_one_a_right_export_would_have_left(spark, scratch):
    given = write_exports(spark, f"{scratch}/given", {RUN1: run1_tables(), RUN2: run1_tables(), RUN3: run2_tables()})
    corrected = write_exports(spark, f"{scratch}/corrected", {RUN2: corrected_tables()})
    right = write_exports(spark, f"{scratch}/right", {RUN1: run1_tables(), RUN2: corrected_tables(), RUN3: run2_tables()})
    expected = run_daily_sync(spark, right, f"{scratch}/expected")
    wh = run_daily_sync(spark, given, f"{scratch}/wh")
    first = {t: wh.versions(t)[0] for t in ("users", "user_course_history", "rejects")}

    report = restate_export(spark, wh, given, corrected)
    for table in TABLE_SCHEMAS:
        assert rows_of(wh.table(table).drop("last_id")) == rows_of(expected.table(table).drop("last_id")), table
    assert {t: wh.versions(t)[0] for t in first} == first
    # The last export brings its own names and grades, so only the histories of the corrected run still differ.
    assert set(map(tuple, report.collect())) == {
        ("user_course_history", 2, 10, 5, RUN2, "removed"), ("course_grade_history", 1, 10, None, RUN2, "changed")}
    assert restate_export(spark, wh, right, corrected).count() == 0


def test_what_cannot_be_restated_changes_nothing(spark, scratch):
    given = write_exports(spark, f"{scratch}/given", {RUN1: run1_tables(), RUN2: run2_tables()})
    wh = run_daily_sync(spark, given, f"{scratch}/wh")
    before = wh.commits()
    first_only = write_exports(spark, f"{scratch}/first", {RUN1: corrected_tables()})
    unknown = write_exports(spark, f"{scratch}/unknown", {RUN3: run1_tables()})
    with pytest.raises(ValueError, match="no longer holds"):
        restate_export(spark, wh, first_only, first_only)
    for folder in (unknown, given):
        with pytest.raises(ValueError, match="exactly one export"):
            restate_export(spark, wh, given, folder)
    assert wh.commits() == before


def test_every_archived_export_can_be_rebuilt(spark, scratch):
    archive = f"{scratch}/archive"
    exports = {RUN1: run1_tables(), RUN2: run2_tables(), RUN3: {**run1_tables(), "lms_context": []}}
    both = write_exports(spark, f"{scratch}/both", {ts: exports[ts] for ts in (RUN1, RUN2)})
    archive_exports(spark, both, archive)
    # The next export arrives alone: the earlier ones are needed no more.
    log = archive_exports(spark, write_exports(spark, f"{scratch}/next", {RUN3: exports[RUN3]}), archive)
    counts = {(r.table_name, r.snapshot_at): (r.added, r.removed, r.unchanged) for r in log.collect()}
    assert len(counts) == 21 and log.count() == 21
    assert counts["lms_user", RUN2] == (2, 2, 3) and counts["lms_context", RUN3] == (0, 4, 0)
    # An assignment that is held twice counts twice.
    assert counts["lms_role_assignments", RUN1] == (9, 0, 0) and counts["lms_role_assignments", RUN2] == (0, 2, 7)
    for ts, tables in exports.items():
        original = write_exports(spark, f"{scratch}/{ts:%d}", {ts: tables})
        for table in schemas.SOURCE_TABLES:
            assert rows_of(rebuild_export(spark, archive, table, ts)) == rows_of(read_source(spark, original, table)), (table, ts)
    assert archive_exports(spark, both, archive).count() == 21
    with pytest.raises(ValueError, match="holds no export"):
        rebuild_export(spark, archive, "lms_user", dt.datetime(2025, 2, 1))


def test_prepared_suggestions_are_those_of_the_search(spark, scratch):
    wh = run_daily_sync(spark, write_exports(spark, f"{scratch}/in", {RUN1: run1_tables()}), f"{scratch}/wh")
    table = suggestions.write_suggestions(wh, f"{scratch}/suggestions")
    for kind, search in (("user", reports.autocomplete_users), ("course", reports.autocomplete_courses)):
        for typed in ("JO", "ão ", "cál", "I", "o s", "zz", "II"):
            if len(typed) > 1:
                assert suggestions.suggest(table, kind, typed).collect() == search(wh, typed).collect(), (kind, typed)
    assert table.where("kind = 'user' AND text = 'jo'").first().matches == 2
    for typed in ("j", "joao", "j%"):
        with pytest.raises(ValueError, match="no suggestions"):
            suggestions.suggest(table, "user", typed)
