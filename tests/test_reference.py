"""Every job against its reference SQL, on the tables with nulls, repeated rows and repeated keys.

The reference SQL restates the multi-run warehouse set-based; the jobs build it
run by run. History ids are open, so history rows are compared without them,
and the ids are checked for being unique and growing from run to run.
"""

from __future__ import annotations

import decimal

import pytest

from coursetrail import jobs
from coursetrail.plans import reference_sql as R
from source_views import duck_over

CASES = {
    "extract_enrolments": R.EXTRACT_ENROLMENTS,
    "extract_grades": R.EXTRACT_GRADES,
    "current_rosters": R.CURRENT_ROSTERS,
    "user_changes": R.USER_CHANGES,
    "course_changes": R.COURSE_CHANGES,
    "enrolment_changes": R.ENROLMENT_CHANGES,
    "grade_changes": R.GRADE_CHANGES,
    "key_audit": R.KEY_AUDIT,
    "orphan_audit": R.ORPHAN_AUDIT,
    "history_compaction": R.HISTORY_COMPACTION,
    "namesake_users": R.NAMESAKE_USERS,
    "lingering_deleted_users": R.LINGERING_DELETED_USERS,
    "merge_enrolments": R.MERGE_ENROLMENTS,
    "merge_enrolments_keep_known": R.MERGE_ENROLMENTS_KEEP_KNOWN,
    "merge_grades": R.MERGE_GRADES,
    "sync_courses_zone": R.SYNC_COURSES_ZONE,
    "delete_course_enrolments": R.delete_course_enrolments_sql(jobs.DELETED_COURSE_ID),
    "purge_deleted_users": R.PURGE_DELETED_USERS,
    "autocomplete_users": R.autocomplete_users_sql(jobs.USER_SEARCH),
    "autocomplete_courses": R.autocomplete_courses_sql(jobs.COURSE_SEARCH),
    "all_courses": R.ALL_COURSES,
    "grade_series_by_user": R.grade_series_by_user_sql(jobs.GRADE_USER_SEARCH),
    "grade_series_by_course": R.grade_series_by_course_sql(jobs.ROSTER_COURSE_SEARCH),
    "sync_users": R.SYNC_USERS,
    "sync_courses": R.SYNC_COURSES,
    "daily_sync": R.DAILY_SYNC,
    "sync_rejects": R.SYNC_REJECTS,
    "reject_summary": R.REJECT_SUMMARY,
    "grade_distribution_by_course": R.grade_distribution_by_course_sql(jobs.ROSTER_COURSE_SEARCH),
    "student_transcripts": R.STUDENT_TRANSCRIPTS,
    "course_daily_activity": R.COURSE_DAILY_ACTIVITY,
    "purge_courses_and_roles": R.PURGE_COURSES_AND_ROLES,
    "sync_roles": R.SYNC_ROLES,
    "sync_one_stage": R.SYNC_ONE_STAGE,
    "reconcile_with_source": R.RECONCILE_WITH_SOURCE,
    "suggestion_table": R.SUGGESTION_TABLE,
    "archive_exports": R.ARCHIVE_EXPORTS,
    "stale_enrolments": R.stale_enrolments_sql(jobs.STALE_AFTER_DAYS),
}

HISTORY_CASES = {
    "sync_enrolments": R.SYNC_ENROLMENTS_ROWS,
    "sync_enrolments_course_level": R.SYNC_ENROLMENTS_COURSE_LEVEL_ROWS,
    "sync_grades": R.SYNC_GRADES_ROWS,
    "sync_grades_once": R.SYNC_GRADES_ONCE_ROWS,
    "sync_grades_abort": R.SYNC_GRADES_ABORT_ROWS,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_over(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, odd_dir, duck, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert _bag(df.collect()) == _bag(duck.execute(CASES[name]).fetchall())


@pytest.mark.parametrize("name", sorted(HISTORY_CASES))
def test_history_matches_reference(spark, odd_dir, duck, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = df.collect()
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids)
    by_run: dict = {}
    for r in got:
        lo, hi = by_run.get(r.updated_at, (r.id, r.id))
        by_run[r.updated_at] = (min(lo, r.id), max(hi, r.id))
    spans = [by_run[k] for k in sorted(by_run)]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert _bag(df.drop("id").collect()) == _bag(duck.execute(HISTORY_CASES[name]).fetchall())


def test_export_json_round_trip(spark, odd_dir, duck):
    import json

    got = [json.loads(r.json) for r in jobs.export_report_json(spark, odd_dir).collect()]
    assert all(set(o) == {"course_name", "grade"} and isinstance(o["grade"], str) for o in got)
    exp = jobs.grades_by_user(spark, odd_dir).collect()
    assert _bag((o["course_name"], o["grade"]) for o in got) == _bag((c, f"{g:.2f}") for c, g in exp)


def test_stream_equals_batch(spark, odd_dir, duck):
    assert _bag(jobs.sync_stream(spark, odd_dir).collect()) == _bag(duck.execute(R.DAILY_SYNC).fetchall())
