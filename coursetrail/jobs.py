"""Ready-to-run jobs, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of source exports (see :mod:`coursetrail.sources.exports`).
Jobs that need the warehouse run the daily sync over every export in the
folder into a warehouse under the session's checkpoint folder. Within one
process that warehouse is kept per (folder, options): a later job applies only the
exports that have arrived since. Jobs that change the warehouse work on a branch of it, which shares its files.

The search texts and the course id below are the defaults of these jobs; the
functions in :mod:`coursetrail.plans` take them as parameters.
"""

from __future__ import annotations

import datetime as _dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.plans import audits, changes, maintenance, masking, periods, reconcile, reports, suggestions, timetable
from coursetrail.plans.sync import SyncOptions, enrolment_extract, grade_extract, run_daily_sync, run_stage
from coursetrail.session import scratch_folder
from coursetrail.sources import archive
from coursetrail.sources.exports import ExportSource, export_times, read_source
from coursetrail.sources.warehouse import Warehouse, run_id_of

USER_SEARCH = "joa"
COURSE_SEARCH = "calc"
GRADE_USER_SEARCH = "joao"
ROSTER_COURSE_SEARCH = "calculo"
DELETED_COURSE_ID = 2
AS_OF_RUN_TS = _dt.datetime(2026, 3, 3, 3, 0, 0)
LOCAL_ZONE = "America/Sao_Paulo"
STALE_AFTER_DAYS = 30

_built: dict[tuple, str] = {}


def synced_warehouse(spark: SparkSession, source_dir: str, options: SyncOptions = SyncOptions(),
                     fresh: bool = False) -> Warehouse:
    """The warehouse the daily sync leaves after every export of ``source_dir``.

    With other ``options``, only stages that they change run if the usual warehouse is there already.
    """
    folder = (spark.sparkContext.applicationId, os.path.abspath(source_dir) if "://" not in source_dir else source_dir)
    key, usual = (*folder, options), SyncOptions()
    path = scratch_folder(spark, "warehouse") if fresh or key not in _built else _built[key]
    done = (synced_warehouse(spark, source_dir), usual) if options != usual and (*folder, usual) in _built else None
    wh = run_daily_sync(spark, source_dir, path, options, done=done)
    if not fresh:
        _built[key] = path
    return wh


def branch_to_change(spark: SparkSession, source_dir: str) -> Warehouse:
    """A branch of the synced warehouse: what a job removes there stays in place for all other jobs."""
    wh = synced_warehouse(spark, source_dir)
    return wh.branch(scratch_folder(spark, "branch"), after=len(wh.reported_runs()))


# ------------------------------------------------------------------ the sync and its tables

def daily_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily job over every export into a new warehouse; one report row per run and stage."""
    return synced_warehouse(spark, source_dir, fresh=True).run_report()


def sync_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("users")


def sync_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("courses")


def sync_courses_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses with dates stored as São Paulo wall-clock time."""
    return synced_warehouse(spark, source_dir, SyncOptions(tz=LOCAL_ZONE)).table("courses")


def sync_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("user_course_history")


def sync_enrolments_course_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment history counting assignments through course-level contexts only."""
    opts = SyncOptions(context_level=50)
    return synced_warehouse(spark, source_dir, opts).table("user_course_history")


def sync_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("course_grade_history")


def sync_grades_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade history storing each accepted grade once per run."""
    opts = SyncOptions(copies=1)
    return synced_warehouse(spark, source_dir, opts).table("course_grade_history")


def sync_grades_abort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade history when each run's grade stage stops at its first bad row in key order."""
    opts = SyncOptions(on_error="abort")
    return synced_warehouse(spark, source_dir, opts).table("course_grade_history")


def sync_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("rejects")


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows counted per run, stage and reason."""
    return (sync_rejects(spark, source_dir).groupBy("run_ts", "stage", "reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def merge_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per enrolment; a NULL access time on either side of a merge gives NULL."""
    return (synced_warehouse(spark, source_dir).table("current_enrolments")
            .select("user_id", "course_id", "role_id", "last_access", "updated_at"))


def merge_enrolments_keep_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per enrolment; merging keeps the greatest known access time."""
    return (synced_warehouse(spark, source_dir).table("current_enrolments")
            .select("user_id", "course_id", "role_id", F.col("last_access_known").alias("last_access"), "updated_at"))


def merge_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).table("current_grades")


# ------------------------------------------------------------------ source extracts and audits

def extract_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export, the distinct teacher and student enrolments with last course access."""
    return enrolment_extract(ExportSource(spark, source_dir), SyncOptions())


def extract_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export, the course-total grades of each user, unrounded."""
    return grade_extract(ExportSource(spark, source_dir))


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.key_audit(spark, source_dir)


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_audit(spark, source_dir)


def namesake_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.namesake_users(synced_warehouse(spark, source_dir))


def lingering_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.lingering_deleted_users(spark, synced_warehouse(spark, source_dir), source_dir)


def id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """History ids that repeat, or runs whose ids do not all lie above the earlier runs' ids."""
    return audits.id_audit(synced_warehouse(spark, source_dir))


# ------------------------------------------------------------------ change feeds

def user_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.user_changes(synced_warehouse(spark, source_dir))


def course_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.course_changes(synced_warehouse(spark, source_dir))


def enrolment_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.enrolment_changes(synced_warehouse(spark, source_dir))


def grade_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.grade_changes(synced_warehouse(spark, source_dir))


# ------------------------------------------------------------------ maintenance

def history_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both histories as unbroken stretches of runs, as the reports read them."""
    return periods.compact_history(synced_warehouse(spark, source_dir))


def delete_course_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the mandatory course's enrolment history; returns the grade rows that cascade."""
    wh = branch_to_change(spark, source_dir)
    return maintenance.delete_course_enrolments(wh, DELETED_COURSE_ID)


def purge_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = branch_to_change(spark, source_dir)
    return maintenance.purge_deleted_users(spark, wh, source_dir)


def purge_courses_and_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = branch_to_change(spark, source_dir)
    return maintenance.purge_courses_and_roles(spark, wh, source_dir)


def sync_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roles table of a new warehouse, completed with every role that the assignments use."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse")).init()
    return maintenance.sync_roles(wh, read_source(spark, source_dir, "lms_role_assignments"))


def sync_one_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stage run alone on the newest export, all four on the warehouse that the runs before it left."""
    wh = synced_warehouse(spark, source_dir)
    runs = wh.reported_runs()
    if not runs:
        return wh.run_report().drop("run_ts")
    outcomes = []
    for stage in schemas.STAGES:
        before = wh.branch(scratch_folder(spark, "branch"), after=len(runs) - 1)
        outcomes.append(run_stage(spark, before, ExportSource(spark, source_dir), runs[-1][1], stage))
    return spark.createDataFrame([(o.stage, o.status, o.extracted, o.accepted, o.rejected) for o in outcomes],
                                 "stage string, status string, extracted long, accepted long, rejected long")


def reconcile_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the warehouse and the newest export disagree on."""
    return reconcile.reconcile_with_source(spark, synced_warehouse(spark, source_dir), source_dir)


# ------------------------------------------------------------------ reports

def student_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.student_transcripts(synced_warehouse(spark, source_dir))


def course_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.course_daily_activity(synced_warehouse(spark, source_dir))


def exam_timetable(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exam slot for every course, without two exams at once for any student."""
    return timetable.exam_timetable(synced_warehouse(spark, source_dir))


def autocomplete_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.autocomplete_users(synced_warehouse(spark, source_dir), USER_SEARCH)


def autocomplete_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.autocomplete_courses(synced_warehouse(spark, source_dir), COURSE_SEARCH)


def suggestion_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared suggestions for every two or three typed characters."""
    return suggestions.write_suggestions(synced_warehouse(spark, source_dir), scratch_folder(spark, "suggestions"))


def grades_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.grades_by_user(synced_warehouse(spark, source_dir), GRADE_USER_SEARCH)


def users_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.users_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH)


def users_by_course_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roster as the warehouse stood after the 2026-03-03 run."""
    return reports.users_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH,
                                   as_of_run_id=run_id_of(AS_OF_RUN_TS))


def all_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.all_courses(synced_warehouse(spark, source_dir))


def all_students_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.all_students_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH)


def all_grades_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.all_grades_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH)


def current_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.current_rosters(synced_warehouse(spark, source_dir))


def grade_series_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.grade_series_by_user(synced_warehouse(spark, source_dir), GRADE_USER_SEARCH)


def grade_series_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.grade_series_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH)


def grade_distribution_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course matching 'calculo' and per run: how many grades were stored, and their spread."""
    return reports.grade_distribution_by_course(synced_warehouse(spark, source_dir), ROSTER_COURSE_SEARCH)


def stale_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments of the latest run whose last course access is NULL or over 30 days before the run."""
    return reports.stale_enrolments(synced_warehouse(spark, source_dir), STALE_AFTER_DAYS)


def export_report_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """grades_by_user('joao') written as JSON Lines; returns the written lines."""
    rows = reports.grades_by_user(synced_warehouse(spark, source_dir), GRADE_USER_SEARCH)
    return reports.export_json(rows, scratch_folder(spark, "json-export"))


def sync_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job fed by the exports as streams, into a new warehouse; returns the run report."""
    from coursetrail.streaming.sync_stream import run_sync_stream

    root = scratch_folder(spark, "stream")
    wh = run_sync_stream(spark, source_dir, f"{root}/warehouse", f"{root}/checkpoint", all_arrived=True)
    return wh.run_report()


def snapshot_from_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the source tables into a new dated export, here with the newest export standing in for the live database.

    Returns the row count per copied table.
    """
    from coursetrail.sources.database import copy_tables_to_export

    newest = export_times(spark, source_dir)[-1]

    def current_table(name: str) -> DataFrame:
        return read_source(spark, source_dir, name, newest).drop("snapshot_at")

    out_dir = scratch_folder(spark, "export")
    stamp = newest + _dt.timedelta(days=1)
    return copy_tables_to_export(spark, current_table, out_dir, stamp)


def archive_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export archived as its changes against the one before; returns how many rows changed."""
    return archive.archive_exports(spark, source_dir, scratch_folder(spark, "archive"))


def masked_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """All exports copied with users made unrecognisable, under a new key that is then forgotten; returns the copy's users."""
    return masking.masked_exports(spark, source_dir, scratch_folder(spark, "masked"), secrets.token_hex(32))
