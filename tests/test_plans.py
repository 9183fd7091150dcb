"""Physical plans: filters and columns reach the scans, no Python in the data path, no cartesian products."""

from __future__ import annotations

import pytest

from coursetrail import jobs
from coursetrail.plans import reports
from coursetrail.plans.sync import SyncOptions, enrolment_extract, grade_extract
from coursetrail.sources.exports import ExportSource, export_times, read_source

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src_dir(data_root):
    return str(data_root / "sf0.001")


def test_export_filter_and_columns_reach_the_scan(spark, src_dir):
    ts = export_times(spark, src_dir)[0]
    df = read_source(spark, src_dir, "lms_user", ts).select("id", "deleted")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(snapshot_at), EqualTo(snapshot_at" in plan
    assert "ReadSchema: struct<id:bigint,deleted:int" in plan
    assert "firstname" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_extracts_have_no_python_or_cartesian(spark, src_dir):
    src = ExportSource(spark, src_dir, export_times(spark, src_dir)[0])
    for df in (enrolment_extract(src, SyncOptions()), grade_extract(src)):
        plan = plan_of(df)
        assert not any(op in plan for op in FORBIDDEN), plan


def test_enrolment_pairs_are_never_sorted(spark, src_dir):
    """Sorting all pairs of users and courses takes a task several times the memory of their aggregate."""
    src = ExportSource(spark, src_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        above_pairs = plan_of(enrolment_extract(src, SyncOptions())).split("Union")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in above_pairs and "Sort" not in above_pairs, above_pairs


def test_reports_have_no_python_or_cartesian(spark, src_dir):
    wh = jobs.synced_warehouse(spark, src_dir)
    for df in (reports.users_by_course(wh, "a"), reports.grades_by_user(wh, "a"),
               reports.grade_series_by_course(wh, "a"), reports.autocomplete_users(wh, "a"),
               jobs.orphan_audit(spark, src_dir), jobs.lingering_deleted_users(spark, src_dir),
               jobs.enrolment_changes(spark, src_dir), jobs.namesake_users(spark, src_dir)):
        plan = plan_of(df)
        assert not any(op in plan for op in FORBIDDEN), plan


def test_autocomplete_is_a_top_k(spark, src_dir):
    wh = jobs.synced_warehouse(spark, src_dir)
    assert "TakeOrderedAndProject" in plan_of(reports.autocomplete_users(wh, "a"))


def test_roster_ranking_is_one_aggregate_per_pair(spark, src_dir):
    wh = jobs.synced_warehouse(spark, src_dir)
    plan = plan_of(reports.current_rosters(wh))
    assert "HashAggregate" in plan and "Window" not in plan


def test_copied_exports_are_partitioned_per_day_and_read_back_whole(spark, src_dir, tmp_path):
    import datetime as dt
    import os

    from pyspark.sql import functions as F

    from coursetrail import schemas
    from coursetrail.sources.database import copy_tables_to_export

    newest = export_times(spark, src_dir)[-1]
    out = str(tmp_path / "export")
    days = [newest + dt.timedelta(days=1), newest + dt.timedelta(days=2)]
    for day in days:
        counts = copy_tables_to_export(
            spark, lambda t: read_source(spark, src_dir, t, newest).drop("snapshot_at"), out, day)
        for r in counts.collect():
            assert r.rows == read_source(spark, src_dir, r.table_name, newest).count(), r.table_name
    assert export_times(spark, out) == days
    for t in schemas.SOURCE_TABLES:
        assert sorted(p for p in os.listdir(f"{out}/{t}.parquet") if p.startswith("snapshot_at=")) != []
        for day in days:
            got = read_source(spark, out, t, day).drop("snapshot_at")
            want = read_source(spark, src_dir, t, newest).drop("snapshot_at")
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, t
    one_day = read_source(spark, out, "lms_user", days[0]).select("id")
    assert "PartitionFilters: [isnotnull(snapshot_at" in plan_of(one_day)
    assert read_source(spark, out, "lms_user").where(F.col("snapshot_at").isNull()).count() == 0


def test_merges_shuffle_only_the_runs_own_rows(spark, src_dir):
    from pyspark.sql import functions as F

    from coursetrail.operators import history as H

    wh = jobs.synced_warehouse(spark, src_dir)
    stamp, newest = F.lit(None).cast("timestamp_ntz"), wh.reported_runs()[-1][0]
    enrolments = wh.appended_in("user_course_history", newest)
    grades = wh.appended_in("course_grade_history", newest).withColumn("copies", F.lit(1))
    for merged in (H.merge_current_enrolments(wh.snapshot("current_enrolments"), enrolments, stamp, 4),
                   H.merge_grade_periods(wh.snapshot("grade_periods"), grades, stamp, 4)):
        plan = plan_of(merged)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1, plan
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("coursetrail")]
