"""Properties of the sync and its operators, checked on small built tables and on the odd tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.operators import history as H
from coursetrail.operators.integrity import COURSE_DEFAULTS, apply_defaults
from coursetrail.plans.sync import run_daily_sync
from golden import RUN1, golden_exports, run1_tables, write_exports


def _bag(df, drop=("id",)):
    keep = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*keep).collect())


def test_results_do_not_depend_on_partitioning_or_session_zone(spark, tmp_path):
    src = golden_exports(spark, str(tmp_path / "src"))
    a = run_daily_sync(spark, src, str(tmp_path / "a"))
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        b = run_daily_sync(spark, src, str(tmp_path / "b"))
        for table in ("users", "courses", "user_course_history", "course_grade_history", "rejects",
                      "current_enrolments", "current_grades"):
            assert _bag(a.table(table)) == _bag(b.table(table)), table
        assert _bag(a.run_report()) == _bag(b.run_report())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])


def test_identical_exports_multiply_history(spark, tmp_path):
    runs = [RUN1 + dt.timedelta(days=i) for i in range(3)]
    src = write_exports(spark, str(tmp_path / "src"), {ts: run1_tables() for ts in runs})
    wh = run_daily_sync(spark, src, str(tmp_path / "wh"))
    enrol = wh.table("user_course_history").groupBy("user_id", "course_id", "role_id").count()
    assert {r["count"] for r in enrol.collect()} == {3}
    grades = wh.table("course_grade_history").groupBy("user_id", "course_id").count()
    assert {r["count"] for r in grades.collect()} == {6}
    # The dimensions do not change after the first run.
    changes = wh.table("user_changes").groupBy("run_ts").count().collect()
    assert [(r.run_ts, r["count"]) for r in changes] == [(RUN1, 4)]


def test_report_counts_add_up_to_the_rejects(spark, data_root):
    from coursetrail import jobs

    odd = str(data_root / "odd")
    wh = jobs.synced_warehouse(spark, odd)
    report = {(r.run_ts, r.stage): r for r in wh.run_report().collect()}
    rejected = {(r.run_ts, r.stage): r["count"] for r in wh.table("rejects").groupBy("run_ts", "stage").count().collect()}
    for key, r in report.items():
        assert r.accepted + r.rejected == r.extracted
        assert rejected.get(key, 0) == r.rejected
    appended = {r.updated_at: r["count"] for r in wh.table("user_course_history").groupBy("updated_at").count().collect()}
    for (ts, stage), r in report.items():
        if stage == "enrolments":
            assert appended.get(ts, 0) == r.accepted


def test_latest_student_pairs_equal_ranked_rows(spark):
    rnd = random.Random(7)
    stamps = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    rows, seen = [], set()
    # Course 1 holds most rows, standing in for a mandatory course.
    for _ in range(600):
        key = (rnd.randint(1, 40), 1 if rnd.random() < 0.6 else rnd.randint(2, 6), rnd.choice([3, 5]),
               rnd.choice(stamps))
        if key not in seen:
            seen.add(key)
            rows.append(key)
    hist = spark.createDataFrame(rows, "user_id int, course_id int, role_id int, updated_at timestamp_ntz")
    fast = sorted(tuple(r) for r in H.latest_student_pairs(hist, 5).collect())
    ranked = H.latest_per_key(hist, ["user_id", "course_id"], "updated_at").where(F.col("role_id") == 5)
    brute = sorted(tuple(r) for r in ranked.select("user_id", "course_id").collect())
    assert fast == brute


def test_persisted_rows_are_numbered_where_they_lie(spark):
    kept = spark.range(1000).repartition(7, "id").withColumnRenamed("id", "n").persist()
    try:
        rows = kept.where("n % 3 > 0")
        counts = {r.p: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("p")).count().collect()}
        out, n = H.number_persisted(rows, 101, counts, copies=2)
        assert n == 2 * rows.count()
        assert sorted(r.id for r in out.collect()) == list(range(101, 101 + n))
        assert {r["count"] for r in out.groupBy("n").count().collect()} == {2}
        plan = out._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
        assert not any(step in plan for step in ("Window", "Sort", "Repartition")), plan
    finally:
        kept.unpersist()


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_assign_ids_dense_unique_on_skewed_keys(spark, buckets):
    rnd = random.Random(buckets)
    # A third of the rows share one user, as a hot key would.
    data = [(1 if i % 3 == 0 else rnd.randint(2, 500), rnd.randint(1, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "user_id int, course_id int, n int")
    out, n = H.assign_ids(df, ["user_id", "course_id", "n"], 101, buckets)
    ids = [r.id for r in out.select("id").collect()]
    assert n == len(data)
    assert sorted(ids) == list(range(101, 101 + len(data)))


def test_copies_get_dense_ids_after_single_rows_are_numbered(spark):
    df = spark.createDataFrame([(i % 7, i % 5) for i in range(100)], "user_id int, course_id int")
    out, n = H.assign_ids_to_copies(df, 3, ["user_id", "course_id"], 11, 4)
    rows = out.collect()
    assert n == 300 and sorted(r.id for r in rows) == list(range(11, 311))
    assert sorted((r.user_id, r.course_id) for r in rows) == sorted(3 * [(i % 7, i % 5) for i in range(100)])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")  # the plan's last step stands first


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([(1, "A", "a", None)], "id int, fullname string, shortname string, summary string")
    out = apply_defaults(df, schemas.COURSES, COURSE_DEFAULTS).collect()[0]
    assert out.visible == 1 and out.summary is None and out.category is None


def test_upsert_is_idempotent(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    stamp = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    once = H.upsert(cur, batch, ["id"], ["v"], stamp).drop("action")
    twice = H.upsert(once, batch, ["id"], ["v"], stamp)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in twice.drop("action").collect()) == sorted(tuple(r) for r in once.collect())
    assert {r.action for r in twice.collect()} == {None}


def _id_problems_brute(rows):
    """The id faults of (id, run_ts) rows, by plain Python over every row."""
    by_id, by_run = {}, {}
    for i, ts in rows:
        by_id.setdefault(i, []).append(ts)
        by_run.setdefault(ts, []).append(i)
    found = {("repeated", min(tss), i, len(tss)) for i, tss in by_id.items() if len(tss) > 1}
    runs = sorted(by_run)
    for k, ts in enumerate(runs):
        earlier = [i for r in runs[:k] for i in by_run[r]]
        if earlier and min(by_run[ts]) <= max(earlier):
            found.add(("not_growing", ts, min(by_run[ts]), len(by_run[ts])))
    return found


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_history_id_problems_match_brute_force(spark, seed):
    from coursetrail.plans.audits import history_id_problems

    rng = random.Random(seed)
    runs = [dt.datetime(2026, 3, d, 3) for d in range(1, 6)]
    rows, next_id = [], 1
    for ts in runs:
        n = rng.randint(0, 40)
        rows += [(next_id + k, ts) for k in range(n)]
        next_id += n
        # Odd rows: an id repeated within the run, and an id that went back to an earlier run's.
        if n and rng.random() < 0.5:
            rows.append((next_id - 1, ts))
        if next_id > 5 and rng.random() < 0.4:
            rows.append((rng.randint(1, next_id - 1), ts))
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp_ntz")
    got = {(r.problem, r.run_ts, r.id, r.rows) for r in history_id_problems(df, "t").collect()}
    assert got == _id_problems_brute(rows)


def test_stale_enrolments_cut_off_and_idle_days(spark, tmp_path):
    from coursetrail.plans.reports import stale_enrolments

    src = golden_exports(spark, str(tmp_path / "src"))
    wh = run_daily_sync(spark, src, str(tmp_path / "wh"))
    run_id, run_ts = wh.reported_runs()[-1]
    latest = wh.table("user_course_history").where(F.col("updated_at") == F.lit(run_ts)).collect()
    for days in (0, 1, 30, 100000):
        got = sorted((r.course_id, r.user_id, r.role_id, r.last_access, r.idle_days)
                     for r in stale_enrolments(wh, days).collect())
        want = sorted((r.course_id, r.user_id, r.role_id, r.last_access,
                       None if r.last_access is None else (run_ts - r.last_access).days)
                      for r in latest
                      if r.last_access is None or r.last_access < run_ts - dt.timedelta(days=days))
        assert got == want, days
