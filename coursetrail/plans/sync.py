"""The daily sync: each source export is one run of four stages.

A run reads one export (rows sharing a ``snapshot_at``) and the warehouse as the
previous run left it, then:

1. users: upsert live accounts by id;
2. courses: upsert every course by id, converting dates and moving
   ``timecreated`` when a course is inserted or changed;
3. enrolments: append one history row per current teacher or student
   enrolment, with its last course access;
4. grades: append each accepted course total ``copies`` times (twice by
   default), rounded to two decimals.

Rows that break a constraint go to ``rejects``. Each stage sees the tables the
stages before it wrote. The run report is written last and the run committed
in one step, so a stopped run leaves nothing visible and can simply run again.
Runs apply in ``snapshot_at`` order; an export at or before the last reported
run changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.functions import epoch_to_timestamp, ntz_literal, to_grade
from coursetrail.operators import extract as X
from coursetrail.operators import history as H
from coursetrail.operators import integrity as C
from coursetrail.sources.exports import ExportSource, export_times
from coursetrail.sources.warehouse import TABLE_SCHEMAS, Attempt, Warehouse, run_id_of


@dataclass(frozen=True)
class SyncOptions:
    """Choices of the daily job.

    copies: how many times each accepted grade is stored per run.
    on_error: 'skip' rejects bad grade rows one by one; 'abort' stops the grade
        stage at the first bad row in (user_id, course_id) order.
    context_level: if set, assignments count only through contexts of that
        level (50 = course); by default any context whose instance is a course.
    tz: zone whose wall-clock time course dates are stored in.
    """

    copies: int = 2
    on_error: str = "skip"
    context_level: int | None = None
    tz: str = "UTC"


#: The options that change what a stage stores. One that a stage doesn't name here leaves its tables as they are.
STAGE_OPTIONS: dict[str, tuple[str, ...]] = {
    "users": (),
    "courses": ("tz",),
    "enrolments": ("context_level",),
    "grades": ("context_level", "copies", "on_error"),
}

STAGE_TABLES: dict[str, tuple[str, ...]] = {
    "users": ("users", "user_changes"),
    "courses": ("courses", "course_changes"),
    "enrolments": ("user_course_history", "current_enrolments", "past_enrolments", "enrolment_changes"),
    "grades": ("course_grade_history", "grade_periods", "past_grades", "grade_changes"),
}


@dataclass
class StageOutcome:
    stage: str
    status: str
    extracted: int
    accepted: int
    rejected: int
    last_id: int = 0


def _counts(batches: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """(extracted, accepted) of each named checked batch, all in one job."""
    parts = [b.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("ok"))
             .select(F.lit(name).alias("name"), "n", "ok") for name, b in batches.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r.name: (int(r.n), int(r.ok)) for r in union.collect()}


def _counts_by_partition(checked: DataFrame) -> tuple[int, int, dict[int, int]]:
    """(extracted, accepted, accepted rows per partition) in one aggregate over the persisted checked batch."""
    rows = (checked.select("reason", F.spark_partition_id().alias("p")).groupBy("p")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("ok")).collect())
    return sum(r.n for r in rows), sum(r.ok for r in rows), {r.p: r.ok for r in rows}


def _rejects(checked: DataFrame, run_ts: _dt.datetime, stage: str, user_col: str | None,
             course_col: str | None) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        ntz_literal(run_ts).alias("run_ts"),
        F.lit(stage).alias("stage"),
        (F.col(user_col).cast("long") if user_col else F.lit(None).cast("long")).alias("user_id"),
        (F.col(course_col).cast("long") if course_col else F.lit(None).cast("long")).alias("course_id"),
        F.col("reason"),
    )


class RunContext:
    """What one run reads and writes."""

    def __init__(self, spark: SparkSession, wh: Warehouse, source: ExportSource | None, run_ts: _dt.datetime,
                 options: SyncOptions, next_ids: dict[str, int]):
        self.spark = spark
        self.run_no = len(wh.reported_runs()) + 1
        self.next_ids = next_ids
        self.wh = wh
        self.source = source
        self.run_ts = run_ts
        self.stamp = ntz_literal(run_ts)
        self.options = options
        self.attempt: Attempt = wh.new_attempt()
        self.rejects: list[DataFrame] = []
        self.outcomes: list[StageOutcome] = []
        self._persisted: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a batch read by several writes of this run; released when the run ends."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLE_SCHEMAS[table])

    def write(self, table: str, df: DataFrame, **kw) -> DataFrame:
        """Write a table version and return it read back, which cuts the lineage for later stages."""
        path = self.attempt.write(table, df, self.run_ts, **kw)
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables side by side, so that one's planning overlaps with another's tasks; all read back."""
        with ThreadPoolExecutor(len(tables)) as pool:
            return dict(zip(tables, pool.map(self.write, tables.keys(), tables.values())))

    def take_over(self, stage: str, done: Warehouse) -> None:
        """Make a stage's outcome in the same run of ``done`` this run's own; the tables' files are shared."""
        run_id = run_id_of(self.run_ts)
        self.attempt.share(done, STAGE_TABLES[stage], run_id)
        self.rejects.append(done.appended_in("rejects", run_id).where(F.col("stage") == stage))
        r = done.appended_in("runs", run_id).where(F.col("stage") == stage).first()
        self.outcomes.append(StageOutcome(stage, r.status, r.extracted, r.accepted, r.rejected, r.last_id))
        if stage in self.next_ids:
            self.next_ids[stage] = r.last_id + 1

    def finish(self) -> None:
        """Write the rejects, then the run report, and commit everything at once."""
        self.write("rejects", reduce(DataFrame.unionByName, self.rejects, self.empty("rejects")))
        report = [(self.run_ts, o.stage, o.status, o.extracted, o.accepted, o.rejected, o.last_id) for o in self.outcomes]
        self.write("runs", self.spark.createDataFrame(report, schemas.RUN_REPORT), single_file=True)
        self.attempt.commit()

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


# --------------------------------------------------------------------- stages

def checked_users(ctx: RunContext) -> DataFrame:
    """This export's user rows with their reject reason (NULL if accepted), kept for the run."""
    return ctx.keep(C.check_users(X.extract_users(ctx.source.table("lms_user"))))


def checked_courses(ctx: RunContext) -> DataFrame:
    """This export's course rows with their reject reason (NULL if accepted), kept for the run."""
    return ctx.keep(C.check_courses(X.extract_courses(ctx.source.table("lms_course"))))


def users_stage(ctx: RunContext, users_prev: DataFrame, checked: DataFrame,
                counts: tuple[int, int]) -> DataFrame:
    """Upsert live source users; returns the users table after this run.

    ``checked`` is :func:`checked_users` and ``counts`` its (extracted, accepted).
    """
    extracted, accepted = counts
    ctx.rejects.append(_rejects(checked, ctx.run_ts, "users", "id", None))
    payload = ["firstname", "lastname", "email", "city"]
    if extracted == 0:
        ctx.outcomes.append(StageOutcome("users", "skipped", 0, 0, 0))
        return ctx.write_all({"user_changes": ctx.empty("user_changes"), "users": users_prev})["users"]
    batch = H.dedupe_by_key(
        checked.where(F.col("reason").isNull()).select(F.col("id").cast("int").alias("id"), *payload), ["id"])
    merged = ctx.keep(H.upsert(users_prev, batch, ["id"], payload, ctx.stamp))
    changes = merged.where(F.col("action").isNotNull()).select(ctx.stamp.alias("run_ts"), F.col("id").alias("user_id"), "action")
    ctx.outcomes.append(StageOutcome("users", "done", extracted, accepted, extracted - accepted))
    return ctx.write_all({"users": merged.drop("action"), "user_changes": changes})["users"]


COURSE_PAYLOAD = ["fullname", "shortname", "category", "visible", "startdate", "enddate", "summary"]


def courses_stage(ctx: RunContext, courses_prev: DataFrame, checked: DataFrame,
                  counts: tuple[int, int]) -> DataFrame:
    """Upsert every source course; returns the courses table after this run.

    ``checked`` is :func:`checked_courses` and ``counts`` its (extracted, accepted).
    """
    extracted, accepted = counts
    ctx.rejects.append(_rejects(checked, ctx.run_ts, "courses", None, "id"))
    if extracted == 0:
        ctx.outcomes.append(StageOutcome("courses", "skipped", 0, 0, 0))
        return ctx.write_all({"course_changes": ctx.empty("course_changes"), "courses": courses_prev})["courses"]
    tz = ctx.options.tz
    batch = H.dedupe_by_key(checked.where(F.col("reason").isNull()).select(
        F.col("id").cast("int").alias("id"),
        "fullname", "shortname",
        F.col("category").cast("int").alias("category"),
        F.col("visible").cast("tinyint").alias("visible"),
        epoch_to_timestamp("startdate", tz).alias("startdate"),
        epoch_to_timestamp("enddate", tz).alias("enddate"),
        "summary",
    ), ["id"])
    merged = ctx.keep(H.upsert(courses_prev, batch, ["id"], COURSE_PAYLOAD, ctx.stamp, stamp_col="timecreated"))
    changes = merged.where(F.col("action").isNotNull()).select(ctx.stamp.alias("run_ts"), F.col("id").alias("course_id"), "action")
    ctx.outcomes.append(StageOutcome("courses", "done", extracted, accepted, extracted - accepted))
    return ctx.write_all({"courses": merged.drop("action"), "course_changes": changes})["courses"]


def enrolment_extract(source: ExportSource, options: SyncOptions, users: DataFrame | None = None,
                      courses: DataFrame | None = None) -> DataFrame:
    """The enrolment candidates; flagged against the warehouse's ``users`` and ``courses`` when given."""
    return X.extract_enrolments(
        source.table("lms_role_assignments"), source.table("lms_context"), source.table("lms_course"),
        source.table("lms_user"), source.table("lms_user_lastaccess"),
        context_level=options.context_level, tz="UTC", known_users=users, known_courses=courses)


ENROLMENT_KEY = ["user_id", "course_id", "role_id"]
GRADE_ORDER = ["user_id", "course_id", "grade"]


def store_enrolments(ctx: RunContext, rows: DataFrame, current_prev: DataFrame, batch: DataFrame,
                     by_partition: dict[int, int] | None = None) -> DataFrame:
    """Append a run's ``rows`` to the enrolment history and merge ``batch``, its one row per key; returns the current enrolments.

    ``by_partition`` counts the rows per partition if they come from a persisted batch.
    """
    first_id = ctx.next_ids["enrolments"]
    numbered, n = (H.assign_ids(rows, ENROLMENT_KEY, first_id, H.id_buckets(ctx.spark)) if by_partition is None
                   else H.number_persisted(rows, first_id, by_partition))
    current = ctx.write_all({
        "current_enrolments": H.merge_current_enrolments(current_prev, batch, ctx.stamp, ctx.run_no),
        "user_course_history": numbered.withColumn("updated_at", ctx.stamp),
    })["current_enrolments"]
    # What the run changed can be told from the table it left.
    ctx.write_all({
        "past_enrolments": H.ended_stretches(current_prev, current, ENROLMENT_KEY, ctx.run_no),
        "enrolment_changes": H.enrolments_changed(current, ctx.run_no).withColumn("run_ts", ctx.stamp),
    })
    ctx.next_ids["enrolments"] = first_id + n
    return current


def enrolments_stage(ctx: RunContext, users: DataFrame, courses: DataFrame,
                     current_prev: DataFrame) -> tuple[DataFrame, int]:
    """Append this run's accepted enrolments; returns the current-enrolments table and the extract size."""
    checked = ctx.keep(C.check_enrolments(enrolment_extract(ctx.source, ctx.options, users, courses)))
    ok_cols = {"user_id": F.col("user_id").cast("int"), "course_id": F.col("course_id").cast("int"),
               "role_id": F.col("role_id").cast("int")}
    extracted, accepted, by_partition = _counts_by_partition(checked)
    ctx.rejects.append(_rejects(checked, ctx.run_ts, "enrolments", "user_id", "course_id"))
    ok = checked.where(F.col("reason").isNull()).select(
        *[c.alias(n) for n, c in ok_cols.items()], "last_access")
    current = store_enrolments(ctx, ok, current_prev, ok, by_partition)
    ctx.outcomes.append(StageOutcome("enrolments", "done", extracted, accepted, extracted - accepted,
                                     last_id=ctx.next_ids["enrolments"] - 1))
    return current, extracted


def grade_extract(source: ExportSource, enrolments: DataFrame | None = None) -> DataFrame:
    """The grade candidates; flagged against the enrolment history's users and courses when given."""
    return X.extract_grades(source.table("lms_grade_grades"), source.table("lms_grade_items"),
                            known_users=enrolments, known_courses=enrolments)


def _write_grades(ctx: RunContext, history: DataFrame, periods_prev: DataFrame, batch: DataFrame) -> None:
    """Write a run's ``history`` rows, and the compact grade tables and the change feed after a run that stored ``batch``."""
    periods = ctx.write_all({
        "course_grade_history": history,
        "grade_periods": H.merge_grade_periods(periods_prev, batch, ctx.stamp, ctx.run_no),
    })["grade_periods"]
    ended = ctx.write("past_grades", H.ended_stretches(periods_prev, periods, GRADE_ORDER, ctx.run_no))
    ctx.write("grade_changes", H.grades_changed(periods, ended, ctx.run_no).withColumn("run_ts", ctx.stamp))


def store_grades(ctx: RunContext, grades: DataFrame, periods_prev: DataFrame, copies: int,
                 by_partition: dict[int, int] | None = None) -> None:
    """Append a run's ``grades`` to the history, ``copies`` times each, and extend the compact tables.

    ``by_partition`` is as in :func:`store_enrolments`.
    """
    first_id = ctx.next_ids["grades"]
    rows, n = (H.assign_ids_to_copies(grades, copies, GRADE_ORDER, first_id, H.id_buckets(ctx.spark)) if by_partition is None
               else H.number_persisted(grades, first_id, by_partition, copies))
    batch = grades.groupBy(*GRADE_ORDER).agg((F.count(F.lit(1)) * copies).alias("copies"))
    _write_grades(ctx, rows.withColumn("updated_at", ctx.stamp), periods_prev, batch)
    ctx.next_ids["grades"] = first_id + n


def grades_stage(ctx: RunContext, enrolments: DataFrame, current_prev: DataFrame, halted: bool) -> None:
    """Append this run's accepted grades, ``copies`` times each, rounded.

    The key checks look up users and courses in the current-enrolments table,
    whose ids are those of the whole enrolment history, this run included.
    """
    if halted:
        ctx.outcomes.append(StageOutcome("grades", "halted", 0, 0, 0, last_id=ctx.next_ids["grades"] - 1))
        nothing = ctx.empty("grade_periods").select("user_id", "course_id", "grade", "copies")
        _write_grades(ctx, ctx.empty("course_grade_history"), current_prev, nothing)
        return
    checked = C.apply_error_policy(C.check_grades(grade_extract(ctx.source, enrolments)),
                                   ctx.options.on_error, ["user_id", "course_id"])
    checked = ctx.keep(checked)
    ok_cols = {"user_id": F.col("user_id").cast("int"), "course_id": F.col("course_id").cast("int"),
               "grade": to_grade("grade")}
    extracted, accepted, by_partition = _counts_by_partition(checked)
    ctx.rejects.append(_rejects(checked, ctx.run_ts, "grades", "user_id", "course_id"))
    ok = checked.where(F.col("reason").isNull()).select(*[c.alias(n) for n, c in ok_cols.items()])
    store_grades(ctx, ok, current_prev, ctx.options.copies, by_partition)
    ctx.outcomes.append(StageOutcome("grades", "done", extracted, accepted, extracted - accepted,
                                     last_id=ctx.next_ids["grades"] - 1))


# --------------------------------------------------------------------- runs

def run_export(spark: SparkSession, wh: Warehouse, source: ExportSource, run_ts: _dt.datetime,
               options: SyncOptions = SyncOptions(), next_ids: dict[str, int] | None = None) -> None:
    """Apply one export as one run and commit it.

    ``next_ids`` holds the first free history id per stage; it is read from the
    run reports when not given and updated in place.
    """
    if next_ids is None:
        next_ids = {"enrolments": wh.next_id("enrolments"), "grades": wh.next_id("grades")}
    ctx = RunContext(spark, wh, source.at(run_ts), run_ts, options, dict(next_ids))
    try:
        # The two dimension batches are independent, so one job counts both.
        user_rows, course_rows = checked_users(ctx), checked_courses(ctx)
        counts = _counts({"users": user_rows, "courses": course_rows})
        with ThreadPoolExecutor(2) as pool:
            users_done = pool.submit(users_stage, ctx, wh.snapshot("users"), user_rows, counts["users"])
            courses = courses_stage(ctx, wh.snapshot("courses"), course_rows, counts["courses"])
            users = users_done.result()
        enrolments, n_enrol = enrolments_stage(ctx, users, courses, wh.snapshot("current_enrolments"))
        grades_stage(ctx, enrolments, wh.snapshot("grade_periods"), halted=(n_enrol == 0))
        ctx.finish()
        next_ids.update(ctx.next_ids)
    finally:
        ctx.release()


def run_changed_stages(spark: SparkSession, wh: Warehouse, source: ExportSource, run_ts: _dt.datetime, options: SyncOptions,
                       next_ids: dict[str, int], done: Warehouse, done_options: SyncOptions) -> None:
    """Apply one export as :func:`run_export` does, given a warehouse ``done`` that has applied it under other options.

    Only stages that the difference in options touches run; the outcome of the others is taken over.
    """
    changed = {stage for stage, names in STAGE_OPTIONS.items() if any(getattr(options, n) != getattr(done_options, n) for n in names)}
    ctx = RunContext(spark, wh, source.at(run_ts), run_ts, options, dict(next_ids))
    run_id = run_id_of(run_ts)
    try:
        for stage in schemas.STAGES:
            if stage not in changed:
                ctx.take_over(stage, done)
        if "courses" in changed:
            rows = checked_courses(ctx)
            courses_stage(ctx, wh.snapshot("courses"), rows, _counts({"courses": rows})["courses"])
        enrolments = done.snapshot("current_enrolments", run_id)
        if "enrolments" in changed:
            # No option changes which users and courses are stored.
            enrolments, _ = enrolments_stage(ctx, done.snapshot("users", run_id), done.snapshot("courses", run_id), wh.snapshot("current_enrolments"))
        if "grades" in changed:
            none_extracted = any(o.stage == "enrolments" and o.extracted == 0 for o in ctx.outcomes)
            grades_stage(ctx, enrolments, wh.snapshot("grade_periods"), halted=none_extracted)
        ctx.finish()
        next_ids.update(ctx.next_ids)
    finally:
        ctx.release()


def run_stage(spark: SparkSession, wh: Warehouse, source: ExportSource, run_ts: _dt.datetime, stage: str,
              options: SyncOptions = SyncOptions()) -> StageOutcome:
    """Apply one stage alone to one export, on the warehouse as it stands, and commit it as a run of its own.

    The stage checks against what is stored so far: enrolments against the users and courses, grades against the
    enrolment history. Only its own tables, the rejects and the run report get a new version, and only the source tables it needs
    are read. Grades are never halted.
    """
    if stage not in schemas.STAGES:
        raise ValueError(f"stage must be one of {schemas.STAGES}, not {stage!r}")
    last = wh.last_run_ts()
    if last is not None and run_ts <= last:
        raise ValueError(f"the export of {run_ts} is not after the last run, {last}")
    ctx = RunContext(spark, wh, source.at(run_ts), run_ts, options,
                     {"enrolments": wh.next_id("enrolments"), "grades": wh.next_id("grades")})
    try:
        if stage == "users":
            rows = checked_users(ctx)
            users_stage(ctx, wh.snapshot("users"), rows, _counts({"users": rows})["users"])
        elif stage == "courses":
            rows = checked_courses(ctx)
            courses_stage(ctx, wh.snapshot("courses"), rows, _counts({"courses": rows})["courses"])
        elif stage == "enrolments":
            enrolments_stage(ctx, wh.snapshot("users"), wh.snapshot("courses"), wh.snapshot("current_enrolments"))
        else:
            grades_stage(ctx, wh.snapshot("current_enrolments"), wh.snapshot("grade_periods"), halted=False)
        ctx.finish()
        return ctx.outcomes[0]
    finally:
        ctx.release()


def run_daily_sync(spark: SparkSession, source_dir: str, warehouse_dir: str,
                   options: SyncOptions = SyncOptions(),
                   snapshot_at: _dt.datetime | None = None,
                   done: tuple[Warehouse, SyncOptions] | None = None) -> Warehouse:
    """Apply one export (``snapshot_at``) or every pending export, oldest first.

    Creates the warehouse if absent. Exports at or before the last reported run
    are left alone, so running the job again changes nothing. A ``snapshot_at`` that no
    source table holds is an error, and nothing is committed.

    ``done`` is a warehouse synced from the same exports, with its options. What it has of a run isn't computed again
    if ``options`` makes no difference to it.
    """
    wh = Warehouse(spark, warehouse_dir).init()
    source = ExportSource(spark, source_dir)
    pending = export_times(spark, source_dir, after=wh.last_run_ts() if snapshot_at is None else None)
    if snapshot_at is not None:
        if snapshot_at not in pending:
            raise ValueError(f"no export in {source_dir} has snapshot_at {snapshot_at}")
        pending = [snapshot_at]
    if not pending:
        return wh
    next_ids = {"enrolments": wh.next_id("enrolments"), "grades": wh.next_id("grades")}
    # Each run builds on the one before, so both warehouses must have the same runs up to it.
    shared = [ts for _, ts in done[0].reported_runs()] if done else []
    for ts in pending:
        last = wh.last_run_ts()
        if last is not None and ts <= last:
            continue
        if done and [*(t for _, t in wh.reported_runs()), ts] == shared[:len(wh.reported_runs()) + 1]:
            run_changed_stages(spark, wh, source, ts, options, next_ids, *done)
        else:
            run_export(spark, wh, source, ts, options, next_ids)
    return wh
