"""The warehouse: Parquet tables with per-run versions and a commit log.

Parquet has no MERGE, DELETE or atomic overwrite, so every run writes new files
and never replaces old ones::

    <root>/roles/                                   the three roles it starts with
    <root>/<table>/attempt=<uuid>/run_id=<run>/     what one attempt of a run wrote
    <root>/_commits/                                one small file per commit

``users``, ``courses`` and the other current-state tables are written whole
each run (a type-1 snapshot); the history, rejects and change tables hold only
the rows a run appended. A commit file lists, for each table, the folder that
holds its version for that run. A run commits once, after all of its data and
its run report are written, so a run that stopped half-way is never seen.
Readers use only runs whose report is committed; for a (table, run) pair the
latest commit wins, which is how maintenance jobs replace a run's version.
Tables that are merged by key are bucketed by it (``buckets=<n>`` below ``run_id``).
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursetrail import schemas
from coursetrail.operators.history import current_grades
from coursetrail.sources.fs import path_exists

# Tables a daily run may write, with their schemas.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": schemas.USERS,
    "courses": schemas.COURSES,
    "user_course_history": schemas.USER_COURSE_HISTORY,
    "course_grade_history": schemas.COURSE_GRADE_HISTORY,
    "current_enrolments": schemas.CURRENT_ENROLMENTS,
    "grade_periods": schemas.GRADE_PERIODS,
    "past_enrolments": schemas.PAST_ENROLMENTS,
    "past_grades": schemas.PAST_GRADES,
    "enrolment_changes": schemas.ENROLMENT_CHANGES,
    "grade_changes": schemas.GRADE_CHANGES,
    "rejects": schemas.REJECTS,
    "user_changes": T.StructType([
        T.StructField("run_ts", T.TimestampNTZType(), False),
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("action", T.StringType(), False),
    ]),
    "course_changes": T.StructType([
        T.StructField("run_ts", T.TimestampNTZType(), False),
        T.StructField("course_id", T.IntegerType(), False),
        T.StructField("action", T.StringType(), False),
    ]),
    "runs": schemas.RUN_REPORT,
    "roles": schemas.ROLES,
}

# Whole-table versions: reading one means reading the version of the newest run.
SNAPSHOT_TABLES = frozenset({"users", "courses", "current_enrolments", "grade_periods"})

# Tables that every run merges by key. Their files are bucketed by it, so that a merge shuffles only the run's own rows.
MERGE_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "courses": ("id",),
    "current_enrolments": ("user_id", "course_id", "role_id"),
    "grade_periods": ("user_id", "course_id", "grade"),
}

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("path", T.StringType(), False),
])


def run_id_of(run_ts: _dt.datetime) -> int:
    """Partition id of a run: its stamp in microseconds since 1970, so runs within a second stay apart."""
    return (run_ts - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)


def _entry_name() -> str:
    """An unused name in the session's own catalog."""
    return f"spark_catalog.default.coursetrail_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Commit:
    seq: int
    table_name: str
    run_id: int
    run_ts: _dt.datetime
    path: str


class Warehouse:
    """Read and write access to one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list[Commit] | None = None

    # ------------------------------------------------------------ layout

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    # ------------------------------------------------------------ set-up

    def init(self) -> "Warehouse":
        """Create the warehouse if absent: the roles lookup is written once, the rest starts empty."""
        roles_dir = f"{self.table_dir('roles')}/seed"
        if not path_exists(self.spark, roles_dir):
            self.spark.createDataFrame(
                [(rid, "", short, "", rid, short) for rid, short in schemas.ROLE_SEED], schemas.ROLES,
            ).coalesce(1).write.mode("errorifexists").parquet(roles_dir)
        return self

    # ------------------------------------------------------------ commit log

    def commits(self) -> list[Commit]:
        """All commit entries, oldest first. One entry per table and run: small."""
        if self._log_cache is None:
            if not path_exists(self.spark, self.commits_dir):
                self._log_cache = []
            else:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_dir).collect()
                self._log_cache = sorted(
                    (Commit(r.seq, r.table_name, r.run_id, r.run_ts, r.path) for r in rows),
                    key=lambda c: (c.seq, c.table_name, c.run_id),
                )
        return self._log_cache

    def commit(self, entries: list[tuple[str, int, _dt.datetime, str]]) -> None:
        """Make the given (table, run_id, run_ts, path) versions visible, all at once.

        Refused if another writer has committed since this object read the log: the versions would undo its work.
        """
        known, self._log_cache = len(self.commits()), None
        if len(self.commits()) != known:
            raise RuntimeError(f"another job has written to {self.root} in the meantime; nothing was committed, run this one again")
        seq = max((c.seq for c in self.commits()), default=0) + 1
        rows = [(seq, t, rid, ts, p) for t, rid, ts, p in entries]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.commits_dir))
        self._log_cache = None

    def reported_runs(self) -> list[tuple[int, _dt.datetime]]:
        """(run_id, run_ts) of every run whose report is committed, oldest first."""
        runs = {(c.run_id, c.run_ts) for c in self.commits() if c.table_name == "runs"}
        return sorted(runs)

    def last_run_ts(self) -> _dt.datetime | None:
        runs = self.reported_runs()
        return runs[-1][1] if runs else None

    def versions(self, table: str, as_of_run_id: int | None = None) -> list[tuple[int, str]]:
        """(run_id, path) of the live version of ``table`` for each reported run."""
        reported = {rid for rid, _ in self.reported_runs()}
        latest: dict[int, Commit] = {}
        for c in self.commits():
            if c.table_name != table or c.run_id not in reported:
                continue
            if as_of_run_id is not None and c.run_id > as_of_run_id:
                continue
            if c.run_id not in latest or c.seq >= latest[c.run_id].seq:
                latest[c.run_id] = c
        return sorted((rid, c.path) for rid, c in latest.items())

    # ------------------------------------------------------------ readers

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        paths = [p for p in paths if p]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def roles(self, as_of_run_id: int | None = None) -> DataFrame:
        """The roles lookup: its newest version (up to ``as_of_run_id``), or the seeded roles if it never changed."""
        changed = [c.path for c in self.commits() if c.table_name == "roles" and (as_of_run_id is None or c.run_id <= as_of_run_id)]
        return self.spark.read.schema(schemas.ROLES).parquet(changed[-1] if changed else f"{self.table_dir('roles')}/seed")

    def branch(self, root: str, after: int) -> "Warehouse":
        """A warehouse at ``root`` that starts as this one stood after its first ``after`` runs, and shares its files.

        What is written to either one later stays unseen by the other.
        """
        runs = {run_id for run_id, _ in self.reported_runs()[:after]}
        entries = [(table, run_id, run_ts, path) for run_id, run_ts in self.reported_runs() if run_id in runs
                   for table in TABLE_SCHEMAS if table != "roles" for version, path in self.versions(table, run_id) if version == run_id]
        branch = Warehouse(self.spark, root).init()
        if entries:
            branch.commit(entries)
        return branch

    def snapshot(self, table: str, as_of_run_id: int | None = None) -> DataFrame:
        """The whole-table version left by the newest reported run (up to ``as_of_run_id``)."""
        if table == "roles":
            return self.roles(as_of_run_id)
        versions = self.versions(table, as_of_run_id)
        path = versions[-1][1] if versions else ""
        buckets = re.search(r"/buckets=(\d+)$", path)
        return self._read_buckets(table, path, int(buckets[1])) if buckets else self._read(table, [path])

    def _read_buckets(self, table: str, path: str, buckets: int) -> DataFrame:
        """A bucketed version. Only a catalog entry tells Spark of buckets, so one exists while the read is planned."""
        name, keys = _entry_name(), ", ".join(MERGE_KEYS[table])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table].fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # an external table's files stay

    def appended(self, table: str, as_of_run_id: int | None = None) -> DataFrame:
        """Every row appended to ``table`` by reported runs (up to ``as_of_run_id``)."""
        return self._read(table, [p for _, p in self.versions(table, as_of_run_id)])

    def appended_in(self, table: str, run_id: int) -> DataFrame:
        """Only the rows one reported run appended to ``table``; no other run's files are listed or read."""
        return self._read(table, [p for rid, p in self.versions(table, run_id) if rid == run_id])

    def table(self, name: str, as_of_run_id: int | None = None) -> DataFrame:
        """A warehouse table as readers see it. ``current_grades`` follows from the grade periods."""
        if name == "current_grades":
            return current_grades(self.snapshot("grade_periods", as_of_run_id))
        if name in SNAPSHOT_TABLES or name == "roles":
            return self.snapshot(name, as_of_run_id)
        return self.appended(name, as_of_run_id)

    def run_report(self) -> DataFrame:
        """One row per reported run and stage."""
        return self.appended("runs").drop("last_id")

    def next_id(self, stage: str) -> int:
        """First free history id for the stage ('enrolments' or 'grades')."""
        paths = [p for _, p in self.versions("runs")]
        if not paths:
            return 1
        row = (self._read("runs", paths).where(F.col("stage") == stage)
               .agg(F.max("last_id").alias("m")).collect()[0])
        return (row.m or 0) + 1

    # ------------------------------------------------------------ writers

    def new_attempt(self) -> "Attempt":
        return Attempt(self, uuid.uuid4().hex)


class Attempt:
    """One try at writing a set of table versions; nothing is visible until ``commit``."""

    def __init__(self, warehouse: Warehouse, attempt_id: str):
        self.warehouse = warehouse
        self.attempt_id = attempt_id
        self.entries: list[tuple[str, int, _dt.datetime, str]] = []

    def path(self, table: str, run_id: int) -> str:
        return f"{self.warehouse.table_dir(table)}/attempt={self.attempt_id}/run_id={run_id}"

    def write(self, table: str, df: DataFrame, run_ts: _dt.datetime, *, single_file: bool = False) -> str:
        """Write ``df`` as ``table``'s version for the run and return the folder."""
        run_id = run_id_of(run_ts)
        schema = TABLE_SCHEMAS[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if single_file:
            out = out.coalesce(1)
        path = self.path(table, run_id)
        if table in MERGE_KEYS:
            spark, name = self.warehouse.spark, _entry_name()
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            path = f"{path}/buckets={buckets}"
            out.write.format("parquet").bucketBy(buckets, *MERGE_KEYS[table]).option("path", path).saveAsTable(name)
            spark.sql(f"DROP TABLE {name}")
        else:
            out.write.mode("errorifexists").parquet(path)
        self.entries.append((table, run_id, run_ts, path))
        return path

    def share(self, other: Warehouse, tables: Iterable[str], run_id: int) -> None:
        """Let ``tables`` have the same version for the run as in ``other``. Its files are named, not copied."""
        stamp = dict(other.reported_runs())[run_id]
        self.entries += [(table, run_id, stamp, path) for table in tables for version, path in other.versions(table, run_id) if version == run_id]

    def remove(self, table: str, flagged: Callable[[DataFrame], DataFrame]) -> None:
        """Write new versions of ``table`` without some rows, for every run that holds such rows; other runs keep theirs.

        ``flagged`` adds the boolean column ``gone``, true for the rows to remove.
        """
        wh = self.warehouse
        stamps, paths = dict(wh.reported_runs()), {run_id: path for run_id, path in wh.versions(table) if path}
        if not paths:
            return

        def rows(run_ids: Iterable[int]) -> DataFrame:
            run = F.regexp_extract(F.col("_metadata.file_path"), r"run_id=(\d+)", 1).cast("long")
            return flagged(wh._read(table, [paths[r] for r in run_ids]).withColumn("run_id", run))

        touched = sorted(r.run_id for r in rows(paths).where("gone").select("run_id").distinct().collect())
        if not touched:
            return
        base = f"{wh.table_dir(table)}/attempt={self.attempt_id}"
        (rows(touched).where("not gone").select(*[f.name for f in TABLE_SCHEMAS[table].fields], "run_id")
         .write.mode("errorifexists").partitionBy("run_id").parquet(base))
        for run_id in touched:
            path = f"{base}/run_id={run_id}"
            self.entries.append((table, run_id, stamps[run_id], path if path_exists(wh.spark, path) else ""))

    def commit(self) -> None:
        self.warehouse.commit(self.entries)
