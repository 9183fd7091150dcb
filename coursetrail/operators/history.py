"""Table maintenance: upserts, appends with surrogate ids, current-state merges, latest rows.

All of it is keyed joins and aggregations, so each operator shuffles on its key
once and never gathers a table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions import strict_greatest

def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key. Rows sharing a key are copies; the largest is kept, so the pick is deterministic."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], payload: Sequence[str],
           run_ts: Column, stamp_col: str | None = None) -> DataFrame:
    """Insert new keys, replace the payload of matched keys, keep the rest.

    ``batch`` must hold one row per key. Returns the new table with an extra
    ``action`` column: ``'insert'``, ``'update'`` (some payload value differs,
    compared exactly with two NULLs equal) or NULL (unchanged or not in the
    batch). If ``stamp_col`` is given it is set to ``run_ts`` on insert and update
    and kept otherwise.
    """
    kept = list(payload) + ([stamp_col] if stamp_col else [])
    cur = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in kept], F.lit(True).alias("_in_old"))
    new = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in payload], F.lit(True).alias("_in_new"))
    joined = cur.join(new, list(keys), "full_outer")
    changed = F.lit(False)
    for c in payload:
        changed = changed | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    action = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNotNull() & changed, F.lit("update")))
    joined = joined.withColumn("action", action)
    out = [F.col(k) for k in keys]
    out += [F.when(F.col("_in_new").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c)
            for c in payload]
    if stamp_col:
        out.append(F.when(F.col("action").isNotNull(), run_ts).otherwise(F.col(f"_old_{stamp_col}")).alias(stamp_col))
    out.append(F.col("action"))
    return joined.select(*out)


def repeat_rows(df: DataFrame, copies: int) -> DataFrame:
    """Each row ``copies`` times, with ``_copy`` = 1 .. copies."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    if copies == 1:
        return df.withColumn("_copy", F.lit(1))
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))


def id_buckets(spark) -> int:
    """How many numbering buckets to use: the session's shuffle parallelism.

    It grows with the cluster, which keeps each bucket's row numbering (one
    task per bucket) to a share of the run's rows that one task can sort.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def id_bucket(order_cols: Sequence[str], buckets: int) -> Column:
    """The numbering bucket of a row: a hash of its ordering columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).cast("int")


def assign_ids(df: DataFrame, order_cols: Sequence[str], first_id: int, buckets: int,
               bucket_counts: dict[int, int] | None = None) -> tuple[DataFrame, int]:
    """Dense surrogate ids ``first_id .. first_id + n - 1``, computed without a global sort.

    Rows are hashed into ``buckets`` buckets on ``order_cols``; the rows per
    bucket (at most ``buckets`` numbers, counted here unless the caller already has them) give
    each bucket's offset by a prefix sum, and a row number within the bucket,
    ordered by ``order_cols``, completes the id. Returns the rows with ``id``
    and the row count.
    """
    tagged = df.withColumn("_bucket", id_bucket(order_cols, buckets))
    if bucket_counts is None:
        bucket_counts = dict(tagged.groupBy("_bucket").count().collect())
    offsets, running = [], 0
    for b in range(buckets):
        offsets.append(running)
        running += bucket_counts.get(b, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order_cols]))
    out = (tagged.withColumn("_rn", rn)
           .withColumn("id", F.lit(first_id).cast("long") + offset + F.col("_rn").cast("long") - 1)
           .drop("_bucket", "_rn"))
    return out, running


def assign_ids_to_copies(df: DataFrame, copies: int, order_cols: Sequence[str], first_id: int, buckets: int,
                         bucket_counts: dict[int, int] | None = None) -> tuple[DataFrame, int]:
    """Each row ``copies`` times under dense ids from ``first_id`` on; and how many rows that makes.

    Copies are made after the numbering, with neighbouring ids, so that only single rows are dealt out and sorted.
    """
    numbered, n = assign_ids(df, order_cols, 0, buckets, bucket_counts)
    rows = repeat_rows(numbered, copies).withColumn("id", F.col("id") * copies + F.col("_copy") + (first_id - 1))
    return rows.drop("_copy"), n * copies


def number_persisted(df: DataFrame, first_id: int, partition_counts: dict[int, int], copies: int = 1) -> tuple[DataFrame, int]:
    """Each row ``copies`` times under dense ids from ``first_id`` on, without a shuffle or a sort; and how many rows that makes.

    ``df`` must only filter and project a persisted batch, whose partitions hold the same rows each time they are read.
    ``partition_counts`` tells how many rows of ``df`` each of them has, by ``spark_partition_id``.
    """
    offsets, running = [], 0
    for p in range(max(partition_counts, default=0) + 1):
        offsets.append(running)
        running += partition_counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.spark_partition_id() + 1)
    # The lower 33 bits count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = repeat_rows(df.withColumn("id", offset + place), copies)
    return rows.withColumn("id", F.col("id") * copies + F.col("_copy") + (first_id - 1)).drop("_copy"), running * copies


def _stretch(run_no: int, same: Column) -> tuple[Column, Column]:
    """How a run changes a key's latest stretch of runs: (first_no, last_no).

    For a full outer join of stored keys (``_old_first``, ``_old_last``)
    with a run's (``_in_new``). The stretch goes on if the run before held the key too and
    ``same`` is true. Otherwise a new one begins.
    """
    new = F.col("_in_new").isNotNull()
    goes_on = new & F.coalesce((F.col("_old_last") == run_no - 1) & same, F.lit(False))
    first = F.when(new & ~goes_on, F.lit(run_no)).otherwise(F.col("_old_first"))
    last = F.when(new, F.lit(run_no)).otherwise(F.col("_old_last"))
    return first, last


def ended_stretches(before: DataFrame, after: DataFrame, keys: Sequence[str], run_no: int) -> DataFrame:
    """The rows of ``before``, a table of latest stretches, that gave way to a stretch begun by the run that left ``after``."""
    return before.join(after.where(F.col("first_no") == run_no).select(*keys), list(keys), "left_semi")


def merge_current_enrolments(current: DataFrame, batch: DataFrame, run_ts: Column, run_no: int) -> DataFrame:
    """One row per (user_id, course_id, role_id): insert new keys, merge stored ones.

    A stored key in the batch gets ``updated_at = run_ts`` and the greater
    access time, kept two ways: ``last_access`` is NULL if either side is NULL,
    ``last_access_known`` keeps the greater known value. Keys absent from the
    batch keep their row. ``run_no`` is the run's number, from 1; with it each row also tells
    its latest stretch of runs.
    """
    keys = ["user_id", "course_id", "role_id"]
    cur = current.select(*keys, F.col("last_access").alias("_old_la"), F.col("last_access_known").alias("_old_k"),
                         F.col("updated_at").alias("_old_ts"), F.col("seen_access").alias("_old_seen"),
                         F.col("first_no").alias("_old_first"), F.col("last_no").alias("_old_last"),
                         F.lit(True).alias("_in_old"))
    new = batch.select(*keys, F.col("last_access").alias("_new_la"), F.lit(True).alias("_in_new"))
    j = cur.join(new, keys, "full_outer")

    def merged(old: str, combine: Column) -> Column:
        return (F.when(F.col("_in_old").isNull(), F.col("_new_la"))
                .when(F.col("_in_new").isNull(), F.col(old))
                .otherwise(combine))

    strict = merged("_old_la", strict_greatest(F.col("_old_la"), F.col("_new_la")))
    known = merged("_old_k", F.greatest(F.col("_old_k"), F.col("_new_la")))
    held = F.col("_in_new").isNotNull()
    first, last = _stretch(run_no, F.lit(True))
    return j.select(
        *keys, strict.alias("last_access"), known.alias("last_access_known"),
        F.when(held, run_ts).otherwise(F.col("_old_ts")).alias("updated_at"),
        F.when(held, F.col("_new_la")).otherwise(F.col("_old_seen")).alias("seen_access"),
        first.alias("first_no"), last.alias("last_no"))


def enrolments_changed(current: DataFrame, run_no: int) -> DataFrame:
    """(user_id, course_id, role_id, change) of each enrolment 'added' or 'removed' against the run before; none in the first run.

    ``current`` is what :func:`merge_current_enrolments` gives for the run.
    """
    change = F.when(F.col("first_no") == run_no, F.lit("added")).when(F.col("last_no") == run_no - 1, F.lit("removed"))
    return (current.where(F.lit(run_no > 1) & ((F.col("first_no") == run_no) | (F.col("last_no") == run_no - 1)))
            .select("user_id", "course_id", "role_id", change.alias("change")))


def merge_grade_periods(current: DataFrame, batch: DataFrame, run_ts: Column, run_no: int) -> DataFrame:
    """One row per distinct (user_id, course_id, grade) ever stored, with its latest stretch of runs.

    ``batch`` holds the run's grades with ``copies``, how often each is stored. A change of ``copies`` ends a stretch.
    """
    keys = ["user_id", "course_id", "grade"]
    new = batch.select(*keys, F.col("copies").alias("_new_copies"), F.lit(True).alias("_in_new"))
    cur = current.select(*keys, F.col("updated_at").alias("_old_ts"), F.col("first_no").alias("_old_first"),
                         F.col("last_no").alias("_old_last"), F.col("copies").alias("_old_copies"))
    j = cur.join(new, keys, "full_outer")
    held = F.col("_in_new").isNotNull()
    first, last = _stretch(run_no, F.col("_old_copies") == F.col("_new_copies"))
    return j.select(
        *keys, F.when(held, run_ts).otherwise(F.col("_old_ts")).alias("updated_at"), first.alias("first_no"), last.alias("last_no"),
        F.when(held, F.col("_new_copies")).otherwise(F.col("_old_copies")).alias("copies"))


def grades_changed(periods: DataFrame, ended: DataFrame, run_no: int) -> DataFrame:
    """(user_id, course_id, old_grade, new_grade) where a run's largest grade differs from the run before's.

    ``periods`` is what :func:`merge_grade_periods` gives for the run, and ``ended`` the stretches that gave way in it.
    NULL stands for no grade.
    """
    now = F.max(F.when(F.col("last_no") == run_no, F.col("grade")))
    before = F.max(F.when(F.col("first_no") < run_no, F.col("grade")))
    columns = ["user_id", "course_id", "grade", "first_no", "last_no"]
    return (periods.select(*columns).unionByName(ended.select(*columns))
            .where((F.col("last_no") >= run_no - 1) & F.lit(run_no > 1))
            .groupBy("user_id", "course_id").agg(before.alias("old_grade"), now.alias("new_grade"))
            .where(~F.col("old_grade").eqNullSafe(F.col("new_grade"))))


def current_grades(periods: DataFrame) -> DataFrame:
    """One row per (user_id, course_id): the largest grade of the last run that stored one, and that run's stamp."""
    return (periods.groupBy("user_id", "course_id").agg(F.max(F.struct("updated_at", "grade")).alias("_last"))
            .select("user_id", "course_id", F.col("_last.grade").alias("grade"), F.col("_last.updated_at").alias("updated_at")))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose ``ts`` equals the largest ``ts`` of its key; ties are kept.

    The planner turns ``rank() = 1`` into a partial per-partition limit before
    the shuffle, so a key with many rows is cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_student_pairs(history: DataFrame, student_role: int) -> DataFrame:
    """(user_id, course_id) pairs whose latest history rows, across roles, include a student row.

    The current enrolments do as well as the whole history: they hold each key's latest row.

    One hash aggregate per pair: the latest stamp and the latest student stamp;
    the pair is a student now when the two are equal. Map-side partial
    aggregation keeps this cheap even for a course holding much of the history.
    ``(user_id, course_id, role_id, updated_at)`` is a key of the history, so a
    listed pair stands for exactly one row.
    """
    return (history.groupBy("user_id", "course_id")
            .agg(F.max("updated_at").alias("_latest"),
                 F.max(F.when(F.col("role_id") == student_role, F.col("updated_at"))).alias("_latest_student"))
            .where(F.col("_latest") == F.col("_latest_student"))
            .select("user_id", "course_id"))
