"""Taking in a corrected version of an export that the daily sync has already applied.

Every run builds on the one before, so a correction also changes what later runs would have stored. The corrected run
and all later ones are run again on a branch that starts before them. Their versions then replace the old ones in one
commit: readers see the warehouse either as it was or wholly restated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions import ntz_literal
from coursetrail.plans.sync import SyncOptions, run_export
from coursetrail.sources.exports import ExportSource, export_times
from coursetrail.sources.warehouse import Warehouse

#: The tables whose differences are reported: what identifies a row, by its name in the report.
REPORTED_KEYS: dict[str, dict[str, str]] = {
    "users": {"user_id": "id"},
    "courses": {"course_id": "id"},
    "user_course_history": {"user_id": "user_id", "course_id": "course_id", "role_id": "role_id", "updated_at": "updated_at"},
    "course_grade_history": {"user_id": "user_id", "course_id": "course_id", "updated_at": "updated_at"},
}
_KEY_TYPES = {"user_id": "int", "course_id": "int", "role_id": "int", "updated_at": "timestamp_ntz"}


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``change`` ('added', 'removed' or 'changed') of every key whose rows differ, compared as multisets."""
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    # Dealt by key once, the rows need no second shuffle for the counts by key.
    distinct = sides.repartition(*keys).groupBy(*before.columns).agg(
        F.sum("_side").alias("_more"), F.count_if(F.col("_side") < 0).alias("_before"), F.count_if(F.col("_side") > 0).alias("_after"))
    change = F.when(F.sum("_before") == 0, "added").when(F.sum("_after") == 0, "removed").otherwise("changed")
    return (distinct.groupBy(*keys).agg(change.alias("change"), F.max(F.abs("_more")).alias("_differ"))
            .where(F.col("_differ") > 0).drop("_differ"))


def restate_export(spark: SparkSession, wh: Warehouse, source_dir: str, corrected_dir: str,
                   options: SyncOptions = SyncOptions()) -> DataFrame:
    """Bring the warehouse to the state it would have if ``corrected_dir``'s one export had been applied at its time.

    Later exports are read from ``source_dir`` again; one that is gone from there is an error, and nothing changes.
    Runs before the corrected one keep their files. Deletions that maintenance jobs made in the replaced runs have to
    be made again. Returns (table_name, user_id, course_id, role_id, updated_at, change), one row per key of the
    users, the courses and both histories whose stored values differ; history ids don't count.
    """
    stamps = export_times(spark, corrected_dir)
    runs = [ts for _, ts in wh.reported_runs()]
    if len(stamps) != 1 or stamps[0] not in runs:
        raise ValueError(f"{corrected_dir} must hold exactly one export, and one that has been applied; it holds {stamps}")
    corrected = stamps[0]
    later = [ts for ts in runs if ts > corrected]
    gone = set(later) - set(export_times(spark, source_dir, after=corrected))
    if gone:
        raise ValueError(f"{source_dir} no longer holds the later exports of {sorted(gone)}")

    branch = wh.branch(f"{wh.root}/_restated/{uuid.uuid4().hex}", after=runs.index(corrected))
    run_export(spark, branch, ExportSource(spark, corrected_dir), corrected, options)
    for ts in later:
        run_export(spark, branch, ExportSource(spark, source_dir), ts, options)

    report = None
    for table, keys in REPORTED_KEYS.items():
        def rows(of: Warehouse) -> DataFrame:
            stored = of.table(table)
            # Earlier runs' history is the same on both sides.
            return stored.where(F.col("updated_at") >= ntz_literal(corrected)).drop("id") if "updated_at" in keys else stored

        found = changed_keys(rows(wh), rows(branch), list(keys.values())).select(
            F.lit(table).alias("table_name"),
            *[(F.col(keys[c]) if c in keys else F.lit(None).cast(t)).alias(c) for c, t in _KEY_TYPES.items()], "change")
        report = found if report is None else report.unionByName(found)
    # The report's old side names the replaced files, which stay on disk.
    replaced = {corrected, *later}
    wh.commit([(c.table_name, c.run_id, c.run_ts, c.path) for c in branch.commits() if c.run_ts in replaced])
    return report
