"""Masked copies keep what the sync and its joins rely on, and nothing that tells users apart from outside."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.operators import extract, integrity
from coursetrail.plans.masking import MASKED_TEXTS, USER_COLUMNS, masked_exports, masked_rows
from coursetrail.sources.exports import read_source


def test_a_masked_copy_behaves_like_the_original(spark, data_root, scratch):
    source, copy = str(data_root / "odd"), f"{scratch}/copy"
    masked = masked_exports(spark, source, copy, "a key made up for this test")
    users = read_source(spark, source, "lms_user")
    assert masked.schema == users.schema
    for column in MASKED_TEXTS:
        def profile(df):
            texts = df.groupBy(column).count()
            return sorted(map(tuple, texts.select(F.length(column), "count", F.when(F.length(column) == 0, "")).collect()), key=repr)
        assert profile(masked) == profile(users), column
        same = masked.where(f"{column} <> ''").select(column).intersect(users.select(column))
        assert same.count() == 0, column
    for table, column in USER_COLUMNS.items():
        before, after = (read_source(spark, folder, table) for folder in (source, copy))
        def joined(rows, people):
            rows = rows.where("contextlevel = 30") if table == "lms_context" else rows
            ids = people.select(F.col("id").alias("_id"), F.col("snapshot_at").alias("_at"))
            return rows.join(ids, (F.col(column) == F.col("_id")) & (F.col("snapshot_at") == F.col("_at"))).count()
        assert after.count() == before.count() and joined(after, masked) == joined(before, users), table
        beyond = F.col(column) > schemas.INT_MAX
        assert after.where(beyond).count() == before.where(beyond).count(), table
    assert masked.where("id < 1").count() == 0
    def outcomes(df):
        return sorted(map(tuple, integrity.check_users(extract.extract_users(df)).groupBy("reason").count().collect()), key=repr)
    assert outcomes(masked) == outcomes(users)
    for table in ("lms_course", "lms_grade_items"):
        assert read_source(spark, copy, table).exceptAll(read_source(spark, source, table)).count() == 0


def test_masking_sorts_no_rows_and_ends_dealt_out_by_user(spark, data_root):
    users = read_source(spark, str(data_root / "odd"), "lms_user")
    numbers, masks = (spark.createDataFrame([], f"value {kind}") for kind in ("long, number long", "string, mask string"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = masked_rows("lms_user", users, numbers, masks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "Sort" not in plan and len(joins) == 1 + len(MASKED_TEXTS)
    assert "ShuffledHashJoin [id#" in joins[0]
