"""Row numbers and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written

#: ``monotonically_increasing_id`` keeps the row's number in its task in this many low bits, the task's above.
_ROW_BITS = 33


def _in_order(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``rows`` dealt to tasks by range of ``order``, sorted there, and written with ``_row``, which follows that order."""
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(rows.withColumn("_row", F.monotonically_increasing_id()), "in-order")


def _with_offset(rows: DataFrame, amount: Column) -> DataFrame:
    """``rows`` with ``_task`` and ``_offset``: the sum of ``amount`` over all tasks before the row's own.

    Only the tasks' sums, one number for each, are ordered in one place and broadcast.
    """
    rows = rows.withColumn("_task", F.shiftright("_row", _ROW_BITS))
    sums = rows.groupBy("_task").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_task", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_task")


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``: 0, 1, 2 and so on in the order of the columns named, or in any order if none is.

    Nulls come first. Rows that are equal in all columns of the order may take either's place.
    """
    within = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (_with_offset(_in_order(rows, order), F.lit(1)).withColumn("position", F.col("_offset") + within)
            .drop("_row", "_task", "_offset"))


def running_total(rows: DataFrame, amount: str, *order: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``amount`` over all rows that come earlier in the order."""
    earlier = Window.partitionBy("_task").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (_with_offset(_in_order(rows, order), F.col(amount))
            .withColumn("start", F.col("_offset") + F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
            .drop("_row", "_task", "_offset"))
