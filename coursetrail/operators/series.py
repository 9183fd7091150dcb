"""Ordered arrays per group, built without sorting a whole group in one task.

Rows are range-partitioned on (group, order columns), so every partition holds
a contiguous slice of each group's order. Each slice is collected and sorted
where it lies; the final step only concatenates a group's pre-sorted slices,
in order. The output row itself still holds the whole group, as the result
requires; the sort work before it is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_arrays(rows: DataFrame, group_col: str, order_cols: Sequence[str],
                   value_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per ``group_col`` value with one array per ``value_cols``, ordered by ``order_cols``.

    Rows tied on every order column must agree on the values (they are
    interchangeable), which makes the arrays deterministic.
    """
    order = [F.col(c) for c in order_cols]
    if partitions is None:
        ranged = rows.repartitionByRange(F.col(group_col), *order)
    else:
        ranged = rows.repartitionByRange(partitions, F.col(group_col), *order)
    item = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)],
                    *[F.col(c).alias(f"v{i}") for i, c in enumerate(value_cols)])
    slices = (ranged.withColumn("_slice", F.spark_partition_id())
              .groupBy(group_col, "_slice")
              .agg(F.min(F.struct(*order)).alias("_first"),
                   F.sort_array(F.collect_list(item)).alias("_items")))
    groups = (slices.groupBy(group_col)
              .agg(F.sort_array(F.collect_list(F.struct("_first", "_items"))).alias("_parts"))
              .select(group_col, F.flatten(F.transform("_parts", lambda p: p["_items"])).alias("_all")))
    return groups.select(group_col, *[
        F.transform("_all", _field_getter(f"v{i}")).alias(c) for i, c in enumerate(value_cols)])


def _field_getter(name: str):
    """A one-argument lambda for ``transform`` that picks a struct field."""
    return lambda item: item[name]
