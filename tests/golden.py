"""A hand-sized two-run scenario, written as a source-export folder.

All names, e-mail addresses and grades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from coursetrail import schemas
from coursetrail.sources.exports import table_path

RUN1 = dt.datetime(2025, 1, 1)
RUN2 = dt.datetime(2025, 1, 2)


def _user(uid, first, last, city, deleted):
    return (uid, first, last, f"u{uid}@example.org", city, deleted, 1700000000)


def run1_tables() -> dict[str, list[tuple]]:
    return {
        "lms_user": [_user(1, "João", "Silva", "Recife", 0), _user(2, "Joana", "Souza", "Natal", 0),
                     _user(3, "Maria", "Lima", "Belém", 0), _user(4, "Pedro", "Alves", "Recife", 1),
                     _user(5, "Ana", "Costa", "Natal", 0)],
        "lms_course": [(10, "Cálculo I", "C1", 1, 1, 1704067200, 0, None),
                       (20, "Cálculo II", "C2", 1, 0, None, None, None),
                       (30, "História", "H", 2, 1, 1704067200, 1719792000, None)],
        # Context 900 is a module context whose instance id equals course 20's id.
        "lms_context": [(100, 50, 10), (200, 50, 20), (300, 50, 30), (900, 70, 20)],
        "lms_role_assignments": [(1, 100, 5), (1, 100, 5), (1, 200, 5), (2, 100, 5), (3, 100, 3), (3, 100, 5),
                                 (4, 100, 5), (5, 900, 5), (5, 300, 4)],
        "lms_user_lastaccess": [(1, 10, 1704153600), (3, 10, 1704240000)],
        "lms_grade_items": [(1, 10, "course"), (2, 10, "mod"), (3, 20, "course"), (4, 30, "course")],
        "lms_grade_grades": [(1, 1, Decimal("87.125")), (2, 1, Decimal("50")), (3, 1, None), (1, 2, Decimal("1000")),
                             (3, 2, Decimal("60")), (4, 5, Decimal("70")), (1, 4, Decimal("40"))],
    }


def run2_tables() -> dict[str, list[tuple]]:
    t = run1_tables()
    t["lms_user"] = [_user(1, "João", "Silva", "Olinda", 0), _user(2, "Joana", "Souza", "Natal", 1),
                     _user(3, "Maria", "Lima", "Belém", 0), _user(4, "Pedro", "Alves", "Recife", 1),
                     _user(5, "Ana", "Costa", "Natal", 0)]
    t["lms_course"] = [r if r[0] != 30 else (30, "História Geral") + r[2:] for r in t["lms_course"]]
    t["lms_role_assignments"] = [r for r in t["lms_role_assignments"] if r not in ((2, 100, 5), (3, 100, 5))]
    t["lms_grade_grades"] = [(1, 1, Decimal("90")) if r[:2] == (1, 1) else r for r in t["lms_grade_grades"]]
    return t


def write_exports(spark: SparkSession, folder: str, exports: dict[dt.datetime, dict[str, list[tuple]]]) -> str:
    """Append each export's rows, stamped with its time, to ``<folder>/<table>.parquet``."""
    for ts, tables in exports.items():
        for table, schema in schemas.SOURCE_SCHEMAS.items():
            rows = [tuple(r) + (ts,) for r in tables.get(table, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_path(folder, table))
    return folder


def golden_exports(spark: SparkSession, folder: str, runs: int = 2) -> str:
    exports = {RUN1: run1_tables()}
    if runs > 1:
        exports[RUN2] = run2_tables()
    return write_exports(spark, folder, exports)
