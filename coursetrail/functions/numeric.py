"""Grade rounding and NULL-strict comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRADE_TYPE = T.DecimalType(5, 2)


def to_grade(col: Column | str) -> Column:
    """Round half away from zero to two decimals; NULL when outside -999.99 .. 999.99.

    A decimal cast rounds half up on the magnitude, so 87.125 gives 87.13 and
    -0.005 gives -0.01; ``try_cast`` turns an overflow (999.995) into NULL
    instead of failing the job under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(GRADE_TYPE)


def strict_greatest(a: Column, b: Column) -> Column:
    """GREATEST that is NULL when either side is NULL (Spark's own skips NULLs)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def grade_value(col: Column | str) -> Column:
    """A grade as a double, for chart values."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
