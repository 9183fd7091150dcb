"""Epoch-second conversions and load stamps, all as TIMESTAMP_NTZ.

Results never depend on the session time zone: epochs are added to an NTZ
epoch literal, and a zone other than UTC is applied with convert_timezone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursetrail import schemas

_EPOCH_NTZ = "1970-01-01 00:00:00"
_FURTHEST_SECONDS = 9_000_000_000_000


def ntz_literal(ts: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, to the microsecond."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_to_timestamp(col: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of epoch seconds; NULL stays NULL and 0 is 1970-01-01 in UTC.

    Seconds that no timestamp can hold, some 290,000 years away, give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    held = F.when(c.between(-_FURTHEST_SECONDS, _FURTHEST_SECONDS), c)
    utc = F.timestamp_add("SECOND", held, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def access_time(col: Column | str, tz: str = "UTC") -> Column:
    """FROM_UNIXTIME semantics: NULL for NULL, negative or above 2^31 - 1, else the timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(0, schemas.ACCESS_TIME_MAX_EPOCH), epoch_to_timestamp(c, tz))
