"""Calendar columns from epoch seconds in a fixed local offset.

The arithmetic is done on the epoch value itself, so results do not depend on
the session or machine time zone. The logs' calendar is UTC+08:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(t, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return _col(t) + F.lit(offset_hours * 3600)


def local_date(t, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an epoch second in the local offset."""
    days = F.floor(local_seconds(t, offset_hours) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def local_hour(t, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day, 0-23."""
    return F.floor(F.pmod(local_seconds(t, offset_hours), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def local_day(t, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(local_date(t, offset_hours))


def hour_segment(hour) -> Column:
    """Part of the day: 1 night (0-6), 2 morning (7-12), 3 afternoon (13-18), 4 evening (19-23)."""
    h = _col(hour)
    return (F.when(h.between(0, 6), 1).when(h.between(7, 12), 2)
            .when(h.between(13, 18), 3).when(h.between(19, 23), 4)).cast("int")


def rolled_period(day, cut: int = 27, shift: int = 31) -> Column:
    """Day of month continued over a month end: days before ``cut`` get ``shift`` added."""
    d = _col(day)
    return F.when(d < cut, d + shift).otherwise(d).cast("int")
