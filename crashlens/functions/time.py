"""Calendar buckets of timestamps, computed in UTC whatever the session time zone.

Timestamps are instants; the buckets below are derived from microseconds since
the epoch so the answer does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday, so the first Monday is epoch day 4.
_FIRST_MONDAY = 4


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a DATE."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: str | Column) -> Column:
    """UTC calendar year of a timestamp, as an INT."""
    return F.year(utc_day(ts))


def utc_week_start(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the week holding the timestamp, as a TIMESTAMP."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY))
    monday = F.floor((day - F.lit(_FIRST_MONDAY)) / F.lit(7)) * F.lit(7) + F.lit(_FIRST_MONDAY)
    return F.timestamp_micros(monday * F.lit(_MICROS_PER_DAY))
