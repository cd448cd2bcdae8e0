"""Times written as text, read without regard to the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def utc_seconds(day: Column, clock: Column) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd`` day and an ``HH:mm:ss`` clock time in UTC; null unless both are real."""
    part = lambda start: F.substring(clock, start, 2).try_cast("bigint")
    return F.when(clock.rlike(_CLOCK),
                  F.unix_date(real_date(day)) * F.lit(86400).cast("bigint") + part(1) * 3600 + part(4) * 60 + part(7))


def real_date(day: Column) -> Column:
    """The date written as ``yyyy-MM-dd``, or null if there is no such day."""
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
