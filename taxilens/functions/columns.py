"""Scalar and aggregate column helpers.

All of them return ``Column`` expressions made of Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Minutes between two timestamps, each first cut to its whole second.

    May be fractional or negative.  Wall-clock (``timestamp_ntz``) inputs are
    compared as wall-clock; zoned inputs as instants.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60)


def pickup_hour(ts: str | Column = PICKUP) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_col(ts))


def weekday_name(ts: str | Column = PICKUP, pattern: str = "E") -> Column:
    """English weekday name: ``E`` gives Mon to Sun, ``EEEE`` Monday to Sunday."""
    return F.date_format(_col(ts), pattern)


def pickup_month(ts: str | Column = PICKUP) -> Column:
    """Calendar month as text, YYYY-MM."""
    return F.date_format(_col(ts), "yyyy-MM")


def pickup_date(ts: str | Column = PICKUP) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_start(ts: str | Column = PICKUP) -> Column:
    """Monday of the ISO week holding the timestamp, as a date."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where the predicate holds (null counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def share_where(predicate: Column) -> Column:
    """Aggregate: fraction of the group's rows where the predicate holds.

    The denominator counts every row, including rows whose tested value is
    null, which is why a plain mean of a boolean would be wrong here.
    """
    return count_where(predicate) / F.count(F.lit(1))
