"""Numeric helpers: percentages, rounding and time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, digits: int) -> Column:
    """Round half up on the shortest decimal text of the double.

    Spark's ``round`` on a double goes through ``BigDecimal(Double.toString)``,
    so ``round(1.005, 2)`` is 1.01, which is the behaviour the reports want.
    """
    return F.round(c, digits)


def pct_of(part: Column, total: Column, digits: int = 2) -> Column:
    """``100 * part / total`` rounded half up; 0.0 when the total is 0 or NULL."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))
    return F.coalesce(F.round(ratio, digits), F.lit(0.0))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding ``ts``, independent of the session
    time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
