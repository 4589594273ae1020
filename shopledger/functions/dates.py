"""Date helpers: month buckets and day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.functions.money import col


def month_start(c) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(col(c), "month")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (end - start) as INT."""
    return F.datediff(col(end), col(start)).cast("int")


def as_date(value) -> dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def months_between_months(later, earlier) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return ((F.year(col(later)) - F.year(col(earlier))) * 12
            + F.month(col(later)) - F.month(col(earlier))).cast("int")


def utc_date(instant) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
