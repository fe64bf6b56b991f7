"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` 24-hour periods to ``timestamp``. A negative value subtracts them."""
    return timestamp + F.make_dt_interval(F.lit(days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``: 15:00 to 09:00 the next day gives 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def month_end(timestamp: Column) -> Column:
    """Return the last day of the calendar month containing ``timestamp``."""
    return F.last_day(timestamp.cast("date"))
