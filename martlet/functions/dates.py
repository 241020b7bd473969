"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, where daylight saving
can shift a wall-clock time. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight on the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month").cast("timestamp_ntz")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, len("yyyy-MM"))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_index(timestamp: ColumnOrName) -> Column:
    """Return months since year zero, for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, or null if either is null or ``end`` is earlier."""
    return F.when(as_column(end) >= as_column(start), seconds_between(start, end))
