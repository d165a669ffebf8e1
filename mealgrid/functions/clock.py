"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``unix_seconds``, ``timestampdiff`` and ``date_trunc`` all depend on the session time zone and are
affected by daylight saving transitions. Plain subtraction is not, so these helpers use it instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counting from year 1 keeps every offset positive, so that truncating is the same as flooring.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _seconds_since_origin_sql(timestamp: str) -> str:
    return f"CAST({timestamp} - {_ORIGIN} AS bigint)"


def whole_seconds_between(start: str, end: str) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``; for example, 0.9 s to 1.1 s returns 1."""
    return F.expr(
        f"{_seconds_since_origin_sql(end)} - {_seconds_since_origin_sql(start)}"
    )


def exact_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS decimal(18, 6))")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.expr(f"{_seconds_since_origin_sql(timestamp)} div {bucket_seconds}")


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return F.expr(
        f"{_ORIGIN} + CAST({bucket_index} * {bucket_seconds} AS INTERVAL SECOND)"
    )


def start_of_week(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")
