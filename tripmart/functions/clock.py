"""Timezone-independent arithmetic on ``timestamp_ntz`` columns.

Spark's ``unix_micros``, ``date_trunc`` and ``timestampdiff`` interpret a ``timestamp_ntz`` in the
session time zone, which shifts results around DST transitions. These helpers use offsets from a
fixed wall-clock origin instead. The origin precedes every date, so offsets are never negative and
integer division is equivalent to floor division.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def whole_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the origin."""
    return (time - expr(_ORIGIN)).cast("long")


def micros(time: Column) -> Column:
    """Return the number of microseconds since the origin."""
    return _interval_to_micros(time - expr(_ORIGIN))


def from_micros(offset: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``offset`` microseconds after the origin."""
    return expr(_ORIGIN) + offset * expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``, or null beyond about 30,000 years."""
    return _interval_to_micros(end - start) / SECOND


def bucket_index(offset: Column, bucket_size: int) -> Column:
    """Return the index of the bucket containing ``offset``, using exact integer division."""
    return call_function("div", offset.cast("long"), lit(bucket_size))


def hour_number(time: Column) -> Column:
    """Return the number of whole hours since the origin."""
    return bucket_index(whole_seconds(time), HOUR // SECOND)


def hour_start(hour_index: Column) -> Column:
    """Convert an ``hour_number`` result to the timestamp at the start of that hour."""
    return from_micros(hour_index * HOUR)


def _interval_to_micros(interval: Column) -> Column:
    return (interval.try_cast("decimal(18,6)") * SECOND).cast("long")
