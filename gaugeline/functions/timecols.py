"""Time expressions that do not depend on the session time zone.

Days and hours are cut on the UTC clock by epoch arithmetic, so a job gives
the same buckets whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )


def nanos_to_hour(nanos: Column) -> Column:
    """Epoch nanoseconds truncated to the start of their UTC hour, as a timestamp."""
    micros = F.floor(nanos / F.lit(1000))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def epoch_nanos(ts: Column) -> Column:
    """Nanoseconds since the Unix epoch (timestamps hold whole microseconds)."""
    return F.unix_micros(ts) * F.lit(1000)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in milliseconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
