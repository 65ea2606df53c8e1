"""Time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """Convert a Unix time to a UTC date."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )


def is_within_tolerance(
    epoch_seconds: Column, timestamp: Column, tolerance: int
) -> Column:
    """Check whether a Unix time is at most `tolerance` seconds from `timestamp`, with microsecond precision.

    `epoch_seconds` is only compared, so extreme values from faulty device clocks cannot cause an overflow.
    """
    floor_seconds = F.unix_seconds(timestamp)
    ceil_seconds = floor_seconds + (F.unix_micros(timestamp) % 1_000_000 != 0).cast(
        "int"
    )
    return epoch_seconds.between(ceil_seconds - tolerance, floor_seconds + tolerance)
