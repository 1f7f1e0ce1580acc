"""Date and time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-mm-dd date, returning null if it is missing or invalid.

    Any trailing time or UTC offset is ignored.
    """
    return F.regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, both TIMESTAMP_NTZ."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def time_bucket(timestamp: Column, length_micros: int) -> Column:
    """Return the index of the fixed-length time bucket containing a TIMESTAMP_NTZ."""
    elapsed_micros = micros_between(
        F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), timestamp
    )
    return F.call_function("div", elapsed_micros, F.lit(length_micros))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour; ``date_trunc`` would use the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
