"""Arithmetic on local wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values using the session
time zone, which shifts them around daylight-saving transitions. These expressions do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, make_dt_interval, substring, when

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket that contains ``timestamp``."""
    elapsed = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return floor(elapsed / bucket_seconds)


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse the first 19 characters as ``yyyy-MM-dd HH:mm:ss``; return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )
