"""UTC date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    substring,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

_OFFSET_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def utc_time(written: Column) -> Column:
    """Read ``2025-02-03 14:05:09 -0800`` as a zoneless UTC time. Any other form gives null."""
    instant = when(
        written.rlike(_OFFSET_TIME),
        try_to_timestamp(written, lit("yyyy-MM-dd HH:mm:ss Z")),
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch)


def utc_date(written: Column) -> Column:
    """Return the UTC date of a timestamp string in the format accepted by ``utc_time``."""
    return utc_time(written).cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or ``timestamp_ntz``."""
    return trunc(timestamp.cast("date"), "week")


def format_month(timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return substring(timestamp.cast("string"), 1, len("yyyy-MM"))


def format_hour(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH``, even in the session time zone's DST gap."""
    return substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH"))
