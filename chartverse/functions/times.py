"""Date and timestamp conversions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for the start of ``date`` in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)
