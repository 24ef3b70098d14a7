"""Date and time helpers. All timestamps are ``timestamp_ntz`` values in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_dt_interval,
    substring,
    translate,
    trunc,
    try_make_timestamp_ntz,
)

# Load timestamp format used in directory names, such as 20250701T000000Z.
STAMP_PATTERN = r"\d{8}T\d{6}Z"
_STAMP_FORMAT = "%Y%m%dT%H%M%SZ"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return as_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert ``dt`` to a timestamp literal. ``None`` becomes null, which never equals any timestamp."""
    return lit(dt and as_utc(dt).isoformat()).cast("timestamp_ntz")


def format_stamp(dt: datetime) -> str:
    """Format ``dt`` for use in directory names."""
    return as_utc(dt).strftime(_STAMP_FORMAT)


def parse_stamp(timestamp_str: Column) -> Column:
    """Parse a directory-name timestamp, returning null if it is invalid."""
    return try_make_timestamp_ntz(
        *(
            substring(timestamp_str, start, length).try_cast("int")
            for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
        )
    )


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the week (Monday)."""
    return trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(day_of(timestamp_col), "month")


def format_stamp_column(timestamp: Column) -> Column:
    """Format a timestamp column for use in directory names."""
    return concat(
        translate(substring(timestamp.cast("string"), 1, 19), " -:", "T"), lit("Z")
    )
