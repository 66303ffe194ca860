"""Timestamp, time bucket and date helpers that are independent of the session time zone.

A `column` argument is a column name or any SQL expression.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 timestamp with optional fractional seconds and an optional "Z" or offset (default UTC).
TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
)


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime (UTC if naive) to epoch microseconds."""
    if isinstance(value, datetime):
        value = as_utc(value) - EPOCH
    return value // MICROSECOND


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def floor_instant(timestamp: datetime, interval: timedelta) -> datetime:
    """Floor a datetime to the start of its epoch-aligned bucket of length `interval`."""
    return EPOCH + (as_utc(timestamp) - EPOCH) // interval * interval


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 job parameter into a UTC datetime, raising `ValueError` if invalid."""
    text = text.strip()
    if not re.fullmatch(TIMESTAMP_PATTERN, text, re.ASCII):
        raise ValueError(f"{text!r} is not a time like 2026-03-16T00:00:00Z")
    return as_utc(datetime.fromisoformat(text))


def instant(column: str) -> Column:
    """Parse an ISO 8601 string into a timestamp; malformed strings and invalid dates become null.

    The offset is applied arithmetically because Spark's cast rejects offsets beyond 18 hours.
    """
    return F.expr(rf"""
        CASE
          WHEN NOT {column} RLIKE r'^{TIMESTAMP_PATTERN}\z' THEN NULL
          WHEN substring({column}, -6, 1) IN ('+', '-') THEN timestamp_micros(
            unix_micros(try_cast(left({column}, length({column}) - 6) || 'Z' AS timestamp))
            - if(substring({column}, -6, 1) = '+', 60000000L, -60000000L)
              * (60 * int(substring({column}, -5, 2)) + int(substring({column}, -2, 2))))
          ELSE try_cast(trim(TRAILING 'Z' FROM {column}) || 'Z' AS timestamp)
        END""")


def at(timestamp: datetime | None) -> Column:
    """Return a timestamp literal, or a typed null for `None`."""
    return F.expr(
        f"timestamp_micros({'bigint(NULL)' if timestamp is None else micros(timestamp)})"
    )


def in_time_range(
    column: str,
    start: datetime | None,
    end: datetime | None,
    *,
    include_end: bool = True,
) -> Column:
    """Build a range filter that supports Parquet predicate pushdown; `None` means unbounded."""
    conditions = ["true"]
    if start is not None:
        conditions.append(f"{column} >= timestamp_micros({micros(start)})")
    if end is not None:
        conditions.append(
            f"{column} {'<=' if include_end else '<'} timestamp_micros({micros(end)})"
        )
    return F.expr(" AND ".join(conditions))


def shift_time(column: str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.expr(f"timestamp_micros(unix_micros({column}) + {micros(offset)})")


def floor_time(column: str, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of length `interval`."""
    if interval < MICROSECOND:
        raise ValueError("a bucket must have a positive length")
    value = f"unix_micros({column})"
    return F.expr(f"timestamp_micros({value} - pmod({value}, {micros(interval)}))")


def bucket_number(
    column: str, interval: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the timestamp's bucket index, where bucket 0 starts `offset` after the epoch."""
    if interval < MICROSECOND:
        raise ValueError("a bucket must have a positive length")
    value = f"(unix_micros({column}) - {micros(offset)})"
    return F.expr(
        f"({value} - pmod({value}, {micros(interval)})) div {micros(interval)}"
    )


def ceil_epoch_minute(column: str) -> Column:
    """Convert a timestamp to minutes since the epoch, rounding up."""
    return bucket_number(column, MINUTE, MICROSECOND - MINUTE)


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    value = f"unix_micros({column})"
    day_micros = micros(DAY)
    return F.expr(
        f"date_from_unix_date(int(({value} - pmod({value}, {day_micros})) div {day_micros}))"
    )


def local_date(column: str, zone_column: str) -> Column:
    """Return the date of a timestamp in the time zone given by `zone_column`."""
    return utc_date(f"from_utc_timestamp({column}, {zone_column})")


def local_midnight(date_column: str, zone_column: str) -> Column:
    """Return the timestamp at which a date starts in the time zone given by `zone_column`."""
    wall_clock = f"timestamp_seconds(unix_date({date_column}) * 86400L)"
    return F.expr(f"to_utc_timestamp({wall_clock}, {zone_column})")
