"""Date and time parsing with explicit, strict shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTIAL_DATE_SHAPE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z"
UTC_TIMESTAMP_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})\z"
)


def parse_partial_date(col: Column) -> Column:
    """Date from 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd'; a missing month or day counts as 1.

    Anything else (other shapes, year 0000, month 13, 30 February, NULL) gives NULL, and
    years before 1677 are kept.
    """
    ok = col.rlike(PARTIAL_DATE_SHAPE) & (F.substring(col, 1, 4) != F.lit("0000"))
    return F.when(ok, col.try_cast("date"))


def parse_timestamp(col: Column) -> Column:
    """Local date-time from ISO text (a lower-case 't' separator is accepted); bad text gives NULL."""
    return F.upper(col).try_cast("timestamp_ntz")


def parse_offset_time(col: Column) -> Column:
    """Instant from text like '2019-02-01T10:00:00-08:00'; any other text gives NULL."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"), col.try_cast("timestamp"))


def parse_utc_timestamp(col: Column) -> Column:
    """Instant from ISO text with a date, a time and a UTC offset; other text fails the job,
    whatever the session's ANSI setting."""
    parsed = F.when(col.rlike(UTC_TIMESTAMP_SHAPE), col.try_cast("timestamp"))
    bad = col.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable timestamp: "), col))).otherwise(parsed)


def micros_since_epoch(col: Column, kind: str) -> Column:
    """Microseconds since 1970-01-01 for a date (midnight), timestamp_ntz or timestamp."""
    if kind == "date":
        return F.unix_date(col).cast("long") * F.lit(86_400_000_000)
    if kind == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    return F.unix_micros(col)


def from_micros(col: Column, kind: str) -> Column:
    """Inverse of micros_since_epoch for 'timestamp_ntz' or 'timestamp' results."""
    if kind == "timestamp_ntz":
        return F.timestamp_add("MICROSECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.timestamp_micros(col)


def parse_strict_datetime(col: Column, fmt: str | None = None, kind: str = "timestamp_ntz") -> Column:
    """Date or local date-time in an explicit format (or ISO when fmt is None); text that
    does not parse fails the job.  kind is 'date' or 'timestamp_ntz'."""
    if kind == "date":
        parsed = F.try_to_timestamp(col, F.lit(fmt)).cast("date") if fmt else col.try_cast("date")
    else:
        parsed = F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz") if fmt else col.try_cast("timestamp_ntz")
    bad = col.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date or time: "), col))).otherwise(parsed)
