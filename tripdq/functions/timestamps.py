"""Column expressions for trip times: normalising, date keys, day ranges and durations.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation,
and trip times are kept as wall-clock ``TIMESTAMP_NTZ`` values, so no session time zone leaks in.
Only batches that store zoned timestamps or epoch seconds are read in the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def as_wall_clock(col: str, data_type: DataType) -> Column:
    """Express column ``col`` of type ``data_type`` as a ``TIMESTAMP_NTZ`` wall-clock value.

    Values that cannot be parsed become NULL instead of failing the job. Numbers are read as
    seconds since the epoch.
    """
    c = F.col(col)
    if isinstance(data_type, TimestampNTZType):
        return c
    if isinstance(data_type, NumericType):
        return F.timestamp_seconds(c).try_cast("timestamp_ntz")
    if isinstance(data_type, (TimestampType, DateType, StringType)):
        return c.try_cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def date_key_columns(ts: str) -> dict[str, Column]:
    """Integer ``year``, ``month`` and ``day`` of a timestamp column; NULL in gives NULL out."""
    c = F.col(ts)
    return {
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
    }


def parse_day(year, month, day) -> dt.date | None:
    """Turn possibly textual date parts into a date; any empty part means no day.

    ``'05'`` equals ``5``. A part that is not a number raises ``ValueError``.
    """
    parts = [year, month, day]
    if any(p is None or str(p).strip() == "" for p in parts):
        return None
    y, m, d = (int(str(p).strip()) for p in parts)
    return dt.date(y, m, d)


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, folded to a constant so comparisons reach the Parquet scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(ts: str, day: dt.date, last: dt.date | None = None) -> Column:
    """``ts`` lies on ``day``, or between ``day`` and ``last``, both included; NULL never qualifies.

    A range on the raw column is pushed to the scan as two bounds, unlike a test on derived
    year, month and day parts.
    """
    c = F.col(ts)
    return (c >= ntz_literal(day)) & (c < ntz_literal((last or day) + dt.timedelta(days=1)))


def whole_seconds(ts: str | Column, zone: str | None = None) -> Column:
    """Seconds since the epoch of ``ts``, truncated to whole seconds.

    With ``zone``, the wall-clock value is read as local time in that zone first, so clock
    changes are respected.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if zone:
        c = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    return F.unix_timestamp(c)


def duration_minutes(start: str | Column, end: str | Column, zone: str | None = None) -> Column:
    """Minutes from ``start`` to ``end`` as a double, both truncated to whole seconds first."""
    return ((whole_seconds(end, zone) - whole_seconds(start, zone)) / F.lit(60.0)).cast("double")
