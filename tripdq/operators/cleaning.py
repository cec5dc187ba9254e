"""Cleaning steps for trip batches, and the per-layout cleaning chain built from them.

Every step is a narrow ``DataFrame -> DataFrame`` transformation (projections and filters
only), so a whole cleaning chain runs in one stage without a shuffle, and the day filter and
column pruning reach the Parquet scan.

The taxi layouts (yellow, green) run: normalise times, keep one day if asked, fill defaults,
conform types, add date keys, floor negative fare and total, keep fares in range, add the trip
duration and drop trips whose duration is not positive. The order is part of the meaning:
filling and flooring come before the range filter, so NULL and negative fares survive as 0.
The for-hire layouts only get normalised times, date keys and the optional day filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

from tripdq.functions.timestamps import (
    as_wall_clock,
    date_key_columns,
    day_range,
    duration_minutes,
    parse_day,
)
from tripdq.functions.values import conformed_columns, floored
from tripdq.sources.layouts import FHV, FHVH, GREEN, YELLOW, Layout, detect_layout

DURATION = "trip_duration"


def normalize_timestamps(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Cast ``cols`` in place to wall-clock ``TIMESTAMP_NTZ``; unparseable values become NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: as_wall_clock(c, types[c]) for c in cols})


def conform_types(df: DataFrame, layout: Layout) -> DataFrame:
    """Cast the batch's declared columns to the published types, keeping the batch's order."""
    return df.select(*conformed_columns(df, layout.declared_schema, keep_extra=True))


def add_date_keys(df: DataFrame, ts: str) -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` of ``ts``; NULL times give NULL keys."""
    return df.withColumns(date_key_columns(ts))


def as_day(day) -> dt.date | None:
    """Accept a date, a ``(year, month, day)`` tuple of numbers or strings, or None."""
    if day is None or isinstance(day, dt.date):
        return day
    return parse_day(*day)


def filter_day(df: DataFrame, ts: str, day) -> DataFrame:
    """Keep rows whose ``ts`` falls on ``day``; with no day (or any empty part) keep all rows."""
    day = as_day(day)
    if day is None:
        return df
    return df.where(day_range(ts, day))


def _filled(c: Column, value, data_type) -> Column:
    """NULL, and NaN in floating columns, become ``value``."""
    if isinstance(data_type, (DoubleType, FloatType)):
        c = F.nanvl(c, F.lit(None).cast(data_type))
    return F.coalesce(c, F.lit(value).cast(data_type))


def filled_columns(df: DataFrame, defaults: dict) -> dict[str, Column]:
    """The columns named in ``defaults``, ignoring case, with missing values replaced."""
    wanted = {name.lower(): value for name, value in defaults.items()}
    absent = wanted.keys() - {name.lower() for name in df.columns}
    if absent:
        raise ValueError(f"columns to fill are missing from the batch: {sorted(absent)}")
    return {f.name: _filled(F.col(f.name), wanted[f.name.lower()], f.dataType) for f in df.schema.fields if f.name.lower() in wanted}


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL, and NaN in doubles, with a constant per column. Other columns are untouched.

    Fill before ``conform_types``: a value that does not fit its published type then stays NULL, so
    that rules see it, and is not taken for a missing one.
    """
    return df.withColumns(filled_columns(df, defaults))


def floor_values(df: DataFrame, cols: tuple[str, ...] | list[str], floor: float = 0.0) -> DataFrame:
    """Set values below ``floor`` to ``floor`` in ``cols``; drops no rows and keeps NULL."""
    return df.withColumns({c: floored(c, floor) for c in cols})


def filter_range(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Keep rows with ``low <= col <= high``, both ends included; NULL and NaN are dropped."""
    return df.where(F.col(col).between(F.lit(low), F.lit(high)))


def add_duration(
    df: DataFrame, start: str, end: str, zone: str | None = None, name: str = DURATION
) -> DataFrame:
    """Add the trip duration in minutes, from both times truncated to whole seconds.

    With ``zone``, wall-clock times are read as local times in that zone, so a trip across a
    spring-forward change is an hour shorter than its wall-clock difference.
    """
    return df.withColumn(name, duration_minutes(start, end, zone))


def filter_positive(df: DataFrame, col: str = DURATION) -> DataFrame:
    """Drop rows whose ``col`` is zero, negative or NULL."""
    return df.where(F.col(col) > F.lit(0))


def prepare(df: DataFrame, layout: Layout, day=None, fill: bool = False) -> DataFrame:
    """Normalise times, apply the optional day filter, fill the layout's defaults if asked, conform
    types and add date keys."""
    out = normalize_timestamps(df, (layout.pickup, layout.dropoff))
    out = filter_day(out, layout.pickup, day)
    if fill:
        out = fill_defaults(out, layout.defaults or {})
    out = conform_types(out, layout)
    return add_date_keys(out, layout.pickup)


def cleaned_columns(df: DataFrame, layout: Layout, zone: str | None = None) -> tuple[list[Column], list[Column]]:
    """The cleaning chain as expressions: the output columns, and the predicates rows must pass.

    Each column is normalised, filled, cast to its published type and floored in one
    expression, so the whole chain is one projection and one filter for the optimizer.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    # Names are matched ignoring case, as Spark does; the batch's own spelling is kept.
    declared = {f.name.lower(): f.dataType for f in layout.declared_schema.fields}
    filled = filled_columns(df, layout.defaults or {})
    floors = {c.lower() for c in layout.floor_columns}
    exprs: dict[str, Column] = {}
    for name in df.columns:
        if name in (layout.pickup, layout.dropoff):
            exprs[name] = as_wall_clock(name, types[name]).alias(name)
            continue
        c, key = filled.get(name, F.col(name)), name.lower()
        target = declared.get(key, types[name])
        if target != types[name]:
            c = c.try_cast(target)  # a value that does not fit becomes NULL, so that rules see it
        if key in floors:
            c = F.when(c < F.lit(0.0), F.lit(0.0)).otherwise(c)
        exprs[name] = c.alias(name)
    pickup = as_wall_clock(layout.pickup, types[layout.pickup])
    dropoff = as_wall_clock(layout.dropoff, types[layout.dropoff])
    keys = {
        "year": F.year(pickup).cast("int"),
        "month": F.month(pickup).cast("int"),
        "day": F.dayofmonth(pickup).cast("int"),
    }
    columns = list(exprs.values()) + [c.alias(n) for n, c in keys.items()]
    keep: list[Column] = []
    if layout.defaults is not None:
        keep.append(F.col(layout.fare_column).between(F.lit(layout.fare_range[0]), F.lit(layout.fare_range[1])))
    if layout.with_duration:
        columns.append(duration_minutes(pickup, dropoff, zone).alias(DURATION))
        keep.append(F.col(DURATION) > F.lit(0))
    return columns, keep


def clean_layout(
    df: DataFrame, layout: Layout | None = None, day=None, zone: str | None = None, last: dt.date | None = None
) -> DataFrame:
    """Clean a batch of ``layout`` (detected from the columns when not given).

    ``day`` keeps one pickup day: a date, or ``(year, month, day)`` parts where any empty part
    means no filter. With ``last`` too, all pickup days from ``day`` to ``last`` are kept.
    ``zone`` reads wall-clock times as local time for the duration only.

    The result equals applying the steps above in order, but is built as one day filter on the
    raw pickup column (pushed to the scan), one projection and one row filter.
    """
    layout = layout or detect_layout(df)
    day = as_day(day)
    types = {f.name: f.dataType for f in df.schema.fields}
    source = df
    if day is not None:
        if not isinstance(types[layout.pickup], TimestampNTZType):
            source = normalize_timestamps(df, (layout.pickup,))
        source = source.where(day_range(layout.pickup, day, last))
    columns, keep = cleaned_columns(source, layout, zone)
    out = source.select(*columns)
    for predicate in keep:
        out = out.where(predicate)
    return out


def clean_yellow(df: DataFrame, day=None, zone: str | None = None) -> DataFrame:
    """Clean a yellow taxi batch: every step, with ``Airport_fee`` filled too."""
    return clean_layout(df, YELLOW, day, zone)


def clean_green(df: DataFrame, day=None, zone: str | None = None) -> DataFrame:
    """Clean a green taxi batch on its ``lpep_`` times; vendor, ehail fee and trip type stay unfilled."""
    return clean_layout(df, GREEN, day, zone)


def clean_fhvh(df: DataFrame, day=None) -> DataFrame:
    """Prepare a high-volume for-hire batch: times, date keys and the optional day filter only."""
    return clean_layout(df, FHVH, day)


def clean_fhv(df: DataFrame, day=None) -> DataFrame:
    """Prepare a for-hire batch: times, date keys and the optional day filter only."""
    return clean_layout(df, FHV, day)
