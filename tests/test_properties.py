"""Properties of cleaning and suites, and cleaning checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripdq.operators import quality as Q
from tripdq.operators.cleaning import DURATION, clean_layout
from tripdq.plans.common import clean_batch, raw_batch
from tripdq.sources.layouts import DATE_KEYS, YELLOW, YELLOW_DEFAULTS
from tests.test_cleaning_edges import YELLOW_STORED, trip, yellow


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_is_idempotent_and_adds_no_rows(spark, tables):
    raw = raw_batch(spark, tables, "yellow")
    once = clean_batch(spark, tables, "yellow")
    twice = clean_layout(once.drop(*DATE_KEYS, DURATION), YELLOW)
    assert once.count() <= raw.count()
    assert rows_of(twice.select(*once.columns)) == rows_of(once)


def test_per_day_counts_add_up_to_the_batch(spark, tables):
    clean = clean_batch(spark, tables, "yellow")
    per_day = clean.groupBy(*DATE_KEYS).count().agg(F.sum("count")).first()[0]
    assert per_day == clean.count()


def test_grouped_suite_equals_the_suite_of_each_day(spark, tables):
    by_day = Q.evaluate_suite(clean_batch(spark, tables, "yellow"), Q.DEFAULT_SUITE, DATE_KEYS)
    for day in (dt.date(2024, 5, 1), dt.date(2024, 5, 14), dt.date(2024, 5, 27)):
        alone = Q.evaluate_suite(clean_batch(spark, tables, "yellow", day), Q.DEFAULT_SUITE, DATE_KEYS)
        grouped = by_day.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
        assert rows_of(alone) == rows_of(grouped)


def _clean_by_hand(row: dict) -> dict | None:
    """Plain-Python cleaning of one yellow trip, following the documented steps in order."""
    out = dict(row)
    for col, default in YELLOW_DEFAULTS.items():
        v = out[col]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out[col] = default
    for col in ("passenger_count",):
        out[col] = float(out[col])
    for col in ("fare_amount", "total_amount"):
        if out[col] < 0:
            out[col] = 0.0
    if not (0 <= out["fare_amount"] <= 500000):
        return None
    start, end = out["tpep_pickup_datetime"], out["tpep_dropoff_datetime"]
    if start is None or end is None:
        return None

    def seconds(t):
        return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds())

    out[DURATION] = (seconds(end) - seconds(start)) / 60
    if out[DURATION] <= 0:
        return None
    out.update(year=start.year, month=start.month, day=start.day)
    return out


# Made-up trips for the test: fares, totals, passengers and times drawn around the edge cases.
fares = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 500000.0, 500000.01, 400000.0]),
    st.floats(min_value=-1000, max_value=600000, allow_nan=False),
)
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2024, 4, 30, 23), max_value=dt.datetime(2024, 5, 2, 1)),
)
trips = st.builds(
    lambda fare, total, riders, start, end, zone: trip(
        fare_amount=fare, total_amount=total, passenger_count=riders,
        tpep_pickup_datetime=start, tpep_dropoff_datetime=end, PULocationID=zone,
    ),
    fares, fares, st.one_of(st.none(), st.integers(0, 6)), times, times, st.one_of(st.none(), st.integers(1, 265)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(trips, min_size=1, max_size=25))
def test_cleaning_matches_a_plain_python_cleaner(spark, batch):
    got = clean_layout(yellow(spark, *batch), YELLOW).collect()
    expected = [r for r in (_clean_by_hand(row) for row in batch) if r is not None]
    assert len(got) == len(expected)
    cols = [f.split(" ")[0] for f in YELLOW_STORED.split(", ")] + list(DATE_KEYS) + [DURATION]

    def key(r):
        return tuple(repr(r[c]) for c in cols)

    for g, e in zip(sorted((r.asDict() for r in got), key=key), sorted(expected, key=key)):
        for c in cols:
            a, b = g[c], e[c]
            if isinstance(b, float) and not math.isinf(b):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), c
            else:
                assert a == b, c
