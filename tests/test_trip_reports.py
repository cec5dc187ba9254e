"""Fare consistency and late arrivals on small made-up trips with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripdq.operators.metrics import fare_consistency, late_arrivals
from tripdq.plans.quality_queries import fare_consistency_by_day, late_arrivals_by_day, row_count_by_layout_and_day


def test_fares_are_judged_by_minute_and_by_mile(spark):
    nan = float("nan")
    trips = [
        (1, 10.0, 20.0, 10.0),  # on both lower bounds
        (1, 100.0, 10.0, 2.0),  # on both upper bounds
        (1, 9.0, 20.0, 1.0),  # too cheap per minute
        (1, 60.0, 10.0, 1.0),  # too dear per mile
        (1, 1.0, 100.0, 100.0),  # both
        (1, 1.0, 100.0, 0.0),  # too cheap per minute, unknown per mile
        (1, None, 1.0, 1.0), (1, nan, 1.0, 1.0), (1, 5.0, nan, 2.0), (1, 5.0, -1.0, None),
        (None, 10.0, 10.0, 5.0),
    ]
    df = spark.createDataFrame(trips, "day int, fare double, minutes double, miles double")
    got = fare_consistency(df, F.col("fare"), F.col("minutes"), F.col("miles"), by=["day"])
    assert {tuple(r) for r in got.collect()} == {(1, 10, 3, 2, 4, 5), (None, 1, 0, 0, 0, 0)}


def test_trips_are_late_after_the_first_run_of_their_day(spark):
    day = lambda n, hour=0: dt.datetime(2024, 5, n, hour)
    files = spark.createDataFrame(
        [(day(1).date(), "a", day(2, 1)), (day(1).date(), "a", day(9)), (day(1).date(), "b", day(2, 23)), (day(1).date(), "c", day(3)),
         (None, "a", day(1)), (day(1).date(), None, day(1))],
        "pickup_date date, sender string, received_at timestamp_ntz")
    trips = [(2024, 5, 1, s) for s in ["a", "a", "b", "c", "c", "c", "unknown", None]] + [(2024, 5, 2, "a"), (None, None, None, "a")]
    got = late_arrivals(spark.createDataFrame(trips, "year int, month int, day int, base string"), "base", files)
    assert {tuple(r) for r in got.collect()} == {
        (2024, 5, 1, 8, 3, 2, day(2).date()), (2024, 5, 2, 1, 0, 1, None), (None, None, None, 1, 0, 1, None)}


def test_reports_count_every_cleaned_trip(spark, odd_tables):
    want = {tuple(r) for r in row_count_by_layout_and_day(spark, odd_tables).collect()}
    for report in (fare_consistency_by_day, late_arrivals_by_day):
        got = report(spark, odd_tables).select("layout", "year", "month", "day", "total_rows").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
