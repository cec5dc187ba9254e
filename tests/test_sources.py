"""Small source helpers: locations, table names and day parts."""

from __future__ import annotations

import datetime as dt

import pytest

from tripdq.functions.timestamps import parse_day
from tripdq.plans.common import batch_path, month_days
from tripdq.plans.job import resolve_table
from tripdq.session import fresh_folder
from tripdq.sources.layouts import FHV, FHVH, GREEN, YELLOW
from tripdq.sources.scan import exists, is_folder, stream_location


def test_stream_location_of_a_file_and_of_a_folder(spark, tables):
    path = batch_path(tables, "yellow")
    assert stream_location(spark, path) == (tables, "yellow_trips.parquet")
    folder = fresh_folder(spark, "as-folder")
    spark.range(3).write.parquet(folder)
    assert is_folder(spark, folder) and stream_location(spark, folder) == (folder, None)
    assert exists(spark, folder) and not exists(spark, f"{folder}-missing")


def test_table_names_default_to_the_layout_and_reject_other_layouts():
    assert resolve_table(YELLOW, None) == "yellow_tripdata"
    assert resolve_table(FHVH, "") == "fhvh_tripdata"
    assert resolve_table(GREEN, "db.my_green", "trips") == "db.my_green"
    with pytest.raises(ValueError):
        resolve_table(FHV, "fhvh_tripdata")


def test_day_parts():
    assert parse_day("2024", "05", "9") == dt.date(2024, 5, 9)
    assert parse_day(2024, 5, 9) == dt.date(2024, 5, 9)
    assert parse_day("2024", "", "9") is None and parse_day(None, "5", "9") is None
    with pytest.raises(ValueError):
        parse_day("2024", "13", "1")


def test_month_calendar(spark):
    days = month_days(spark, 2024, 2).collect()
    assert len(days) == 29 and days[-1]["batch_date"] == dt.date(2024, 2, 29)
    assert [len(month_days(spark, 2024, m).collect()) for m in (5, 12)] == [31, 31]
