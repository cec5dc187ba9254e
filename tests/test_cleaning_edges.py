"""Cleaning and suite semantics on small hand-built trips, each varying one thing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripdq.operators import cleaning as C
from tripdq.operators import quality as Q
from tripdq.operators.cleaning import clean_layout, normalize_timestamps
from tripdq.plans.common import raw_batch
from tripdq.sources.layouts import FHV, FHVH, GREEN, YELLOW, detect_layout, layout_for_columns

YELLOW_STORED = (
    "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE, Airport_fee DOUBLE"
)
T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def trip(**changes):
    """A valid yellow trip of ten minutes, with ``changes`` applied; made up for the test."""
    row = dict(
        VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
        passenger_count=1, trip_distance=2.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=132,
        DOLocationID=48, payment_type=1, fare_amount=12.5, extra=1.0, mta_tax=0.5, tip_amount=2.0,
        tolls_amount=0.0, improvement_surcharge=1.0, total_amount=17.0, congestion_surcharge=2.5,
        Airport_fee=0.0,
    )
    row.update(changes)
    return row


def yellow(spark, *rows):
    cols = [f.split(" ")[0] for f in YELLOW_STORED.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], YELLOW_STORED)


def cleaned(spark, *rows, **kw):
    return clean_layout(yellow(spark, *rows), YELLOW, **kw).collect()


@pytest.mark.parametrize("fare", [None, float("nan"), -5.0, float("-inf")])
def test_missing_or_negative_fare_becomes_zero_and_stays(spark, fare):
    (row,) = cleaned(spark, trip(fare_amount=fare))
    assert row["fare_amount"] == 0.0


def test_fare_at_cap_stays_but_fails_the_rule(spark):
    df = clean_layout(yellow(spark, trip(fare_amount=500000.0)), YELLOW)
    assert df.count() == 1
    fare_rule = Q.evaluate_suite(df, Q.DEFAULT_SUITE).where("rule_type = 'ColumnValues'").first()
    assert fare_rule["outcome"] == "Failed" and fare_rule["reason"] == "violated"


@pytest.mark.parametrize("fare", [500000.01, float("inf")])
def test_fare_above_cap_is_dropped(spark, fare):
    assert cleaned(spark, trip(fare_amount=fare)) == []


def test_only_fare_and_total_are_floored(spark):
    rows = cleaned(spark, trip(total_amount=-5.0, tip_amount=-1.0), trip(total_amount=1e9))
    totals = sorted(r["total_amount"] for r in rows)
    assert totals == [0.0, 1e9]
    assert sorted(r["tip_amount"] for r in rows) == [-1.0, 2.0]


def test_vendor_is_never_filled_and_fails_completeness(spark):
    df = clean_layout(yellow(spark, trip(VendorID=None), trip()), YELLOW)
    assert sorted(r["VendorID"] is None for r in df.collect()) == [False, True]
    check = Q.evaluate_suite(df, Q.DEFAULT_SUITE).where("rule_type = 'IsComplete'").first()
    assert check["outcome"] == "Failed" and check["value"] == 0.5


def test_missing_zone_becomes_zero_and_counts_as_distinct(spark):
    df = clean_layout(yellow(spark, trip(PULocationID=None), trip()), YELLOW)
    assert sorted(r["PULocationID"] for r in df.collect()) == [0, 132]
    zones = Q.evaluate_suite(df, Q.DEFAULT_SUITE).where("rule_type = 'DistinctValuesCount'").first()
    assert zones["value"] == 2.0


def test_published_types_and_text_kept_verbatim(spark):
    (row,) = clean_layout(yellow(spark, trip(store_and_fwd_flag=" Y", passenger_count=None)), YELLOW).collect()
    assert row["store_and_fwd_flag"] == " Y" and row["passenger_count"] == 0.0
    schema = dict(clean_layout(yellow(spark, trip()), YELLOW).dtypes)
    assert schema["passenger_count"] == "double" and schema["RatecodeID"] == "int" and schema["payment_type"] == "int"


@pytest.mark.parametrize(
    "dropoff", [T0, T0 - dt.timedelta(minutes=1), None, T0 + dt.timedelta(microseconds=800000)]
)
def test_non_positive_or_unknown_duration_is_dropped(spark, dropoff):
    assert cleaned(spark, trip(tpep_dropoff_datetime=dropoff)) == []


def test_sub_second_trip_crossing_a_second_is_kept(spark):
    start = dt.datetime(2024, 5, 1, 0, 0, 0, 900000)
    (row,) = cleaned(spark, trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(microseconds=200000)))
    assert math.isclose(row["trip_duration"], 1 / 60)


def test_trip_across_midnight_belongs_to_its_pickup_day(spark):
    start = dt.datetime(2024, 5, 1, 23, 55)
    (row,) = cleaned(spark, trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=15)))
    assert (row["year"], row["month"], row["day"], row["trip_duration"]) == (2024, 5, 1, 15.0)


def test_duration_across_spring_forward(spark):
    start, end = dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10)
    batch = yellow(spark, trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end))
    assert clean_layout(batch, YELLOW).first()["trip_duration"] == 80.0
    assert clean_layout(batch, YELLOW, zone="America/New_York").first()["trip_duration"] == 20.0


def test_day_filter_parts(spark):
    rows = [trip(), trip(tpep_pickup_datetime=T0 + dt.timedelta(days=1), tpep_dropoff_datetime=T0 + dt.timedelta(days=1, minutes=5))]
    assert len(cleaned(spark, *rows, day=("2024", "05", "1"))) == 1
    assert len(cleaned(spark, *rows, day=(2024, 5, 1))) == 1
    assert len(cleaned(spark, *rows, day=("2024", "5", ""))) == 2
    with pytest.raises(ValueError):
        cleaned(spark, *rows, day=("2024", "May", "1"))


def test_green_keeps_ehail_fee_and_trip_type_nulls(spark):
    ddl = GREEN.declared_ddl
    values = dict(
        VendorID=2, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T0 + dt.timedelta(minutes=5),
        store_and_fwd_flag=None, RatecodeID=None, PULocationID=None, DOLocationID=5, passenger_count=None,
        trip_distance=1.0, fare_amount=7.0, extra=None, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
        ehail_fee=None, improvement_surcharge=0.3, total_amount=8.0, payment_type=None, trip_type=None,
        congestion_surcharge=None,
    )
    cols = [f.split(" ")[0] for f in ddl.split(", ")]
    (row,) = clean_layout(spark.createDataFrame([tuple(values[c] for c in cols)], ddl), GREEN).collect()
    assert row["ehail_fee"] is None and row["trip_type"] is None
    assert (row["store_and_fwd_flag"], row["RatecodeID"], row["payment_type"], row["PULocationID"]) == ("N", 1, 1, 0)
    assert "Airport_fee" not in row.asDict()


def test_for_hire_keeps_every_row_and_gets_only_date_keys(spark):
    ddl = FHV.declared_ddl
    rows = [
        ("B1", T0, T0 - dt.timedelta(minutes=3), None, 5, None, "b1 "),
        ("B1", None, T0, 7, None, "1", None),
    ]
    df = clean_layout(spark.createDataFrame(rows, ddl), FHV)
    assert df.columns[-3:] == ["year", "month", "day"] and "trip_duration" not in df.columns
    out = sorted(df.collect(), key=lambda r: r["year"] is None)
    assert (out[0]["year"], out[0]["day"]) == (2024, 1) and out[1]["year"] is None
    assert out[0]["Affiliated_base_number"] == "b1 "
    assert clean_layout(spark.createDataFrame(rows, ddl), FHV, day=dt.date(2024, 5, 1)).count() == 1


def test_layout_detection_order_and_errors(spark):
    assert layout_for_columns(["hvfhs_license_num", "pickup_datetime"]) is FHVH
    assert layout_for_columns(["pickup_datetime", "dropOff_datetime"]) is FHV
    with pytest.raises(ValueError):
        layout_for_columns(["TPEP_PICKUP_DATETIME"])
    with pytest.raises(ValueError):
        detect_layout(spark.createDataFrame([(1,)], "rule_id BIGINT"))


def test_unparseable_times_become_null(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00", "not a time")], "a STRING, b STRING")
    row = normalize_timestamps(df, ("a", "b")).first()
    assert row["a"] == dt.datetime(2024, 5, 1, 10) and row["b"] is None


def test_boundaries_of_row_and_column_counts(spark):
    df = spark.range(100).select(*[F.lit(i).alias(f"c{i}") for i in range(5)])
    out = {r["rule_type"]: r for r in Q.evaluate_suite(df, Q.DEFAULT_SUITE).where("kind = 'rule'").collect()}
    assert out["RowCount"]["outcome"] == "Failed" and out["RowCount"]["value"] == 100.0
    assert out["ColumnCount"]["outcome"] == "Failed" and out["ColumnCount"]["value"] == 5.0


def test_missing_columns_fail_their_rules_only(spark):
    ddl = FHV.declared_ddl
    df = clean_layout(spark.createDataFrame([("B1", T0, T0, None, 1, None, None), ("B2", T0, T0, 3, 1, None, None)], ddl), FHV)
    out = {(r["kind"], r["rule_type"]): r for r in Q.evaluate_suite(df, Q.DEFAULT_SUITE).collect()}
    for key in (("rule", "ColumnValues"), ("rule", "IsComplete")):
        assert (out[key]["value"], out[key]["outcome"], out[key]["reason"]) == (None, "Failed", "missing_column")
    zones = out[("analyzer", "DistinctValuesCount")]
    assert (zones["column_name"], zones["value"], zones["outcome"]) == ("PULocationID", 1.0, None)
    assert out[("rule", "ColumnCount")]["value"] == 10.0


def test_suite_on_no_rows(spark):
    empty = clean_layout(yellow(spark, trip()).limit(0), YELLOW)
    out = {(r["kind"], r["rule_type"]): r for r in Q.evaluate_suite(empty, Q.DEFAULT_SUITE).collect()}
    assert out[("rule", "RowCount")]["outcome"] == "Failed"
    for key in (("rule", "ColumnValues"), ("rule", "IsComplete")):
        assert (out[key]["value"], out[key]["outcome"]) == (None, "Passed")
    assert out[("analyzer", "DistinctValuesCount")]["value"] == 0.0


def test_per_layout_cleaners_equal_the_generic_chain(spark, tables):
    for name, clean, layout in (("yellow", C.clean_yellow, YELLOW), ("fhv", C.clean_fhv, FHV)):
        raw = raw_batch(spark, tables, name)
        assert clean(raw, day=(2024, 5, 3)).exceptAll(clean_layout(raw, layout, dt.date(2024, 5, 3))).count() == 0


def test_rule_document_carries_names_and_descriptions(spark):
    df = clean_layout(yellow(spark, trip(), trip(fare_amount=150.0)), YELLOW)
    out = {r["rule_type"] + r["kind"]: r for r in Q.evaluate_named_suite(df, Q.STRICT_SPEC).collect()}
    fare = out["ColumnValuesrule"]
    assert (fare["rule_name"], fare["description"], fare["value"]) == ("FareAmountRule", "Fare amount between 1 and 100", 0.5)
    assert out["RowCountrule"]["rule_name"] == "RowCountRule" and out["RowCountrule"]["outcome"] == "Failed"
    assert out["RowCountanalyzer"]["rule_name"] is None


def test_cleaning_does_not_depend_on_the_session_time_zone(spark, tables):
    clean = clean_layout(raw_batch(spark, tables, "yellow"), YELLOW, day=(2024, 5, 1))
    utc = sorted(map(tuple, clean.collect()), key=repr)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = sorted(map(tuple, clean_layout(raw_batch(spark, tables, "yellow"), YELLOW, day=(2024, 5, 1)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == utc


def test_values_that_do_not_fit_are_never_replaced_by_defaults(spark):
    rows = clean_layout(yellow(spark, trip(payment_type=3_000_000_000), trip(payment_type=None), trip(payment_type=2))).collect()
    assert [r["payment_type"] for r in rows] == [None, YELLOW.defaults["payment_type"], 2]


def test_column_names_match_ignoring_case(spark):
    batch = yellow(spark, trip(Airport_fee=None)).withColumnRenamed("Airport_fee", "airport_fee")
    row = clean_layout(batch).first()
    assert row["airport_fee"] == YELLOW.defaults["Airport_fee"]


def test_a_rule_set_without_a_layout_is_an_error():
    from tripdq.plans.quality_queries import layout_of_ruleset

    with pytest.raises(ValueError, match="bikes_basic"):
        layout_of_ruleset("bikes_basic")


def test_steps_and_whole_cleaning_treat_odd_values_alike(spark, odd_tables):
    # Values made up for this test: too large for INT, missing, and NaN.
    changed = {"payment_type": "IF(VendorID = 1, 3000000000, payment_type)", "RatecodeID": "IF(VendorID = 2, NULL, -5000000000)", "fare_amount": "IF(VendorID = 1, DOUBLE('NaN'), fare_amount)"}
    batch = raw_batch(spark, odd_tables, "yellow").withColumns({c: F.expr(e) for c, e in changed.items()}).withColumnRenamed("Airport_fee", "AIRPORT_FEE")
    steps = C.floor_values(C.prepare(batch, YELLOW, fill=True), YELLOW.floor_columns)
    steps = C.filter_positive(C.add_duration(C.filter_range(steps, "fare_amount", *YELLOW.fare_range), YELLOW.pickup, YELLOW.dropoff))
    whole = C.clean_layout(batch, YELLOW)
    assert steps.schema.simpleString() == whole.schema.simpleString()
    assert steps.exceptAll(whole).isEmpty() and whole.exceptAll(steps).isEmpty()
    assert whole.where("VendorID = 1").select("payment_type", "fare_amount").distinct().collect() == [(None, 0.0)]
    assert whole.where("VendorID = 2").select("RatecodeID").distinct().collect() == [(1,)]
