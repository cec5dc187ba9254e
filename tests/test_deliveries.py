"""Taking in delivered files: files sent again, runs repeated or stopped. Files are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tripdq.plans import deliveries as D
from tripdq.session import fresh_folder

DAY = lambda n: dt.date(2024, 5, n)
AT = lambda n, hour=3: dt.datetime(2024, 5, n, hour)


@pytest.fixture
def deliveries(spark):
    # Sender a's file for May 1 comes three times, twice in one run; sender b's comes late.
    files = [(1, "fhv", DAY(1), "a", AT(2, 5)), (2, "fhv", DAY(1), "a", AT(2, 4)), (3, "fhv", DAY(1), "a", AT(4)),
             (4, "fhv", DAY(1), "b", AT(4)), (5, "fhv", DAY(2), "a", AT(3)), (6, "fhv", DAY(2), None, AT(3))]
    log = spark.createDataFrame(files, "file_id long, layout string, pickup_date date, sender string, received_at timestamp_ntz")
    copies = {1: 10, 2: 10, 3: 10, 4: 5, 5: 7}
    trips = [(AT(f[2].day, 12), f[0], f[4].date()) for f in files for _ in range(copies.get(f[0], 0))]
    return log, {"fhv": spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, file_id long, received_on date")}


def arrived(spark, store):
    return sorted(tuple(r)[1:] for r in D.arrived_trips(spark, store, {"fhv": "pickup_datetime"}).collect())


def test_a_file_sent_again_adds_nothing(spark, deliveries):
    store = fresh_folder(spark, "store")
    for day in (2, 3, 4):
        D.take_in_files(*deliveries, store, DAY(day))
    want = [(DAY(2), DAY(1), 10), (DAY(3), DAY(2), 7), (DAY(4), DAY(1), 5)]
    assert arrived(spark, store) == want
    for day in (3, 2, 4, 4):
        D.take_in_files(*deliveries, store, DAY(day))
    assert arrived(spark, store) == want


def test_a_stopped_run_is_made_up_for(spark, deliveries):
    store = fresh_folder(spark, "store")
    log, delivered = deliveries
    D.take_in_files(log, delivered, store, DAY(2))
    with pytest.raises(AttributeError):  # stops after the trips of one layout are written
        D.take_in_files(log, delivered | {"green": {}}, store, DAY(4))
    for day in (3, 4):
        D.take_in_files(log, delivered, store, DAY(day))
    assert arrived(spark, store) == [(DAY(2), DAY(1), 10), (DAY(3), DAY(2), 7), (DAY(4), DAY(1), 5)]


def test_late_trips_revise_a_verdict(spark):
    days = [("fhv", DAY(d + 1), DAY(d), 100 + d % 2) for d in range(1, 9)] + [("fhv", DAY(10), DAY(9), 20), ("fhv", DAY(12), DAY(9), 80)]
    came = spark.createDataFrame(days, "layout string, run_date date, batch_date date, trips long")
    runs = spark.createDataFrame([(DAY(d),) for d in (1, 9, 10, 11, 12)], "run_date date")
    rows = D.volume_verdicts(came, runs, DAY(1), DAY(9), ("fhv", "green")).collect()
    assert len(rows) == 2 * (8 + 9 + 9 + 9)
    ninth = [(r["run_date"].day, r["value"], r["is_anomaly"], r["revised"]) for r in sorted(rows) if (r["layout"], r["batch_date"]) == ("fhv", DAY(9))]
    assert ninth == [(10, 20, True, False), (11, 20, True, False), (12, 100, False, True)]
    assert all(r["value"] == 0 and not r["revised"] for r in rows if r["layout"] == "green")
