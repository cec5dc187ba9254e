"""One table for all layouts, and publishing only passing trips, against plain computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripdq.plans import publishing as P
from tripdq.plans.common import LAYOUT_NAMES, clean_batch
from tripdq.plans.job_queries import trips_accounted_for, unified_table
from tripdq.session import fresh_database, fresh_folder
from tripdq.sources.layouts import DATE_KEYS, GREEN, YELLOW, layout_named
from tripdq.sources.scan import read_table


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(params=["sf0.001", "odd"])
def some_tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_all_layouts_share_one_table(spark, some_tables):
    got = unified_table(spark, some_tables).toPandas()
    boroughs = {r["zone_id"]: r["borough"] for r in read_table(spark, some_tables, "taxi_zones").collect()}
    assert len(got) == sum(clean_batch(spark, some_tables, n).count() for n in LAYOUT_NAMES)
    for end in ("pickup", "dropoff"):
        want = [boroughs.get(None if z != z else z) for z in got[f"{end}_zone"]]
        assert [None if b != b else b for b in got[f"{end}_borough"]] == want
    yellow = got[got.layout == "yellow"]
    clean = clean_batch(spark, some_tables, "yellow").toPandas()
    assert sorted(yellow.minutes.round(6)) == sorted(clean.trip_duration.round(6))
    assert sorted(yellow.fare) == sorted(clean.fare_amount)
    assert got[got.layout == "fhv"][["miles", "fare", "tip"]].isna().all(axis=None)


def test_publishing_a_layout_again_replaces_only_its_rows(spark, some_tables):
    root = fresh_folder(spark, "unified-test")
    table, zones = f"{fresh_database(spark, root)}.trips", read_table(spark, some_tables, "taxi_zones")
    P.create_unified_table(spark, table, f"{root}/trips")
    publish = lambda layout, clean: P.publish_unified(spark, clean, layout, zones, table)
    yellow, green = (clean_batch(spark, some_tables, n) for n in ("yellow", "green"))
    publish(YELLOW, yellow)
    publish(GREEN, green)
    before = rows_of(spark.table(table))
    publish(GREEN, green)
    assert rows_of(spark.table(table)) == before
    publish(GREEN, green.where("day = 9"))
    after = spark.table(table).groupBy("layout").count().collect()
    assert dict(map(tuple, after)) == {k: v for k, v in {"yellow": yellow.count(), "green": green.where("day = 9").count()}.items() if v}


def test_every_trip_is_accounted_for(spark, some_tables):
    listed = {r["zone_id"] for r in read_table(spark, some_tables, "taxi_zones").collect()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in trips_accounted_for(spark, some_tables).collect()}
    want = {}
    for name in LAYOUT_NAMES:
        for r in clean_batch(spark, some_tables, name).toLocalIterator():
            r = {k.lower(): v for k, v in r.asDict().items()}
            fare = r.get("fare_amount", 1.0)
            bad = [fare is None or not 0 <= fare <= 400_000, r.get("vendorid", 1) is None, any(r[z] and r[z] not in listed for z in ("pulocationid", "dolocationid"))]
            day = want.setdefault((name, *[r[k] for k in DATE_KEYS]), [0] * 5)
            for i, add in enumerate([True, *bad, any(bad)]):
                day[i] += add
    assert got == {k: (*v, *((v[0] - v[4], 0) if v[0] - v[4] <= 100 else (0, v[0] - v[4]))) for k, v in want.items()}


def test_a_day_moves_between_places_on_a_rerun(spark, some_tables):
    root = fresh_folder(spark, "passing-test")
    db, zones = fresh_database(spark, root), read_table(spark, some_tables, "taxi_zones")
    good = clean_batch(spark, some_tables, "green").where("VendorID IS NOT NULL AND fare_amount <= 400000").limit(3).withColumns({"PULocationID": F.lit(5), "DOLocationID": F.lit(0)})
    day = lambda d: {"year": F.lit(2024), "month": F.lit(5), "day": F.lit(d).cast("int")}
    copies = lambda n: good.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("n")
    batch = copies(101).withColumns(day(1)).union(copies(100).withColumns(day(2))).union(copies(2).withColumns(day(None)))
    bad = copies(4).withColumns({"VendorID": F.lit(None).cast("int"), "DOLocationID": F.lit(999)}).withColumns(day(1))

    def publish(clean):
        report = P.publish_passing(spark, clean, GREEN, zones, db, root)
        places = {}
        for place in ("tripdata", "quarantine", "held"):
            places[place] = {r["day"]: r["count"] for r in spark.table(f"{db}.green_{place}").groupBy("day").count().collect()}
        return {r["day"]: tuple(r)[3:] for r in report.collect()}, places

    first = publish(batch.union(bad))
    assert first == ({1: (105, 0, 4, 4, 4, 0, 101), 2: (100, 0, 0, 0, 0, 100, 0), None: (2, 0, 0, 0, 0, 2, 0)},
                     {"tripdata": {1: 101}, "quarantine": {1: 4}, "held": {2: 100, None: 2}})
    reasons = spark.table(f"{db}.green_quarantine").select("broken_rules", "trip_duration").first()
    assert reasons["broken_rules"] == ["bad_vendor", "bad_zone"] and reasons["trip_duration"] > 0
    assert publish(batch.union(bad)) == first
    # Day 1 shrinks and loses its bad trips, day 2 grows; the day without a date is not in this batch.
    _, places = publish(copies(7).withColumns(day(1)).union(copies(150).withColumns(day(2))))
    assert places == {"tripdata": {2: 150}, "quarantine": {}, "held": {1: 7, None: 2}}
    publish(copies(101).withColumns(day(None)))
    assert spark.table(f"{db}.green_held").where("day IS NULL").count() == 0


def test_an_empty_batch_changes_nothing(spark, tables):
    root = fresh_folder(spark, "empty-test")
    clean = clean_batch(spark, tables, "fhv").where("false")
    assert P.publish_passing(spark, clean, layout_named("fhv"), read_table(spark, tables, "taxi_zones"), fresh_database(spark, root), root).count() == 0
