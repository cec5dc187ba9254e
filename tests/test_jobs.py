"""The batch job: reruns, rejected arguments, write modes and schema evolution."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.plans.common import batch_path, clean_batch, raw_batch
from tripdq.plans.job import anomalies_of_runs, in_pickup_order, main, run_from_arguments, run_job
from tripdq.session import fresh_database, fresh_folder
from tripdq.sources import tables as T
from tripdq.sources.layouts import GREEN, YELLOW

MAY1, MAY2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def workspace(spark):
    root = fresh_folder(spark, "test-job")
    return root, fresh_database(spark, root)


def test_rerun_of_a_day_replaces_only_that_day(spark, tables, workspace):
    root, db = workspace
    source = batch_path(tables, "yellow")
    run_job(spark, source, root, db, day=MAY2)
    first = run_job(spark, source, root, db, day=MAY1)
    may2_before = rows_of(T.read_published(spark, first.table, MAY2))
    again = run_job(spark, source, root, db, day=MAY1)
    assert again.rows_published == first.rows_published
    published = T.read_published(spark, first.table, MAY1)
    expected = clean_batch(spark, tables, "yellow", MAY1).select(*published.columns)
    assert rows_of(published) == rows_of(expected)
    assert rows_of(T.read_published(spark, first.table, MAY2)) == may2_before
    snapshot = spark.read.parquet(again.snapshot).select(*published.columns)
    assert rows_of(snapshot) == rows_of(expected)


def test_results_are_published_even_when_rules_fail(spark, tables, workspace):
    root, db = workspace
    report = run_job(spark, batch_path(tables, "green"), root, db, day=dt.date(2024, 5, 9))
    assert report.rules_failed >= 1 and report.rows_published > 0
    runs = spark.read.parquet(report.results_path).where(F.col("run_id") == report.run_id)
    assert runs.count() == 6


def test_rejected_arguments_write_nothing(spark, tables, workspace):
    root, db = workspace
    with pytest.raises(ValueError):
        run_from_arguments(spark, {"PREFIX": "", "YEAR": "2024", "MONTH": "5", "DAY": "1"}, root, db)
    with pytest.raises(ValueError):
        run_job(spark, batch_path(tables, "green"), root, db, table="yellow_tripdata", day=MAY1)
    with pytest.raises(ValueError):
        run_job(spark, batch_path(tables, "yellow"), root, db)
    with pytest.raises(ValueError):
        run_job(spark, f"{tables}/dq_rules.parquet", root, db, day=MAY1)
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 0


def test_command_line_creates_its_database_only_for_accepted_arguments(spark, tables, tmp_path):
    root, database = tmp_path / "out", f"trips_{tmp_path.name.replace('-', '_')}"
    given = ["--PREFIX", batch_path(tables, "green"), "--ROOT", str(root), "--DATABASE", database, "--YEAR", "2024", "--MONTH", "05"]
    with pytest.raises(ValueError, match="yellow"):
        main([*given, "--DAY", "1", "--TABLE_NAME", "yellow_tripdata"])
    with pytest.raises(ValueError, match="write mode"):
        main(given)
    assert not root.exists() and not spark.catalog.databaseExists(database)
    report = main([*given, "--DAY", "1"])
    assert spark.table(report.table).count() == report.rows_published > 0


def test_empty_batch_replaces_nothing(spark, tables, workspace):
    root, db = workspace
    table = f"{db}.yellow_tripdata"
    T.create_trip_table(spark, YELLOW, table, f"{root}/tables/yellow_tripdata")
    day = clean_batch(spark, tables, "yellow", MAY1)
    T.write_partitioned(spark, day, table)
    before = rows_of(spark.table(table))
    T.write_partitioned(spark, day.limit(0), table)
    assert rows_of(spark.table(table)) == before


def test_month_run_publishes_unknown_pickups_under_null_keys(spark, tables, workspace):
    root, db = workspace
    report = run_job(spark, batch_path(tables, "fhv"), root, db, mode=T.REPLACE_DAYS)
    table = spark.table(report.table)
    expected = clean_batch(spark, tables, "fhv").where(F.col("pickup_datetime").isNull()).count()
    assert table.where(F.col("year").isNull()).count() == expected
    rerun = run_job(spark, batch_path(tables, "fhv"), root, db, mode=T.REPLACE_DAYS)
    assert spark.table(rerun.table).count() == clean_batch(spark, tables, "fhv").count()


def test_new_columns_are_added_and_old_rows_read_null(spark, tables, workspace):
    root, db = workspace
    table = f"{db}.yellow_tripdata"
    T.create_trip_table(spark, YELLOW, table, f"{root}/tables/yellow_tripdata")
    old = clean_batch(spark, tables, "yellow", MAY2).drop("trip_duration")
    T.write_partitioned(spark, old, table)
    T.write_partitioned(spark, clean_batch(spark, tables, "yellow", MAY1), table)
    df = spark.table(table)
    assert "trip_duration" in df.columns
    assert df.where((F.col("day") == 2) & F.col("trip_duration").isNotNull()).count() == 0
    assert df.where((F.col("day") == 1) & F.col("trip_duration").isNull()).count() == 0


def test_day_without_trips_publishes_nothing_and_fails_row_count(spark, tables, workspace):
    root, db = workspace
    report = run_job(spark, batch_path(tables, "yellow"), root, db, day=dt.date(2024, 7, 4))
    assert report.rows_published == 0 and report.rules_failed == 1
    assert spark.table(report.table).count() == 0


def test_a_dominant_day_is_written_by_several_tasks(spark, tables, workspace):
    root, db = workspace
    table = f"{db}.yellow_tripdata"
    T.create_trip_table(spark, YELLOW, table, f"{root}/tables/yellow_tripdata")
    day = clean_batch(spark, tables, "yellow", MAY1)
    # The test repeats one day's rows so that it dominates the batch.
    hot = day.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("copy")
    batch = hot.unionByName(clean_batch(spark, tables, "yellow", MAY2)).repartition(16)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        T.write_partitioned(spark, batch, table)
    finally:
        spark.conf.set(key, before)
    files = spark.table(table).where("day = 1").select(F.input_file_name()).distinct().count()
    assert files > 1
    assert spark.table(table).where("day = 1").count() == 40 * day.count()


def test_every_run_keeps_its_own_results(spark, tables, workspace):
    root, db = workspace
    for name in ("yellow", "green", "fhvh", "fhv"):
        report = run_job(spark, batch_path(tables, name), root, db, day=MAY1)
    runs = spark.read.parquet(report.results_path)
    assert runs.groupBy("layout").count().count() == 4 and runs.count() == 24
    # The same rows as another month's file.
    spark.read.parquet(batch_path(tables, "fhv")).write.parquet(f"{root}/fhv-june.parquet")
    for source in (batch_path(tables, "fhv"), f"{root}/fhv-june.parquet", f"{root}/fhv-june.parquet"):
        run_job(spark, source, root, db, mode=T.REPLACE_DAYS)
    assert spark.read.parquet(report.results_path).count() == 36


def test_a_table_of_another_layout_is_never_written(spark, tables, workspace):
    root, db = workspace
    report = run_job(spark, batch_path(tables, "yellow"), root, db, table="trips", day=MAY1)
    before = spark.table(report.table).count()
    for table in ("trips", f"{db}.TRIPS", "YELLOW_TRIPDATA"):
        with pytest.raises(ValueError, match="yellow"):
            run_job(spark, batch_path(tables, "green"), root, db, table=table, day=MAY1)
    assert spark.table(report.table).count() == before
    assert spark.read.parquet(report.results_path).count() == 6


def shifted(df, layout, days):
    """The trips of ``df`` moved by ``days`` days."""
    later = {c: F.col(c) + F.expr(f"INTERVAL '{days}' DAY") for c in (layout.pickup, layout.dropoff)}
    return df.withColumns(later)


def test_month_run_leaves_days_that_it_lacks(spark, tables, workspace):
    root, db = workspace
    source = batch_path(tables, "yellow")
    # Trips made up for this test: those of May 1, moved to a year that the batch lacks.
    moved = shifted(raw_batch(spark, tables, "yellow").where(F.to_date(YELLOW.pickup) == MAY1), YELLOW, 366)
    moved.write.parquet(f"{root}/moved")
    other = dt.date(2025, 5, 2)
    run_job(spark, f"{root}/moved", root, db, day=other)
    report = run_job(spark, source, root, db, day=None, mode=T.REPLACE_DAYS)
    kept = T.read_published(spark, report.table, other).count()
    assert kept == clean_batch(spark, tables, "yellow", MAY1).count() > 0
    assert spark.table(report.table).count() == kept + clean_batch(spark, tables, "yellow").count()


def test_a_planted_day_is_the_only_anomaly_of_the_job_runs(spark, tables, workspace):
    root, db = workspace
    # Made up for this test: four equal days of trips, but yellow's last day comes three times.
    for layout, last_copies in ((YELLOW, 3), (GREEN, 1)):
        day = raw_batch(spark, tables, layout.name).where(F.to_date(layout.pickup) == MAY1)
        moved = [shifted(day, layout, i) for i in (0, 1, 2, *[3] * last_copies)]
        reduce(DataFrame.unionByName, moved).write.parquet(f"{root}/{layout.name}")
        for i in range(4):
            run_job(spark, f"{root}/{layout.name}", root, db, day=MAY1 + dt.timedelta(days=i))
    judged = anomalies_of_runs(spark, root, min_history=3).cache()
    flagged = judged.where("is_anomaly").select("layout", "metric", "batch_date").collect()
    assert [tuple(r) for r in flagged] == [("yellow", "row_count", dt.date(2024, 5, 4))]
    assert judged.where("layout = 'green' AND is_anomaly = false").count() > 0


def test_batch_in_pickup_order_keeps_its_rows(spark, tables, workspace):
    source = batch_path(tables, "yellow")
    ordered = in_pickup_order(spark, source, workspace[0])
    assert spark.read.parquet(ordered).schema == spark.read.parquet(source).schema
    assert rows_of(spark.read.parquet(ordered)) == rows_of(spark.read.parquet(source))
    for file in spark.read.parquet(ordered).inputFiles():
        times = [t for (t,) in spark.read.parquet(file).select(YELLOW.pickup).collect() if t]
        assert times == sorted(times)
