"""Incremental runs over files that arrive in stages; the end state equals the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripdq.operators import quality as Q
from tripdq.plans import streaming_queries
from tripdq.plans.common import clean_batch, raw_batch
from tripdq.session import fresh_folder
from tripdq.sources.layouts import DATE_KEYS, YELLOW
from tripdq.streaming import incremental as S


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def arriving(spark, tables):
    """The yellow batch split by the test into three parts, each part becoming files of its own folder."""
    raw = raw_batch(spark, tables, "yellow")
    landing = fresh_folder(spark, "landing")
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=7)

    def land(i):
        parts[i].write.mode("overwrite").parquet(f"{landing}/part-{i}")

    return landing, raw.schema, land


def test_ingest_resumes_without_loss_or_duplicates(spark, tables, arriving):
    landing, schema, land = arriving
    root = fresh_folder(spark, "ingest")
    sink, ck = f"{root}/sink", f"{root}/checkpoint"
    land(0)
    S.ingest_incremental(spark, f"{landing}/*", YELLOW, schema, sink, ck, max_files_per_trigger=1)
    land(1)
    land(2)
    cleaned = S.ingest_incremental(spark, f"{landing}/*", YELLOW, schema, sink, ck, max_files_per_trigger=2)
    S.ingest_incremental(spark, f"{landing}/*", YELLOW, schema, sink, ck)
    got = S.read_ingested(spark, sink, cleaned)
    assert rows_of(got) == rows_of(clean_batch(spark, tables, "yellow"))


def test_running_counts_equal_the_batch_counts(spark, tables, arriving):
    landing, schema, land = arriving
    root = fresh_folder(spark, "running")
    log, ck = f"{root}/updates", f"{root}/checkpoint"
    aggregates = {"trips": F.count(F.lit(1))}
    for i in range(3):
        land(i)
        stream = S.clean_stream(S.read_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1), YELLOW)
        S.running_aggregates(stream, list(DATE_KEYS), aggregates, log, ck)
    got = S.latest_state(spark, log, list(DATE_KEYS), ["trips"])
    expected = clean_batch(spark, tables, "yellow").groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("trips"))
    assert rows_of(got) == rows_of(expected)


def test_merged_updates_replace_older_micro_batches(spark):
    root = fresh_folder(spark, "merged")
    landing, log = f"{root}/landing", f"{root}/updates"
    days = [("a", 1), ("b", 1), (None, 1), ("a", 2), ("a", 3), (None, 2), ("c", 1)]
    for i, row in enumerate(days):
        spark.createDataFrame([row], "day string, n int").write.parquet(f"{landing}/{i}")
        stream = S.read_stream(spark, f"{landing}/*", "day string, n int", max_files_per_trigger=1)
        S.running_aggregates(stream, ["day"], {"total": F.sum("n")}, log, f"{root}/checkpoint", merge_after=2)
        if i == 3:  # a replay of a merged micro-batch and a merge that was cut off change nothing
            spark.createDataFrame([("b", 1)], "day string, total long").write.parquet(f"{log}/batch_id=1/attempt=replay")
            cut_off = spark.createDataFrame([("a", 99, 99, "x")], "day string, total long, batch_id long, attempt string")
            cut_off.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/_states/{99:012d}-x")
    got = S.latest_state(spark, log, ["day"], ["total"])
    assert rows_of(got) == rows_of(spark.createDataFrame([("a", 6), ("b", 1), (None, 3), ("c", 1)], got.schema))
    folders = {f.split("/updates/")[1].split("/")[0] for f in got.inputFiles()}
    assert "_states" in folders and len(folders) <= 3


def test_running_suite_equals_batch_suite_without_distinct(spark, tables, arriving):
    landing, schema, land = arriving
    root = fresh_folder(spark, "suite")
    log, ck = f"{root}/updates", f"{root}/checkpoint"
    for i in range(3):
        land(i)
        stream = S.clean_stream(S.read_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1), YELLOW)
        S.running_suite(stream, Q.DEFAULT_SUITE, list(DATE_KEYS), log, ck)
    keys = [*DATE_KEYS, "kind", "rule_type"]
    got = S.latest_state(spark, log, keys, ["column_name", "value", "outcome", "reason"])
    batch = Q.evaluate_suite(clean_batch(spark, tables, "yellow"), Q.DEFAULT_SUITE, DATE_KEYS)
    expected = batch.where(F.col("rule_type") != "DistinctValuesCount").select(*got.columns)
    assert rows_of(got) == rows_of(expected)


def test_recompute_touches_only_days_of_new_files(spark, tables):
    raw = raw_batch(spark, tables, "yellow")
    pickup = F.col(YELLOW.pickup)
    early = raw.where(F.dayofmonth(pickup) <= 10)
    late = raw.where(~F.coalesce(F.dayofmonth(pickup) <= 10, F.lit(False)))
    landing = fresh_folder(spark, "landing")
    root = fresh_folder(spark, "recompute")
    sink, results = f"{root}/sink", f"{root}/results"
    early.write.parquet(f"{landing}/early")

    def ingest():
        return S.ingest_incremental(spark, f"{landing}/*", YELLOW, raw.schema, sink, f"{root}/ingest-ck")

    def run():
        S.recompute_touched_days(spark, ingest(), sink, results, f"{root}/recompute-ck")

    def files():
        rows = spark.read.parquet(results).where("month = 5 AND day <= 10").select(F.input_file_name())
        return {r[0] for r in rows.collect()}

    run()
    untouched = files()
    first = spark.read.parquet(results)
    first_days = {tuple(r) for r in first.select(*DATE_KEYS).distinct().collect()}
    late.write.parquet(f"{landing}/late")
    ingest()  # arrives and is ingested before the next recompute starts
    run()
    assert untouched and files() == untouched
    final = spark.read.parquet(results).select(*DATE_KEYS, *Q.CORE_COLUMNS)
    expected = Q.evaluate_suite(clean_batch(spark, tables, "yellow"), Q.DEFAULT_SUITE, DATE_KEYS)
    assert rows_of(final) == rows_of(expected.select(*final.columns))
    assert first_days and all(d[2] is not None and d[2] <= 10 for d in first_days if d[0] == 2024 and d[1] == 5)


def test_streams_a_table_stored_as_a_folder(spark, tables):
    folder_tables = fresh_folder(spark, "folder-tables")
    raw_batch(spark, tables, "yellow").repartition(3).write.parquet(f"{folder_tables}/yellow_trips.parquet")
    got = streaming_queries.yellow_incremental_ingest(spark, folder_tables)
    assert rows_of(got) == rows_of(clean_batch(spark, tables, "yellow"))


def test_running_counts_of_an_empty_landing_folder_are_empty(spark, tables):
    landing = fresh_folder(spark, "empty-landing")
    root = fresh_folder(spark, "empty-running")
    raw_batch(spark, tables, "yellow").limit(0).write.parquet(f"{landing}/none")
    schema = raw_batch(spark, tables, "yellow").schema
    stream = S.clean_stream(S.read_stream(spark, f"{landing}/*", schema), YELLOW)
    logged = S.running_aggregates(stream, list(DATE_KEYS), {"trips": F.count(F.lit(1))}, f"{root}/log", f"{root}/ck")
    got = S.latest_state(spark, f"{root}/log", list(DATE_KEYS), ["trips"], logged)
    assert got.count() == 0 and got.columns == [*DATE_KEYS, "trips"]


def test_files_of_a_day_do_not_grow_with_tasks(spark, tables):
    landing, root = fresh_folder(spark, "many-files"), fresh_folder(spark, "few-files")
    raw = raw_batch(spark, tables, "yellow").where(F.dayofmonth(YELLOW.pickup) <= 3)
    raw.repartition(12).write.parquet(f"{landing}/batch")
    schema = S.ingest_incremental(spark, f"{landing}/*", YELLOW, raw.schema, f"{root}/sink", f"{root}/ck")
    files = S.read_ingested(spark, f"{root}/sink", schema).select(*DATE_KEYS, F.input_file_name()).distinct()
    assert files.count() == files.select(*DATE_KEYS).distinct().count()
