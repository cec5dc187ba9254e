"""Plan shape: filters reach the scan, a suite scans once, reads prune partitions, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tripdq.operators import quality as Q
from tripdq.plans.common import clean_batch
from tripdq.plans import job_queries, quality_queries


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_bounds_reach_the_parquet_scan(spark, tables):
    plan = plan_of(clean_batch(spark, tables, "yellow", dt.date(2024, 5, 1)))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan


def test_cleaning_has_no_shuffle_and_no_python(spark, tables):
    plan = plan_of(clean_batch(spark, tables, "yellow"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_suite_by_day_scans_once_and_reads_only_checked_columns(spark, tables):
    result = Q.evaluate_suite(clean_batch(spark, tables, "yellow"), Q.DEFAULT_SUITE, ("year", "month", "day"))
    plan = plan_of(result)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "EvalPython" not in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fare_amount" in read_schema and "tip_amount" not in read_schema


def test_published_day_read_prunes_partitions(spark, tables):
    df = job_queries.published_day_after_month_job(spark, tables)
    plan = plan_of(df)
    filters = plan.split("PartitionFilters: ")[1].split("\n")[0]
    assert "year" in filters and "= 2024" in filters and "= 14" in filters


MONTH_QUERIES = [
    quality_queries.default_suite_for_month,
    quality_queries.yellow_daily_metrics,
    quality_queries.reporter_share_drift,
]


@pytest.mark.parametrize("query", MONTH_QUERIES, ids=lambda q: q.__name__)
def test_month_bounds_reach_every_scan(spark, tables, query):
    scans = [line for line in plan_of(query(spark, tables)).split("\n") if line.startswith("PushedFilters")]
    assert scans
    for filters in scans:
        assert re.search(r"GreaterThanOrEqual\(\w*pickup_datetime,2024-05-01", filters, re.I), filters
        assert re.search(r"LessThan\(\w*pickup_datetime,2024-06-01", filters, re.I), filters


def test_column_counts_need_no_data(spark, tables):
    assert "Scan parquet" not in plan_of(quality_queries.column_count_by_layout(spark, tables))
