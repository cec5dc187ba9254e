"""Metric history, anomaly detectors and the rule catalog, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripdq.operators import anomalies as A
from tripdq.operators import history as H
from tripdq.operators.metrics import share_drift
from tripdq.plans import quality_queries, streaming_queries
from tripdq.plans.common import clean_batch
from tripdq.sources.layouts import DATE_KEYS
from tripdq.sources.scan import read_table


def _latest_by_pandas(history: pd.DataFrame) -> pd.DataFrame:
    ordered = history.sort_values(["run_ts", "run_id"])
    return ordered.groupby(["context", "batch_date", "metric"], as_index=False).tail(1)


def _walk(values, lookback=14, min_history=7, k=4.0):
    """Sequential walk: flagged values never enter later baselines."""
    accepted, out = [], []
    for v in values:
        hist = accepted[-lookback:]
        n = len(hist)
        mean = sum(hist) / n if n else None
        std = math.sqrt(sum((x - mean) ** 2 for x in hist) / (n - 1)) if n >= 2 else None
        known = v is not None and not math.isnan(v)
        flag = None if (not known or n < min_history) else abs(v - mean) > k * std
        out.append((n, mean, std, flag))
        if known and flag is not True:
            accepted.append(v)
    return out


def test_excluding_flagged_keeps_an_outlier_out_of_the_baseline(spark):
    # A made-up series: steady values with two outliers.
    values = [10.0] * 8 + [100.0, 10.0, 100.0]
    rows = [("c", "m", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "context STRING, metric STRING, batch_date DATE, value DOUBLE")
    plain = A.detect_anomalies(series, ["context", "metric"]).orderBy("batch_date").collect()
    kept_out = A.detect_anomalies_excluding_flagged(series, ["context", "metric"]).orderBy("batch_date").collect()
    assert plain[8]["is_anomaly"] and kept_out[8]["is_anomaly"]
    assert not plain[10]["is_anomaly"]
    assert kept_out[10]["is_anomaly"]


def test_upsert_is_idempotent_and_a_later_null_wins(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/upsert-{dt.datetime.now():%H%M%S%f}"
    db = f"upsert_{dt.datetime.now():%H%M%S%f}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    table, location = f"{db}.latest", f"{root}/latest"
    H.create_latest_table(spark, table, location)
    # Made-up runs of two feeds.
    schema = "run_id BIGINT, context STRING, layout STRING, batch_date DATE, run_ts TIMESTAMP_NTZ, metric STRING, value DOUBLE"
    d = dt.date(2024, 5, 1)
    first = spark.createDataFrame([(1, "a", "yellow", d, dt.datetime(2024, 5, 2), "row_count", 5.0),
                                   (2, "b", "green", d, dt.datetime(2024, 5, 2), "row_count", 7.0)], schema)
    later = spark.createDataFrame([(3, "a", "yellow", d, dt.datetime(2024, 5, 3), "row_count", None)], schema)
    H.merge_latest(spark, table, location, first)
    H.merge_latest(spark, table, location, later)
    once = sorted(tuple(r) for r in spark.table(table).select("context", "value", "run_id").collect())
    H.merge_latest(spark, table, location, first.unionByName(later))
    twice = sorted(tuple(r) for r in spark.table(table).select("context", "value", "run_id").collect())
    assert once == twice == [("a", None, 3), ("b", 7.0, 2)]


def test_approximate_distinct_zones_within_five_percent(spark, tables):
    exact = quality_queries.distinct_pickup_zones_by_day(spark, tables)
    approx = quality_queries.approx_distinct_pickup_zones_by_day(spark, tables).select(
        *DATE_KEYS, F.col("distinct_zones").alias("estimate"), F.col("rows").alias("approx_rows")
    )
    joined = exact.join(approx, on=list(DATE_KEYS)).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r["estimate"] - r["distinct_zones"]) <= 0.05 * r["distinct_zones"]
        assert r["approx_rows"] == r["rows"]


def test_trend_and_weekday_model_flags_a_spike(spark):
    # A made-up daily series: linear trend, weekend lift, and one spike.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(140):
        day = start + dt.timedelta(days=i)
        value = 1000 + 2 * i + (150 if day.weekday() >= 5 else 0) + (i % 3)
        if i == 130:
            value += 400
        rows.append(("c", "row_count", day, float(value)))
    series = spark.createDataFrame(rows, "context STRING, metric STRING, batch_date DATE, value DOUBLE")
    train = F.col("batch_date") < F.lit(dt.date(2024, 4, 15))
    scored = A.trend_season_model(series, ["context", "metric"], train, ~train).orderBy("batch_date").collect()
    flagged = [r["batch_date"] for r in scored if r["is_anomaly"]]
    assert flagged == [start + dt.timedelta(days=130)]


def _brute_force_rule(clean: pd.DataFrame, rule) -> dict:
    """Evaluate one catalog rule per day with pandas."""
    cols = {c.lower(): c for c in clean.columns}
    col = cols.get(str(rule.column_name).lower()) if rule.column_name else None
    out = {}
    for key, day in clean.groupby(["year", "month", "day"], dropna=False):
        n = len(day)
        if rule.column_name and col is None:
            value, outcome = None, ("Failed" if rule.kind == "rule" else None)
        elif rule.rule_type == "ColumnValues":
            ok = day[col].between(rule.min_value, rule.max_value) & day[col].notna()
            value, outcome = ok.sum() / n, ("Passed" if ok.all() else "Failed")
        elif rule.rule_type == "IsComplete":
            nn = day[col].notna().sum()
            value, outcome = nn / n, ("Passed" if nn == n else "Failed")
        elif rule.rule_type == "DistinctValuesCount":
            value, outcome = float(day[col].dropna().nunique()), None
        else:
            value = float(n if rule.rule_type == "RowCount" else len(clean.columns))
            ops = {">": value > (rule.threshold or 0), ">=": value >= (rule.threshold or 0), "=": value == rule.threshold}
            outcome = None if rule.kind == "analyzer" else ("Passed" if ops[rule.comparator] else "Failed")
        out[tuple(None if pd.isna(k) else int(k) for k in key)] = (value, outcome)
    return out


def test_rule_catalog_suites_match_brute_force(spark, tables):
    got = quality_queries.catalog_suites_by_day(spark, tables).toPandas()
    rules = read_table(spark, tables, "dq_rules").toPandas()
    layouts = {"yellow_": "yellow", "green_": "green", "fhvhv_": "fhvh", "fhv_": "fhv"}
    cleaned = {}
    checked = 0
    for rule in rules.itertuples(index=False):
        layout = next(v for k, v in layouts.items() if rule.ruleset.startswith(k))
        if layout not in cleaned:
            cleaned[layout] = clean_batch(spark, tables, layout).toPandas()
        expected = _brute_force_rule(cleaned[layout], rule)
        mine = got[got["rule_id"] == rule.rule_id]
        assert len(mine) == len(expected)
        for r in mine.itertuples(index=False):
            key = tuple(None if pd.isna(k) else int(k) for k in (r.year, r.month, r.day))
            value, outcome = expected[key]
            assert (value is None and pd.isna(r.value)) or math.isclose(r.value, value, rel_tol=1e-9)
            assert (outcome is None and r.outcome is None) or r.outcome == outcome
            assert r.rule_name == rule.rule_name or (r.rule_name is None and rule.rule_name is None)
            checked += 1
    assert checked == len(got)


def test_approximate_quantiles_are_within_their_rank_bound(spark, tables):
    got = quality_queries.yellow_column_quantiles_by_day(spark, tables).toPandas()
    clean = clean_batch(spark, tables, "yellow").toPandas()
    assert set(got.columns) == {"year", "month", "day", "column_name", "p25", "p50", "p75", "p99"}
    for r in got.itertuples(index=False):
        day = clean[(clean.year == r.year) & (clean.month == r.month) & (clean.day == r.day)]
        values = day[r.column_name].dropna().sort_values().to_numpy()
        n = len(values)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            below = (values < q).sum()
            at_most = (values <= q).sum()
            target = math.ceil(p * n)
            slack = n / 10000 + 1
            assert below - slack <= target <= at_most + slack


def test_streaming_zone_estimates_within_five_percent(spark, tables):
    exact = quality_queries.distinct_pickup_zones_by_day(spark, tables)
    streamed = streaming_queries.streaming_daily_zones(spark, tables).select(
        *DATE_KEYS, F.col("distinct_zones").alias("estimate"), "trips"
    )
    joined = exact.join(streamed, on=list(DATE_KEYS)).collect()
    assert len(joined) == exact.count() == streamed.count()
    for r in joined:
        assert abs(r["estimate"] - r["distinct_zones"]) <= 0.05 * r["distinct_zones"]
        assert r["trips"] == r["rows"]


def test_share_drift_flags_a_new_mix_of_categories(spark):
    # Made-up reports: a steady 50/50 mix for a week, then one day where a third category dominates.
    rows = [(dt.date(2024, 5, d), v) for d in range(1, 8) for v in ["a"] * 5 + ["b"] * 5]
    rows += [(dt.date(2024, 5, 8), v) for v in ["a"] * 2 + ["b"] * 2 + [None] * 6]
    df = spark.createDataFrame(rows, "batch_date DATE, reporter STRING")
    out = {r["batch_date"]: r for r in share_drift(df, "reporter").collect()}
    assert out[dt.date(2024, 5, 1)]["psi"] is None and out[dt.date(2024, 5, 1)]["drifted"] is None
    assert out[dt.date(2024, 5, 7)]["psi"] == pytest.approx(0.0, abs=1e-12) and not out[dt.date(2024, 5, 7)]["drifted"]
    assert out[dt.date(2024, 5, 8)]["drifted"] and out[dt.date(2024, 5, 8)]["categories"] == 3


def test_results_become_metric_history(spark):
    # Made-up suite results of one day.
    rows = [
        ("ctx", "run-1", 2024, 5, 1, "analyzer", "RowCount", None, 120.0, None, None),
        ("ctx", "run-1", 2024, 5, 1, "analyzer", "DistinctValuesCount", "PULocationID", 40.0, None, None),
        ("ctx", "run-1", 2024, 5, 1, "rule", "IsComplete", "VendorID", 0.99, "Failed", "violated"),
        ("ctx", "run-1", 2024, 5, 1, "rule", "ColumnValues", "fare_amount", 1.0, "Passed", None),
        ("ctx", "run-1", 2024, 5, 1, "rule", "RowCount", None, 120.0, "Passed", None),
    ]
    schema = ("context STRING, run_id STRING, year INT, month INT, day INT, kind STRING, rule_type STRING, "
              "column_name STRING, value DOUBLE, outcome STRING, reason STRING")
    got = H.results_to_history(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["metric"], r["value"]) for r in got) == [
        ("distinct_pickup_zones", 40.0), ("fare_in_range_ratio", 1.0), ("row_count", 120.0), ("vendor_completeness", 0.99)
    ]
    assert {r["batch_date"] for r in got} == {dt.date(2024, 5, 1)}
