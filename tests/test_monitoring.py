"""Learned rules, causes of anomalies, rows behind rules, lasting shifts, daily states and job monitoring."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripdq.operators import anomalies as A
from tripdq.operators import quality as Q
from tripdq.operators import states as S
from tripdq.operators.recommendation import recommend_suite, suite_record
from tripdq.plans import monitoring_queries as M
from tripdq.plans.common import clean_month
from tripdq.plans.quality_queries import catalog_suites_by_day

DAY = dt.date(2024, 5, 1)
NAN = float("nan")


def test_a_bad_day_breaks_learned_rules(spark):
    # Made-up batches: fares from 10 to 29 with one absurd value, and later a cheap, a thin and an incomplete day.
    learned = spark.range(3_000).selectExpr("int(id % 3) AS day", "10.0 + id % 20 AS fare", "IF(id % 7 = 0, NULL, 'x') AS flag", "IF(id = 5, DOUBLE('NaN'), 1.0) AS odd", "'v' AS vendor")
    learned = learned.unionByName(spark.sql("SELECT 0 AS day, 1e9D AS fare, 'x' AS flag, 1.0D AS odd, 'v' AS vendor"))
    suite = recommend_suite(learned, ["day"])
    rules = {(r.rule_type, r.column): r for r in suite}
    assert rules.keys() == {("RowCount", None), ("IsComplete", "fare"), ("ColumnValues", "fare"), ("IsComplete", "odd"), ("IsComplete", "vendor")}
    fare = rules["ColumnValues", "fare"]
    assert fare.low == 10 and 29 <= fare.high < 100 and 0 < rules["RowCount", None].threshold <= 1_000
    later = learned.where("fare < 30").unionByName(spark.sql("SELECT 7 AS day, 5.0D AS fare, 'x' AS flag, 1.0D AS odd, STRING(NULL) AS vendor"))
    record = {(r["rule_type"], r["column_name"]): (r["checked"], r["failed"]) for r in suite_record(later, suite, ["day"]).collect()}
    assert record == {("RowCount", None): (4, 1), ("IsComplete", "fare"): (4, 0), ("ColumnValues", "fare"): (4, 1), ("IsComplete", "odd"): (4, 0), ("IsComplete", "vendor"): (4, 1)}
    assert recommend_suite(learned.limit(0), ["day"]) == ()
    assert {(r["checked"], r["failed"]) for r in suite_record(later.limit(0), suite, ["day"]).collect()} == {(0, 0)}


def test_deviations_are_split_by_dimension(spark):
    # Made up: sender b stops on day 9 while a goes on; some trips have no sender.
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [(day(n), s, n % 2) for n in range(10) for s in ["a"] * 5 + ["b"] * (0 if n == 9 else 20 + n % 3) + [None]] + [(day(9), "new", 1)]
    trips = spark.createDataFrame(rows, "batch_date date, sender string, hour int")
    volumes = trips.groupBy("batch_date").agg(F.count("*").cast("double").alias("value"))
    flagged = A.detect_anomalies(volumes.withColumn("metric", F.lit("m")), ["metric"]).where("is_anomaly")
    got = {(r["dimension"], r["member"]): r for r in A.explain_deviations(trips, flagged, {"sender": F.col("sender"), "hour": F.col("hour")}).collect()}
    assert {r["batch_date"] for r in got.values()} == {day(9)}
    assert {k[1]: (r["trips"], r["expected"]) for k, r in got.items() if k[0] == "sender"} == {"a": (5, 5.0), "b": (0, 21.0), None: (1, 1.0), "new": (1, 0.0)}
    assert got["sender", "b"]["share"] == pytest.approx(21 / 20) and got["hour", "0"]["trips"] == 0
    for name in ("sender", "hour"):
        assert sum(r["share"] for k, r in got.items() if k[0] == name) == pytest.approx(1)


def test_rows_behind_rules_on_small_trips(spark):
    df = spark.createDataFrame([(1, 5.0, "x"), (2, NAN, None), (3, None, "x"), (4, 10.5, "x")], "id int, Fare double, name string")
    rules = [Q.rule_values_between("fare", 5, 10, rule_id=1), Q.rule_is_complete("FARE", rule_id=2), Q.rule_is_complete("name", rule_id=3), Q.rule_is_complete("absent", rule_id=4),
             Q.rule_row_count(">", 9, rule_id=5), Q.metric_distinct_count("name", rule_id=6), Q.Check(Q.RULE, Q.COLUMN_VALUES, "fare", "between", low=1.0, rule_id=7)]
    got = Q.rows_breaking(df, rules, [F.col("id"), F.col("name").alias("rule_name_of_row")])
    assert got.columns == ["ruleset", "rule_id", "rule_name", "id", "rule_name_of_row", "value"]
    assert sorted((r["rule_id"], r["id"], str(r["value"])) for r in got.collect()) == [(1, 2, "nan"), (1, 3, "None"), (1, 4, "10.5"), (2, 3, "None"), (3, 2, "None")]
    assert Q.rows_breaking(df, [], [F.col("id")]).count() == 0


def test_listed_rows_explain_every_failed_rule(spark, odd_tables):
    listed = M.rows_behind_rules(spark, odd_tables).groupBy("rule_id", F.to_date("pickup_datetime").alias("date")).count().collect()
    failed = catalog_suites_by_day(spark, odd_tables).where("outcome = 'Failed' AND reason = 'violated' AND rule_type IN ('ColumnValues', 'IsComplete')")
    want = {(r["rule_id"], r["date"]) for r in failed.select("rule_id", F.make_date("year", "month", "day").alias("date")).collect()}
    assert want and {(r["rule_id"], r["date"]) for r in listed} == want


def plain_shifts(values):
    """Places of shifts and of their beginnings."""
    found, start = [], 0
    while start + 28 < len(values):
        learned = values[start : start + 28]
        level = np.median(learned)
        spread = 1.4826 * np.median(np.abs(learned - level))
        score = np.clip((values[start + 28 :] - level) / spread, -3, 3)
        ends = []
        for sign, name in ((1, "up"), (-1, "down")):
            total, since = 0.0, None
            for i, s in enumerate(sign * score):
                total = max(0.0, total + s - 1)
                since = None if not total else i if since is None else since
                if total > 5:
                    ends.append((i, name, since))
                    break
        if not ends:
            break
        i, name, since = min(ends)
        found.append((start + 28 + i, name, start + 28 + since))
        start += 29 + i
    return found


def test_level_shifts_are_dated_and_single_spikes_ignored(spark):
    pick = np.random.default_rng(1)
    # Made-up metrics: a spike, a rise that stays, a fall after it, and noise.
    series = {"spike": pick.normal(100, 2, 120), "steps": pick.normal(100, 2, 150), "noise": pick.normal(5, 1, 200)}
    series["spike"][60] = 900
    series["steps"][50:] += 12
    series["steps"][110:] -= 25
    rows = [(k, DAY + dt.timedelta(days=i), float(v)) for k, values in series.items() for i, v in enumerate(values)]
    rows += [("flat", DAY + dt.timedelta(days=i), 1.0 if i < 40 else 2.0) for i in range(60)] + [("steps", DAY - dt.timedelta(days=i), v) for i, v in ((1, None), (2, NAN))]
    got = A.lasting_shifts(spark.createDataFrame(rows, "metric string, batch_date date, value double"), ["metric"])
    assert got.count() == len(rows) - 2
    found = [(r["metric"], (r["batch_date"] - DAY).days, r["shift"], (r["shift_start"] - DAY).days) for r in got.where("shift IS NOT NULL").orderBy("metric", "batch_date").collect()]
    want = [(k, *x) for k in ("noise", "spike", "steps") for x in plain_shifts(series[k])]
    assert [f for f in found if f[0] != "flat"] == want and not any(f[0] == "spike" for f in found)
    assert [f[2] for f in found if f[0] == "steps"] == ["up", "down"] and found[0] == ("flat", 42, "up", 40)


def test_periods_come_from_states_within_their_error(spark, odd_tables):
    got = {(r["period"], r["end_date"]): r for r in M.metrics_of_periods(spark, odd_tables).where("layout = 'yellow'").collect()}
    assert len(got) == 62
    trips = clean_month(spark, odd_tables, "yellow", (2024, 5)).select(F.to_date("tpep_pickup_datetime").alias("d"), "PULocationID", "DOLocationID", "trip_duration").toPandas()
    for period, end, days in (("7_days", 20, 7), ("month_to_date", 31, 31), ("7_days", 3, 3)):
        part = trips[(trips.d > dt.date(2024, 5, end) - dt.timedelta(days=days)) & (trips.d <= dt.date(2024, 5, end))]
        row = got[period, dt.date(2024, 5, end)]
        assert row["trips"] == len(part)
        assert row["pickup_zones"] == pytest.approx(part.PULocationID.nunique(), rel=0.05)
        assert row["routes"] == pytest.approx(len(part[["PULocationID", "DOLocationID"]].drop_duplicates()), rel=0.05)
        for name, q in (("median_minutes", 0.5), ("p95_minutes", 0.95)):
            assert (part.trip_duration < row[name]).mean() <= q + 0.01 and (part.trip_duration <= row[name]).mean() >= q - 0.01


def test_a_day_that_comes_again_replaces_its_state(spark, tmp_path):
    def store(n, days):
        trips = spark.range(n * len(days)).withColumn("d", F.date_add(F.lit(DAY), (F.col("id") % len(days)).cast("int") + days[0]))
        S.store_states(S.day_states(trips, "yellow", F.col("d"), F.col("id") % 5, F.lit(None).cast("int"), F.lit(None)), str(tmp_path / "s"))

    store(10, [0, 1])
    store(3, [1])
    periods = spark.createDataFrame([("yellow", str(i), DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=j)) for i, j in ((0, 0), (0, 1), (5, 6))][1:] + [("yellow", "one", DAY, DAY)],
                                    "layout string, period string, start_date date, end_date date")
    got = {r["period"]: tuple(r)[3:] for r in S.period_metrics(spark, str(tmp_path / "s"), periods, {"median": 0.5}).collect()}
    assert got == {"0": (13, 5, 0, None), "5": (0, 0, 0, None), "one": (10, 5, 0, None)}


def test_layouts_run_side_by_side_and_keep_their_results(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(M, "month_bounds", lambda year, month: (DAY, DAY + dt.timedelta(days=2)))
    rows = M.judged_job_runs(spark, odd_tables).collect()
    assert Counter((r["layout"], r["batch_date"]) for r in rows) == {(name, DAY + dt.timedelta(days=i)): 6 for name in M.LAYOUT_NAMES for i in range(3)}
    assert {r["n_history"] for r in rows if r["value"] is not None} == {0, 1, 2}
    widths = {r["layout"]: r["value"] for r in rows if r["rule_type"] == "ColumnCount"}
    assert widths == {"yellow": 23.0, "green": 24.0, "fhvh": 27.0, "fhv": 10.0}
