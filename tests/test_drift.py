"""Drift of numeric columns against a plain Kolmogorov-Smirnov distance. Values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripdq.operators.drift import value_drift
from tripdq.plans.common import clean_batch
from tripdq.plans.monitoring_queries import numeric_drift, value_drift_by_day

DAY = lambda n: dt.date(2024, 5, n)


def plain_distance(day, before):
    at = np.unique(np.concatenate([day, before]))
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return np.abs(share(day) - share(before)).max()


@pytest.mark.parametrize("parts", [2, 64])
def test_distances_equal_a_plain_computation(spark, parts):
    pick = np.random.default_rng(2)
    values = {1: pick.normal(10, 2, 300).round(1), 2: pick.normal(10, 2, 50), 4: pick.normal(10, 6, 400).round(), 5: np.full(200, 10.0), 9: pick.normal(10, 2, 80)}
    rows = [(DAY(d), float(v), int(v > 10)) for d, x in values.items() for v in x]
    rows += [(DAY(1), None, None), (DAY(2), float("nan"), None), (None, 5.0, 1), (DAY(7), None, None)]
    df = spark.createDataFrame(rows, "batch_date date, fare double, dear int")
    got = {(r["column_name"], r["batch_date"].day): r for r in value_drift(df, {"fare": F.col("fare"), "dear": F.col("dear")}, baseline_days=3, parts=parts).collect()}
    assert set(got) == {(c, d) for c in ("fare", "dear") for d in values}
    for (column, day), r in got.items():
        of = lambda d: values[d] if column == "fare" else (values[d] > 10).astype(float)
        before = [of(d) for d in range(day - 3, day) if d in values]
        assert (r["rows"], r["baseline_rows"]) == (len(values[day]), sum(map(len, before)))
        if before:
            assert r["distance"] == pytest.approx(plain_distance(of(day), np.concatenate(before)), abs=1e-12)
            assert r["drifted"] == (r["distance"] > 0.1)
        else:
            assert r["distance"] is None and r["drifted"] is None


def test_every_layout_has_its_columns(spark, tables):
    got = value_drift_by_day(spark, tables).groupBy("layout").agg(F.sort_array(F.collect_set("column_name")), F.min("distance"), F.max("distance")).collect()
    assert {r[0]: len(r[1]) for r in got} == {"yellow": 3, "green": 3, "fhvh": 3, "fhv": 1}
    assert all(0 <= r[2] <= r[3] <= 1 for r in got)


def test_an_empty_table_has_no_drift(spark):
    assert value_drift(spark.createDataFrame([], "batch_date date, fare double"), {"fare": F.col("fare")}).count() == 0


def test_every_numeric_column_and_day_is_reported(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r["layout"], r["column_name"], r["batch_date"].day): r for r in numeric_drift(spark, folder).collect()}
    for name in ("green", "fhv"):
        clean = clean_batch(spark, folder, name).where("year = 2024 AND month = 5").toPandas()
        columns = [c for c in clean.select_dtypes("number").columns if c not in ("year", "month", "day")]
        columns += ["ehail_fee"] * (name == "green" and "ehail_fee" not in columns)
        assert {k[1:] for k in got if k[0] == name} == {(c, d) for c in columns for d in range(1, 32)}
        for column in columns:
            for day in range(1, 32):
                r = got[name, column, day]
                own, before = (clean[column][at].dropna().to_numpy(float) for at in (clean.day == day, clean.day.between(day - 7, day - 1)))
                assert (r["n_day"], r["n_history"]) == (len(own), len(before))
                if len(own) and len(before):
                    assert r["distance"] == pytest.approx(plain_distance(own, before), abs=1e-12)
                    assert r["is_drift"] == (r["distance"] > 1.95 * ((len(own) + len(before)) / (len(own) * len(before))) ** 0.5)
                else:
                    assert r["distance"] is None and r["is_drift"] is None
