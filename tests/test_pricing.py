"""Expected prices and exact medians. Trips are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripdq.operators.pricing import exact_median, learn_prices
from tripdq.plans.monitoring_queries import unusual_trips


def test_false_prices_do_not_bend_the_model(spark):
    pick = np.random.default_rng(4)
    miles, minutes = pick.gamma(2, 2, 3000), pick.gamma(3, 5, 3000)
    price = 3 + 2.5 * miles + 0.6 * minutes + pick.normal(0, 0.1, 3000)
    price[:150] = 300  # false prices
    miles[150:160] = 1e6
    rows = [*zip(price.tolist(), miles.tolist(), minutes.tolist()), (None, 1.0, 1.0), (float("nan"), 1.0, 1.0), (5.0, None, float("inf"))]
    trips = spark.createDataFrame(rows, "price double, miles double, minutes double")
    values = [F.col("miles"), F.col("minutes")]
    model = learn_prices(trips, F.col("price"), values)
    assert (model.base, *model.rates) == pytest.approx((3, 2.5, 0.6), abs=0.1)
    assert trips.where(model.expected(values).isNull() | F.isnan(model.expected(values))).count() == 0


def test_few_or_no_trips(spark):
    learn = lambda rows: learn_prices(spark.createDataFrame(rows, "price double, miles double"), F.col("price"), [F.col("miles")])
    assert learn([]) is None and learn([(None, 1.0)]) is None
    one = learn([(7.0, None)])
    assert (one.base, one.rates) == (7.0, (0.0,))
    same = learn([(8.0, 2.0)] * 3)
    assert same.base + 2 * same.rates[0] == pytest.approx(8)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 40_001])
def test_medians_are_exact(spark, n):
    values = np.random.default_rng(n).normal(0, 5, n).round(3)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    assert exact_median(df, F.col("v")) == (pytest.approx(np.median(values)) if n else None)


def test_expected_fares_beat_the_median_fare(spark, tables):
    got = unusual_trips(spark, tables).toPandas()
    assert got.expected_fare.notna().all() and set(got.layout) == {"yellow", "green", "fhvh"}
    for name, trips in got.groupby("layout"):
        miss = (trips.fare - trips.expected_fare).abs()
        assert miss.median() <= 0.3 * (trips.fare - trips.fare.median()).abs().median()
        flags = trips.is_unusual[miss.notna()].astype(bool)
        assert (flags == (miss[miss.notna()] > 10 * miss.median())).all() and 0 < flags.mean() < 0.1
        assert trips.is_unusual[miss.isna()].isna().all()
