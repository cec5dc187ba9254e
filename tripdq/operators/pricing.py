"""Learning what trips usually cost, to find those whose price departs from it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """``c`` as a double; NaN and infinite values become NULL."""
    c = c.cast("double")
    return F.when(F.abs(c) < float("inf"), c)  # NaN compares greater than infinity


@dataclass(frozen=True)
class PriceModel:
    """A base price plus a rate for each value, such as miles and minutes.

    ``typical`` holds the value to assume where a trip has none.
    """

    base: float
    rates: tuple[float, ...]
    typical: tuple[float, ...]

    def expected(self, values: list[Column]) -> Column:
        """The expected price; a number for every row."""
        price = F.lit(self.base)
        for value, rate, typical in zip(values, self.rates, self.typical):
            price = price + F.lit(rate) * F.coalesce(finite(value), F.lit(typical))
        return price


def learn_prices(trips: DataFrame, price: Column, values: list[Column], tail: float = 0.01, closest: float = 0.8, refits: int = 2) -> PriceModel | None:
    """Fit a price model by least squares, so that false prices and distances do not bend it.

    Trips with a price or value beyond its outer ``tail`` on either side take no part in the fit. Each
    of the ``refits`` then uses only the share ``closest`` of trips nearest to the last fit. Trips
    without a price teach nothing; without any priced trip there is no model. Each fit is one
    aggregation of sums, of which a few numbers reach the driver.
    """
    names = [f"v{i}" for i in range(len(values))]
    rows = trips.select(finite(price).alias("price"), *[finite(v).alias(n) for v, n in zip(values, names)]).where("price IS NOT NULL")
    spread = rows.agg(*[F.percentile_approx(c, [tail, 0.5, 1 - tail], 10_000) for c in ("price", *names)]).first()
    if spread[0] is None:
        return None
    typical = tuple(s[1] if s else 0.0 for s in spread[1:])
    model = PriceModel(spread[0][1], (0.0,) * len(names), typical)
    usable = rows
    for name, s in zip(("price", *names), spread):
        usable = usable.where(F.col(name).between(s[0], s[2]) if s else F.lit(False))
    terms = [F.lit(1.0), *map(F.col, names), F.col("price")]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    near = usable
    for _ in range(refits + 1):
        sums = near.agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).first()
        if sums[0] is None:
            return model
        products = np.zeros((len(terms), len(terms)))
        for (i, j), total in zip(pairs, sums):
            products[i, j] = products[j, i] = total
        # The pseudo-inverse also serves values that never vary.
        base, *rates = (np.linalg.pinv(products[:-1, :-1], hermitian=True) @ products[:-1, -1]).tolist()
        model = PriceModel(base, tuple(rates), typical)
        miss = F.abs(F.col("price") - model.expected([F.col(n) for n in names]))
        near = usable.where(miss <= usable.agg(F.percentile_approx(miss, closest, 10_000)).first()[0])
    return model


def exact_median(df: DataFrame, value: Column, margin: float = 2e-5) -> float | None:
    """The median of ``value`` over all rows, NULL and NaN left out; None without any value.

    Approximate quantiles just below and above the middle narrow the search, so only a share of about
    twice ``margin`` of the rows is sorted.
    """
    values = df.select(F.nanvl(value.cast("double"), F.lit(None).cast("double")).alias("v")).where("v IS NOT NULL")
    n, around = values.agg(F.count("v"), F.percentile_approx("v", [0.5 - margin, 0.5 + margin], int(2 / margin))).first()
    if not n:
        return None
    below = values.where(F.col("v") < around[0]).count()
    middle = values.where(F.col("v").between(*around)).orderBy("v").offset((n - 1) // 2 - below).limit(2 - n % 2).collect()
    return sum(r["v"] for r in middle) / len(middle)
