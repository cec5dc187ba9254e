"""Flagging batches whose metric departs from its own history.

A series is one metric of one monitored feed, ordered by batch date, with at most one value per
batch (take the latest run first). Series are partitioned by their key, so each window runs in
one task over one series; a series grows by one row per batch day, never with the trip volume.

* ``detect_anomalies``: the up to ``lookback`` rows before each row, NULL values ignored, give a
  count, mean and sample standard deviation; a row is flagged when it lies more than ``k``
  deviations from the mean, once at least ``min_history`` values are known.
* ``detect_anomalies_excluding_flagged``: as above, but flagged values never enter a later
  baseline, so one outlier cannot widen the band and hide the next. Each verdict depends on the
  earlier ones, which a window cannot express, so each series is walked in order with
  ``applyInPandas``.
* ``seasonal_baseline``: a per-weekday mean and deviation learned from a training period.
* ``explain_deviations``: which part of the rows made a flagged day depart from its history.
* ``lasting_shifts``: when a metric's level changed for good, which judging single days misses.
* ``trend_season_model``: a linear trend plus weekday effects, fitted per series with built-in
  regression aggregates, with bounds from the spread of the training residuals.
"""

from __future__ import annotations

import math
import statistics
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType


def _verdict(value: Column, n: Column, center: Column, spread: Column, min_history: int, k: float) -> Column:
    return F.when(value.isNull() | (n < F.lit(min_history)), F.lit(None).cast("boolean")).otherwise(
        F.abs(value - center) > F.lit(k) * spread
    )


def detect_anomalies(
    series: DataFrame,
    keys: tuple[str, ...] | list[str],
    order_by: str = "batch_date",
    value: str = "value",
    lookback: int = 14,
    min_history: int = 7,
    k: float = 4.0,
) -> DataFrame:
    """Add ``n_history``, ``mean``, ``stddev`` and ``is_anomaly`` to every row of ``series``."""
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(-lookback, -1)
    v = F.col(value)
    out = series.withColumns(
        {
            "n_history": F.count(v).over(w).cast("int"),
            "mean": F.avg(v).over(w),
            "stddev": F.stddev_samp(v).over(w),
        }
    )
    return out.withColumn(
        "is_anomaly", _verdict(v, F.col("n_history"), F.col("mean"), F.col("stddev"), min_history, k)
    )


def _walk_series(order_by: str, value: str, lookback: int, min_history: int, k: float):
    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by, kind="stable").reset_index(drop=True)
        accepted: deque = deque(maxlen=lookback)
        n_hist, means, stds, flags = [], [], [], []
        for v in pdf[value].tolist():
            known = v is not None and not (isinstance(v, float) and math.isnan(v))
            n = len(accepted)
            mean = sum(accepted) / n if n else None
            if n >= 2:
                std = math.sqrt(sum((x - mean) ** 2 for x in accepted) / (n - 1))
            else:
                std = None
            flag = None if (not known or n < min_history) else bool(abs(v - mean) > k * std)
            n_hist.append(n)
            means.append(mean)
            stds.append(std)
            flags.append(flag)
            if known and flag is not True:
                accepted.append(float(v))
        return pdf.assign(
            n_history=pd.array(n_hist, dtype="int32"),
            mean=pd.array(means, dtype="Float64"),
            stddev=pd.array(stds, dtype="Float64"),
            is_anomaly=pd.array(flags, dtype="boolean"),
        )

    return walk


def detect_anomalies_excluding_flagged(
    series: DataFrame,
    keys: tuple[str, ...] | list[str],
    order_by: str = "batch_date",
    value: str = "value",
    lookback: int = 14,
    min_history: int = 7,
    k: float = 4.0,
) -> DataFrame:
    """As ``detect_anomalies``, but values flagged anomalous stay out of later baselines."""
    schema = StructType(
        series.schema.fields
        + [
            StructField("n_history", IntegerType()),
            StructField("mean", DoubleType()),
            StructField("stddev", DoubleType()),
            StructField("is_anomaly", BooleanType()),
        ]
    )
    return series.groupBy(*keys).applyInPandas(
        _walk_series(order_by, value, lookback, min_history, k), schema
    )


def _iso_weekday(date_col: str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(F.col(date_col)) + F.lit(1)).cast("int")


def seasonal_baseline(
    series: DataFrame,
    keys: tuple[str, ...] | list[str],
    train: Column,
    score: Column,
    order_by: str = "batch_date",
    value: str = "value",
    min_train: int = 5,
    k: float = 4.0,
) -> DataFrame:
    """Per key and weekday, learn mean and deviation from ``train`` rows; flag ``score`` rows.

    Returns the ``score`` rows with ``weekday``, ``value``, ``expected``, ``stddev``, ``n_train``
    and ``is_anomaly``. Training statistics are window aggregates over the same partitioning as
    the series, so no join is needed.
    """
    v = F.col(value)
    learn = F.when(train & v.isNotNull(), v)
    w = Window.partitionBy(*keys, "weekday")
    out = series.withColumn("weekday", _iso_weekday(order_by)).withColumns(
        {
            "n_train": F.count(learn).over(w).cast("int"),
            "expected": F.avg(learn).over(w),
            "stddev": F.stddev_samp(learn).over(w),
            "__score": score,
        }
    )
    out = out.where(F.col("__score")).drop("__score")
    return out.withColumn(
        "is_anomaly", _verdict(v, F.col("n_train"), F.col("expected"), F.col("stddev"), min_train, k)
    )


# Model forms the trend-and-season model chooses from: (name, with trend, with weekday effects).
MODEL_FORMS = (("trend", True, True), ("weekly", False, True), ("flat", False, False))


def _fit(out: DataFrame, name: str, mask: Column, form: tuple, series_w, weekday_w) -> DataFrame:
    """Add column ``name``: the prediction of one model form fitted on ``mask`` rows."""
    _, with_trend, with_season = form
    v, t = F.col("__v"), F.col("__t")
    if with_trend:
        base = F.regr_intercept(F.when(mask, v), t).over(series_w) + F.regr_slope(F.when(mask, v), t).over(series_w) * t
    else:
        base = F.avg(F.when(mask, v)).over(series_w)
    out = out.withColumn(name, base)
    if with_season:
        season = F.avg(F.when(mask, v - F.col(name))).over(weekday_w)
        out = out.withColumn(name, F.col(name) + F.coalesce(season, F.lit(0.0)))
    return out


def trend_season_model(
    series: DataFrame,
    keys: tuple[str, ...] | list[str],
    train: Column,
    score: Column,
    order_by: str = "batch_date",
    value: str = "value",
    min_train: int = 14,
    k: float = 4.0,
    validation_days: int = 28,
) -> DataFrame:
    """Fit a level, optionally a linear trend and weekday effects, on ``train`` rows of each series;
    flag ``score`` rows outside the predicted band.

    Three forms are fitted with built-in aggregates: trend (``regr_slope``/``regr_intercept``)
    plus weekday effects, mean plus weekday effects, and a flat mean. Each series keeps the form
    with the smallest error on its last ``validation_days`` days of training when fitted on the
    days before, then refits it on all training rows. The band is ``k`` standard deviations of
    the training residuals around the prediction. Returns the ``score`` rows with ``weekday``,
    ``value``, ``predicted``, ``lower``, ``upper``, ``n_train``, ``model`` and ``is_anomaly``.
    All windows share the series partitioning, so the model costs one shuffle.
    """
    series_w = Window.partitionBy(*keys)
    weekday_w = Window.partitionBy(*keys, "weekday")
    out = series.withColumns(
        {
            "weekday": _iso_weekday(order_by),
            "__t": F.datediff(F.col(order_by), F.lit("2000-01-01").cast("date")).cast("double"),
            "__v": F.col(value),
            "__learn": train & F.col(value).isNotNull(),
            "__score": score,
        }
    )
    out = out.withColumn("__train_end", F.max(F.when(F.col("__learn"), F.col("__t"))).over(series_w))
    early = F.col("__learn") & (F.col("__t") <= F.col("__train_end") - F.lit(validation_days))
    late = F.col("__learn") & (F.col("__t") > F.col("__train_end") - F.lit(validation_days))
    for form in MODEL_FORMS:
        out = _fit(out, f"__early_{form[0]}", early, form, series_w, weekday_w)
        error = F.avg(F.when(late, F.abs(F.col("__v") - F.col(f"__early_{form[0]}")))).over(series_w)
        out = out.withColumn(f"__error_{form[0]}", F.coalesce(error, F.lit(float("inf"))))
    best = F.least(*[F.col(f"__error_{name}") for name, _, _ in MODEL_FORMS])
    choice = F.lit(MODEL_FORMS[-1][0])
    for name, _, _ in reversed(MODEL_FORMS):
        choice = F.when(F.col(f"__error_{name}") == best, F.lit(name)).otherwise(choice)
    # A series too short to validate gets the simplest form.
    out = out.withColumn("model", F.when(best == float("inf"), MODEL_FORMS[-1][0]).otherwise(choice))
    predicted = F.lit(None).cast("double")
    for form in MODEL_FORMS:
        out = _fit(out, f"__full_{form[0]}", F.col("__learn"), form, series_w, weekday_w)
        predicted = F.when(F.col("model") == form[0], F.col(f"__full_{form[0]}")).otherwise(predicted)
    out = out.withColumns(
        {
            "predicted": predicted,
            "n_train": F.count(F.when(F.col("__learn"), F.col("__v"))).over(series_w).cast("int"),
        }
    )
    spread = F.stddev_samp(F.when(F.col("__learn"), F.col("__v") - F.col("predicted"))).over(series_w)
    out = out.withColumn("__spread", spread)
    out = out.withColumns(
        {
            "lower": F.col("predicted") - F.lit(k) * F.col("__spread"),
            "upper": F.col("predicted") + F.lit(k) * F.col("__spread"),
        }
    )
    out = out.where(F.col("__score"))
    v = F.col(value)
    flag = F.when(v.isNull() | (F.col("n_train") < F.lit(min_train)), F.lit(None).cast("boolean")).otherwise(
        (v < F.col("lower")) | (v > F.col("upper"))
    )
    return out.withColumn("is_anomaly", flag).drop(*[c for c in out.columns if c.startswith("__")])


def explain_deviations(rows: DataFrame, flagged: DataFrame, dimensions: dict[str, Column], day: str = "batch_date", lookback: int = 14) -> DataFrame:
    """Split the deviation of flagged daily row counts by each of ``dimensions``.

    ``flagged`` has ``day``, ``value``, ``mean`` and ``n_history`` as ``detect_anomalies`` gives them for counts of
    ``rows`` per ``day``. Returns a row for each flagged day, dimension and member with rows on the day or
    in its history: ``trips``, the ``expected`` mean of the history days, the ``difference`` and its
    ``share`` of the whole deviation; a dimension's shares add up to 1. NULL is a member.

    Rows are counted by day and member first, so only counts meet the flagged days.
    """
    members = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), c.cast("string").alias("member")) for name, c in dimensions.items()]))
    counts = rows.select(F.col(day).alias("__day"), members).groupBy("__day", "dimension", "member").agg(F.count(F.lit(1)).alias("n"))
    days = flagged.select(day, "value", "mean", "n_history", F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("__back"))
    days = days.withColumn("__day", F.date_sub(day, F.col("__back")))
    own = F.coalesce(F.sum(F.when(F.col("__back") == 0, F.col("n"))), F.lit(0))
    past = F.coalesce(F.sum(F.when(F.col("__back") > 0, F.col("n"))), F.lit(0))
    parts = days.join(counts, "__day").groupBy(day, "dimension", "member", "value", "mean", "n_history").agg(own.alias("trips"), past.alias("past"))
    parts = parts.withColumn("expected", F.col("past") / F.col("n_history")).withColumn("difference", F.col("trips") - F.col("expected"))
    return parts.select(day, "dimension", "member", "trips", "expected", "difference", (F.col("difference") / (F.col("value") - F.col("mean"))).alias("share"))


SHIFT_COLUMNS = "level double, spread double, rise double, fall double, shift string, shift_start date"


def _walk_levels(order_by: str, value: str, learn: int, slack: float, limit: float, most: float):
    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by, kind="stable").reset_index(drop=True)
        learned, out, level = [], [], None
        for date, v in zip(pdf[order_by], pdf[value].astype(float)):
            if len(learned) < learn:
                learned.append(v)
                out.append((None,) * 6)
                if len(learned) == learn:
                    level = statistics.median(learned)
                    spread = 1.4826 * statistics.median(abs(x - level) for x in learned)
                    rise, fall, since = 0.0, 0.0, {}
                continue
            away = v - level
            score = max(-most, min(most, away / spread)) if spread else math.copysign(most, away) if away else 0.0
            rise, fall = max(0.0, rise + score - slack), max(0.0, fall - score - slack)
            for name, total in (("up", rise), ("down", fall)):
                since[name] = since.get(name) or date if total else None
            shift = "up" if rise > limit else "down" if fall > limit else None
            out.append((level, spread, rise, fall, shift, since[shift] if shift else None))
            if shift:
                learned = []
        names = [c.split()[0] for c in SHIFT_COLUMNS.split(", ")]
        return pd.concat([pdf, pd.DataFrame(out, columns=names, dtype=object)], axis=1)

    return walk


def lasting_shifts(
    series: DataFrame, keys: tuple[str, ...] | list[str], order_by: str = "batch_date", value: str = "value",
    learn: int = 28, slack: float = 1.0, limit: float = 5.0, most: float = 3.0,
) -> DataFrame:
    """Find and date lasting changes of each series' level with two cumulative sums.

    The first ``learn`` values give ``level``, their median, and ``spread``, their scaled median deviation. Each later
    value's distance from the level in spreads, held within ``most``, less ``slack`` is added to ``rise`` or ``fall``. When a sum exceeds ``limit``,
    ``shift`` says ``up`` or ``down``, ``shift_start`` when the sum last left 0, and learning begins anew. One
    outlier cannot exceed the limit. NULL and NaN values are left out.
    """
    known = series.where(F.col(value).isNotNull() & ~F.isnan(value))
    schema = StructType([*known.schema.fields, *StructType.fromDDL(SHIFT_COLUMNS).fields])
    return known.groupBy(*keys).applyInPandas(_walk_levels(order_by, value, learn, slack, limit, most), schema)
