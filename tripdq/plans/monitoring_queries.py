"""Ready-made monitoring queries: learned rules, causes of anomalies, rows behind failed rules, and
results of daily job runs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripdq.functions.timestamps import duration_minutes
from tripdq.functions.values import resolve_name
from tripdq.operators import anomalies as A
from tripdq.operators import quality as Q
from tripdq.operators import states as S
from tripdq.operators.cleaning import clean_layout
from tripdq.operators.drift import value_drift
from tripdq.operators.metrics import ROW_COUNT, daily_metrics_long
from tripdq.operators.pricing import exact_median, learn_prices
from tripdq.operators.recommendation import recommend_suite, suite_record
from tripdq.plans.common import BATCH_MONTH, LAYOUT_NAMES, batch_path, clean_batch, clean_month, month_bounds, month_days, raw_batch
from tripdq.plans.history_queries import latest_history
from tripdq.plans.job import in_pickup_order, judge_runs, run_job
from tripdq.plans.publishing import zone_columns
from tripdq.plans.quality_queries import CHECKS_PER_SCAN, REPORTER_COLUMNS, layout_of_ruleset
from tripdq.session import fresh_database, fresh_folder
from tripdq.sources.layouts import DATE_KEYS, LAYOUTS_BY_NAME
from tripdq.sources.scan import read_table

# The last day that rules are learned from.
LEARN_UNTIL = dt.date(2024, 5, 15)


def _by_layout(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("layout"), "*") for name, part in parts])


def recommended_rules(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH, learn_until: dt.date = LEARN_UNTIL) -> DataFrame:
    """Learn a suite from each layout's first half of the month, and count the days of the second half that break each rule."""
    first, last = month_bounds(*year_month)
    parts = []
    for name in LAYOUT_NAMES:
        layout, raw = LAYOUTS_BY_NAME[name], raw_batch(spark, tables_dir, name)
        suite = recommend_suite(clean_layout(raw, layout, first, last=learn_until), DATE_KEYS)
        later = clean_layout(raw, layout, learn_until + dt.timedelta(days=1), last=last)
        parts.append((name, suite_record(later, suite, DATE_KEYS)))
    return _by_layout(parts).withColumnsRenamed({"checked": "days_checked", "failed": "days_failed"})


def volume_explanations(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Which borough, sender and hour made the volume of each anomalous day depart from the days before."""
    boroughs = read_table(spark, tables_dir, "taxi_zones").select(F.col("zone_id").alias("__zone"), F.col("borough").alias("__borough"))
    parts = []
    for name in LAYOUT_NAMES:
        layout, clean = LAYOUTS_BY_NAME[name], clean_month(spark, tables_dir, name, year_month)
        volumes = A.detect_anomalies(daily_metrics_long(clean, month_days(spark, *year_month), layout, (ROW_COUNT,)), ["metric"])
        trips = clean.select(F.to_date(layout.pickup).alias("batch_date"), F.col(REPORTER_COLUMNS[name]).alias("sender"), F.hour(layout.pickup).alias("hour"),
                             F.col(resolve_name(clean.columns, "PULocationID")).alias("zone")).join(boroughs, F.col("zone") == F.col("__zone"), "left")
        dimensions = {"borough": F.col("__borough"), "sender": F.col("sender"), "hour": F.col("hour")}
        parts.append((name, A.explain_deviations(trips, volumes.where("is_anomaly"), dimensions)))
    return _by_layout(parts)


def rows_behind_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned trips that break the row-level rules of the rule catalog, one row for each rule and trip."""
    checks: dict[str, list[Q.Check]] = {name: [] for name in LAYOUT_NAMES}
    for ruleset, suite in Q.suites_from_catalog(read_table(spark, tables_dir, "dq_rules")).items():
        checks[layout_of_ruleset(ruleset)] += suite
    parts = []
    for name, suite in checks.items():
        layout, clean = LAYOUTS_BY_NAME[name], clean_batch(spark, tables_dir, name)
        zone = lambda column: F.col(resolve_name(clean.columns, column))
        keep = [F.col(layout.pickup).alias("pickup_datetime"), F.col(layout.dropoff).alias("dropoff_datetime"), zone("PULocationID").alias("pickup_zone"), zone("DOLocationID").alias("dropoff_zone")]
        parts += [(name, Q.rows_breaking(clean, suite[i : i + CHECKS_PER_SCAN], keep)) for i in range(0, max(len(suite), 1), CHECKS_PER_SCAN)]
    return _by_layout(parts)


def judged_job_runs(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH, layouts: tuple[str, ...] = LAYOUT_NAMES) -> DataFrame:
    """Run the job for every layout on each day of the month, then judge each stored result by the days before.

    A layout's days run in order; the layouts run side by side, as their tables and snapshots are apart.
    """
    root = fresh_folder(spark, "monitored-jobs")
    database = fresh_database(spark, root)
    first, last = month_bounds(*year_month)

    def run_days(name: str) -> None:
        source = in_pickup_order(spark, batch_path(tables_dir, name), root)
        for i in range((last - first).days + 1):
            run_job(spark, source, root, database, day=first + dt.timedelta(days=i))

    with ThreadPoolExecutor(len(layouts)) as pool:
        list(pool.map(run_days, layouts))
    return judge_runs(spark, root).select("layout", "batch_date", "kind", "rule_type", "value", "outcome", "n_history", "mean", "stddev", "is_anomaly")


def lasting_metric_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting changes in the level of each recorded metric, with the day on which they began."""
    series = latest_history(spark, tables_dir).select("context", "metric", "batch_date", "value")
    return A.lasting_shifts(series, ["context", "metric"])


def value_drift_by_day(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Per layout, day and amount, how far the distribution of fares, distances and durations lies from that of the week before."""
    amounts = {"yellow": ("fare_amount", "trip_distance"), "green": ("fare_amount", "trip_distance"), "fhvh": ("base_passenger_fare", "trip_miles"), "fhv": ()}
    parts = []
    for name, columns in amounts.items():
        layout, clean = LAYOUTS_BY_NAME[name], clean_month(spark, tables_dir, name, year_month)
        watched = {c: F.col(c) for c in columns} | {"duration_minutes": duration_minutes(layout.pickup, layout.dropoff)}
        parts.append((name, value_drift(clean.withColumn("batch_date", F.to_date(layout.pickup)), watched)))
    return _by_layout(parts)


def numeric_drift(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Per layout, numeric column and day, how far the column's distribution lies from that of the week before.

    A distance counts as drift if chance alone would exceed it about once in a thousand days.
    """
    days, parts = month_days(spark, *year_month).select("batch_date"), []
    for name in LAYOUT_NAMES:
        layout, clean = LAYOUTS_BY_NAME[name], clean_month(spark, tables_dir, name, year_month)
        watched = {f.name: F.col(f.name) for f in clean.schema.fields if isinstance(f.dataType, NumericType) and f.name not in DATE_KEYS}
        parts.append((name, value_drift(clean.withColumn("batch_date", F.to_date(layout.pickup)), watched, days=days)))
    n_day, n_history = F.col("n_day"), F.col("n_history")
    chance = 1.95 * F.sqrt((n_day + n_history) / F.nullif(n_day * n_history, F.lit(0)))
    return _by_layout(parts).withColumnsRenamed({"rows": "n_day", "baseline_rows": "n_history"}).select(
        "layout", "column_name", "batch_date", "n_day", "n_history", "distance", (F.col("distance") > chance).alias("is_drift"))


def unusual_trips(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH, learn_until: dt.date = LEARN_UNTIL, times: float = 10.0) -> DataFrame:
    """Trips of the month's second half with the fare that the first half leads to expect, flagged where
    they miss it by more than ``times`` the layout's median miss."""
    first, last = month_bounds(*year_month)
    taxi = ("fare_amount", "trip_distance", "trip_duration")
    parts = []
    for name, (fare, *values) in {"yellow": taxi, "green": taxi, "fhvh": ("base_passenger_fare", "trip_miles", "trip_time / 60")}.items():
        layout, raw = LAYOUTS_BY_NAME[name], raw_batch(spark, tables_dir, name)
        fare, values = F.expr(fare), [F.expr(v) for v in values]
        model = learn_prices(clean_layout(raw, layout, first, last=learn_until), fare, values)
        later = clean_layout(raw, layout, learn_until + dt.timedelta(days=1), last=last)
        expected = model.expected(values) if model else F.lit(None).cast("double")
        miss = F.abs(F.nanvl(fare, F.lit(None).cast("double")) - expected)
        usual = exact_median(later, miss) if model else None
        pickup_zone, dropoff_zone = zone_columns(later)
        parts.append((name, later.select(
            F.col(layout.pickup).alias("pickup_datetime"), F.col(layout.dropoff).alias("dropoff_datetime"), pickup_zone.alias("pickup_zone"), dropoff_zone.alias("dropoff_zone"),
            fare.alias("fare"), expected.alias("expected_fare"), (miss > F.lit(usual).cast("double") * times).alias("is_unusual"))))
    return _by_layout(parts)


def metrics_of_periods(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Store each layout's days as states, then report the trailing week and the month to date at every day."""
    path = fresh_folder(spark, "day-states")
    for name in LAYOUT_NAMES:
        layout, clean = LAYOUTS_BY_NAME[name], clean_month(spark, tables_dir, name, year_month)
        zones = [F.col(resolve_name(clean.columns, c)) for c in ("PULocationID", "DOLocationID")]
        S.store_states(S.day_states(clean, name, F.to_date(layout.pickup), *zones, duration_minutes(layout.pickup, layout.dropoff)), path)
    first, _ = month_bounds(*year_month)
    week = F.greatest(F.date_sub("batch_date", 6), F.lit(first))
    starts = F.inline(F.array(F.struct(F.lit("7_days").alias("period"), week.alias("start_date")), F.struct(F.lit("month_to_date").alias("period"), F.lit(first).alias("start_date"))))
    days = month_days(spark, *year_month).select(F.col("batch_date").alias("end_date"), "batch_date")
    periods = days.select("end_date", "batch_date", starts).drop("batch_date").withColumn("layout", F.explode(F.array(*map(F.lit, LAYOUT_NAMES))))
    return S.period_metrics(spark, path, periods, {"median_minutes": 0.5, "p95_minutes": 0.95})
