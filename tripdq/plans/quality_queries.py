"""Ready-made quality queries: suites, single rules and daily metrics over cleaned batches.

Every suite runs as one grouped aggregation over one scan of its batch; grouping by the date keys
pre-aggregates per task before the shuffle, so even a day holding a third of all rows is reduced
map-side to one row per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.operators import cleaning as C
from tripdq.operators import quality as Q
from tripdq.operators.metrics import (
    column_profile,
    column_quantiles,
    daily_counts,
    daily_metrics_long,
    duplicate_rows,
    fare_consistency,
    late_arrivals,
    share_drift,
    zone_quality,
)
from tripdq.plans.common import (
    BATCH_MONTH,
    DEFAULT_DAY,
    LAYOUT_NAMES,
    clean_batch,
    clean_month,
    month_days,
    raw_batch,
)
from tripdq.sources.layouts import DATE_KEYS, LAYOUTS_BY_NAME
from tripdq.sources.scan import read_table


def _day_keys(spark: SparkSession, day: dt.date) -> DataFrame:
    return spark.createDataFrame([(day.year, day.month, day.day)], "year INT, month INT, day INT")


def default_suite_on_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The default suite over one cleaned yellow day; six rows even if the day has no trips."""
    clean = clean_batch(spark, tables_dir, "yellow", day)
    return Q.evaluate_suite(clean, Q.DEFAULT_SUITE, DATE_KEYS, expected=_day_keys(spark, day))


def default_suite_by_day(spark: SparkSession, tables_dir: str, layout: str = "yellow") -> DataFrame:
    """The default suite per pickup day of a cleaned layout; NULL date keys form their own group."""
    return Q.evaluate_suite(clean_batch(spark, tables_dir, layout), Q.DEFAULT_SUITE, DATE_KEYS)


def default_suite_by_day_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which pickup days did cleaned yellow trips fail a default rule, and which one."""
    return default_suite_by_day(spark, tables_dir, "yellow")


def default_suite_by_day_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite per pickup day of cleaned green trips."""
    return default_suite_by_day(spark, tables_dir, "green")


def default_suite_by_day_fhvh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite per pickup day of high-volume for-hire trips; fare and vendor are missing."""
    return default_suite_by_day(spark, tables_dir, "fhvh")


def default_suite_by_day_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite per pickup day of for-hire trips; the zone column resolves ignoring case."""
    return default_suite_by_day(spark, tables_dir, "fhv")


def strict_suite_by_day_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named strict suite (rows over 1000, fare 1 to 100) per pickup day of cleaned yellow trips."""
    clean = clean_batch(spark, tables_dir, "yellow")
    return Q.evaluate_suite(clean, Q.STRICT_SUITE, DATE_KEYS, details=True)


# Rule sets in a catalog go to a layout by the prefix of their name; longer prefixes first.
RULESET_PREFIXES = (("fhvhv_", "fhvh"), ("yellow_", "yellow"), ("green_", "green"), ("fhv_", "fhv"))


# Checks evaluated in one aggregation; a larger catalog takes more scans, not a wider plan.
CHECKS_PER_SCAN = 300


def layout_of_ruleset(ruleset: str) -> str:
    """The layout a rule set watches; a name that fits none is an error, not an empty result."""
    for prefix, layout in RULESET_PREFIXES:
        if ruleset.startswith(prefix):
            return layout
    raise ValueError(f"rule set {ruleset!r} names no trip layout: expected a prefix of {[p for p, _ in RULESET_PREFIXES]}")


def catalog_suites_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule set of the rule catalog on its layout's cleaned trips, per pickup day.

    The rule sets of one layout are evaluated together, CHECKS_PER_SCAN checks in each scan.
    """
    suites = Q.suites_from_catalog(read_table(spark, tables_dir, "dq_rules"))
    per_layout: dict[str, list[Q.Check]] = {}
    for ruleset, checks in sorted(suites.items()):
        per_layout.setdefault(layout_of_ruleset(ruleset), []).extend(checks)
    parts = [
        Q.evaluate_suite(clean_batch(spark, tables_dir, layout), checks[i : i + CHECKS_PER_SCAN], DATE_KEYS, details=True, ids=True)
        for layout, checks in per_layout.items()
        for i in range(0, len(checks), CHECKS_PER_SCAN)
    ]
    return reduce(DataFrame.unionByName, parts)


def default_suite_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite per pickup day for all four cleaned layouts, with a layout column."""
    parts = [
        default_suite_by_day(spark, tables_dir, name).select(F.lit(name).alias("layout"), "*")
        for name in LAYOUT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def default_suite_for_month(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """The default suite for every day of the batch month; a day without trips still fails."""
    clean = clean_month(spark, tables_dir, "yellow", year_month)
    days = month_days(spark, *year_month).select(*DATE_KEYS)
    return Q.evaluate_suite(clean, Q.DEFAULT_SUITE, DATE_KEYS, expected=days)


def default_suite_whole_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite once over the whole cleaned yellow batch, stray days included."""
    return Q.evaluate_suite(clean_batch(spark, tables_dir, "yellow"), Q.DEFAULT_SUITE)


# The default suite's rule kinds pointed at the orders table.
ORDERS_SUITE = (
    Q.rule_values_between("o_totalprice", 0, 400000),
    Q.rule_row_count(">", 100),
    Q.rule_column_count(">", 5),
    Q.rule_is_complete("o_custkey"),
    Q.metric_distinct_count("o_orderstatus"),
    Q.metric_row_count(),
)

# A suite over line items: discount range, volume, width, ship dates and suppliers.
LINEITEM_SUITE = (
    Q.rule_values_between("l_discount", 0, 0.1),
    Q.rule_row_count(">", 1000),
    Q.rule_column_count(">", 5),
    Q.rule_is_complete("l_shipdate"),
    Q.metric_distinct_count("l_suppkey"),
    Q.metric_row_count(),
)


def rules_on_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite's rule kinds over the whole orders table, in one pass."""
    return Q.evaluate_suite(read_table(spark, tables_dir, "orders"), ORDERS_SUITE)


def rules_on_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rule suite over the whole lineitem table, in one pass."""
    return Q.evaluate_suite(read_table(spark, tables_dir, "lineitem"), LINEITEM_SUITE)


def fare_rule_by_day(spark: SparkSession, tables_dir: str, low: float = 0.0, high: float = 400000.0) -> DataFrame:
    """Per pickup day: share of fares in ``[low, high]``, violations, and the verdict."""
    clean = clean_batch(spark, tables_dir, "yellow")
    fare = F.col("fare_amount")
    ok = F.coalesce(fare.between(F.lit(low), F.lit(high)) & ~F.isnan(fare), F.lit(False))
    counts = clean.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("good"))
    return counts.select(
        *DATE_KEYS,
        F.try_divide(F.col("good").cast("double"), F.col("n").cast("double")).alias("value"),
        (F.col("n") - F.col("good")).alias("violations"),
        F.when(F.col("good") == F.col("n"), Q.PASSED).otherwise(Q.FAILED).alias("outcome"),
    )


def row_count_rule_by_day(spark: SparkSession, tables_dir: str, minimum: int = 100) -> DataFrame:
    """Per pickup day: number of cleaned trips and whether it exceeds ``minimum``."""
    counts = daily_counts(clean_batch(spark, tables_dir, "yellow"), "row_count")
    return counts.select(
        *DATE_KEYS,
        "row_count",
        F.when(F.col("row_count") > minimum, Q.PASSED).otherwise(Q.FAILED).alias("outcome"),
    )


def vendor_complete_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: share of trips with a vendor, trips without one, and the verdict."""
    clean = clean_batch(spark, tables_dir, "yellow")
    counts = clean.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.count("VendorID").alias("nn"))
    return counts.select(
        *DATE_KEYS,
        F.try_divide(F.col("nn").cast("double"), F.col("n").cast("double")).alias("completeness"),
        (F.col("n") - F.col("nn")).alias("null_rows"),
        F.when(F.col("nn") == F.col("n"), Q.PASSED).otherwise(Q.FAILED).alias("outcome"),
    )


def column_count_by_layout(spark: SparkSession, tables_dir: str, minimum: int = 5) -> DataFrame:
    """Width of each cleaned layout, derived columns included, and whether it exceeds ``minimum``."""
    check = (Q.rule_column_count(">", minimum),)
    parts = []
    for name in LAYOUT_NAMES:
        result = Q.evaluate_suite(clean_batch(spark, tables_dir, name), check)
        parts.append(
            result.select(
                F.lit(name).alias("layout"),
                F.col("value").cast("int").alias("column_count"),
                "outcome",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def distinct_pickup_zones_by_day(spark: SparkSession, tables_dir: str, approx: bool = False) -> DataFrame:
    """Per pickup day of cleaned yellow trips: distinct pickup zones (exact or estimated) and rows."""
    clean = clean_batch(spark, tables_dir, "yellow")
    zones = F.approx_count_distinct("PULocationID", 0.01) if approx else F.count_distinct("PULocationID")
    return clean.groupBy(*DATE_KEYS).agg(
        zones.cast("bigint").alias("distinct_zones"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_pickup_zones_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``distinct_pickup_zones_by_day`` with a HyperLogLog estimate of the zones."""
    return distinct_pickup_zones_by_day(spark, tables_dir, approx=True)


def row_count_by_layout_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume of each cleaned layout; NULL date keys form their own group."""
    parts = [
        daily_counts(clean_batch(spark, tables_dir, name), "row_count").select(
            F.lit(name).alias("layout"), *DATE_KEYS, "row_count"
        )
        for name in LAYOUT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def yellow_daily_metrics(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """The four monitored metrics of cleaned yellow trips per day of the batch month, long layout."""
    clean = clean_month(spark, tables_dir, "yellow", year_month)
    days = month_days(spark, *year_month)
    return daily_metrics_long(clean, days, LAYOUTS_BY_NAME["yellow"]).select(
        F.lit("yellow_tripdata").alias("context"), F.lit("yellow").alias("layout"), "batch_date", "metric", "value"
    )


def stray_partitions(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Partitions outside the batch month, or with unknown date, that publishing each whole batch would touch."""
    year, month = year_month
    parts = []
    for name in LAYOUT_NAMES:
        counts = daily_counts(clean_batch(spark, tables_dir, name), "rows")
        in_month = (F.col("year") == year) & (F.col("month") == month)
        parts.append(
            counts.where(~F.coalesce(in_month, F.lit(False))).select(F.lit(name).alias("layout"), *DATE_KEYS, "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def cleaning_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi layout and raw pickup day: rows in, dropped by the fare cap, by the duration, kept.

    Every raw row lands in exactly one of the three outcomes, so
    ``input_rows = dropped_fare + dropped_duration + kept_rows``. One scan and one aggregation
    per layout; the flags reuse the cleaning chain's own expressions.
    """
    parts = []
    for name in ("yellow", "green"):
        layout = LAYOUTS_BY_NAME[name]
        staged = C.floor_values(C.prepare(raw_batch(spark, tables_dir, name), layout, fill=True), layout.floor_columns)
        staged = C.add_duration(staged, layout.pickup, layout.dropoff)
        low, high = layout.fare_range
        fare_ok = F.coalesce(F.col(layout.fare_column).between(low, high), F.lit(False))
        duration_ok = F.coalesce(F.col(C.DURATION) > 0, F.lit(False))
        counts = staged.groupBy(*DATE_KEYS).agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~fare_ok).alias("dropped_fare"),
            F.count_if(fare_ok & ~duration_ok).alias("dropped_duration"),
            F.count_if(fare_ok & duration_ok).alias("kept_rows"),
        )
        parts.append(counts.select(F.lit(name).alias("layout"), "*"))
    return reduce(DataFrame.unionByName, parts)


def failed_checks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the failed default-suite rules, per layout and pickup day: what an alert would list."""
    return default_suite_all_layouts(spark, tables_dir).where(F.col("outcome") == Q.FAILED)


# Numeric columns of a cleaned yellow batch worth profiling: amounts, distance, passengers, duration.
YELLOW_PROFILE_COLUMNS = [
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "trip_duration",
]


def yellow_column_profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day of cleaned yellow trips, a profile of each numeric column."""
    return column_profile(clean_batch(spark, tables_dir, "yellow"), YELLOW_PROFILE_COLUMNS)


def duplicate_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and raw pickup day, exact duplicate trip rows in the incoming batches."""
    parts = []
    for name in LAYOUT_NAMES:
        layout = LAYOUTS_BY_NAME[name]
        raw = C.add_date_keys(
            C.normalize_timestamps(raw_batch(spark, tables_dir, name), (layout.pickup, layout.dropoff)), layout.pickup
        )
        parts.append(duplicate_rows(raw).select(F.lit(name).alias("layout"), "*"))
    return reduce(DataFrame.unionByName, parts)


def yellow_column_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day of cleaned yellow trips, approximate quartiles and 99th percentile of each numeric column."""
    return column_quantiles(clean_batch(spark, tables_dir, "yellow"), YELLOW_PROFILE_COLUMNS)


def zone_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned layout and pickup day, how many pickup and dropoff zones are missing, unknown or invalid."""
    zones = {"pickup": "PULocationID", "dropoff": "DOLocationID"}
    parts = [
        zone_quality(clean_batch(spark, tables_dir, name), zones).select(F.lit(name).alias("layout"), "*")
        for name in LAYOUT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


# Column naming who reported each trip, per layout.
REPORTER_COLUMNS = {"yellow": "VendorID", "green": "VendorID", "fhvh": "hvfhs_license_num", "fhv": "dispatching_base_num"}


def reporter_share_drift(spark: SparkSession, tables_dir: str, year_month=BATCH_MONTH) -> DataFrame:
    """Per layout and day of the batch month, drift of the vendors', licensees' or bases' trip shares
    against the previous seven days (population stability index)."""
    parts = []
    for name, column in REPORTER_COLUMNS.items():
        clean = clean_month(spark, tables_dir, name, year_month)
        dated = clean.select(F.make_date("year", "month", "day").alias("batch_date"), F.col(column).cast("string").alias("reporter"))
        parts.append(share_drift(dated, "reporter").select(F.lit(name).alias("layout"), "*"))
    return reduce(DataFrame.unionByName, parts)


def fare_consistency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and pickup day, cleaned trips with an implausible fare per minute or per mile.

    For-hire trips carry no fare, so their rule fails for the missing column, with no counts.
    """
    taxi = (F.col("fare_amount"), F.col("trip_duration"), F.col("trip_distance"))
    inputs = {"yellow": taxi, "green": taxi, "fhvh": (F.col("base_passenger_fare"), F.col("trip_time") / 60, F.col("trip_miles"))}
    failed = F.col("outside_any") > 0
    parts = [
        fare_consistency(clean_batch(spark, tables_dir, name), *columns).select(
            F.lit(name).alias("layout"), "*",
            F.when(failed, Q.FAILED).otherwise(Q.PASSED).alias("outcome"), F.when(failed, "violated").alias("reason"))
        for name, columns in inputs.items()
    ]
    without_fare = daily_counts(clean_batch(spark, tables_dir, "fhv"), "total_rows").select(
        F.lit("fhv").alias("layout"), *DATE_KEYS, "total_rows",
        *[F.lit(None).cast("long").alias(c) for c in ("outside_per_minute", "outside_per_mile", "outside_any", "unknown_rows")],
        F.lit(Q.FAILED).alias("outcome"), F.lit("missing_column").alias("reason"))
    return reduce(DataFrame.unionByName, [*parts, without_fare])


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and pickup day, cleaned trips that came in a later run than the day's first ones."""
    senders = {"yellow": ("VendorID", "vendor_id"), "green": ("VendorID", "vendor_id"),
               "fhvh": ("dispatching_base_num", "base_num"), "fhv": ("dispatching_base_num", "base_num")}
    files = read_table(spark, tables_dir, "trip_files")
    parts = []
    for name, (column, logged) in senders.items():
        own = files.where(F.col("layout") == name).select("pickup_date", F.col(logged).alias("sender"), "received_at")
        parts.append(late_arrivals(clean_batch(spark, tables_dir, name), column, own).select(F.lit(name).alias("layout"), "*"))
    return reduce(DataFrame.unionByName, parts)
