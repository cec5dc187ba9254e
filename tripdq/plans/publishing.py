"""Publishing beyond one table per layout: all layouts as one table, and only trips that pass the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.functions.timestamps import duration_minutes
from tripdq.functions.values import resolve_name
from tripdq.session import fresh_folder
from tripdq.sources.layouts import DATE_KEYS, Layout
from tripdq.sources.tables import create_trip_table, unregister_partitions, write_partitioned

# What the common columns are called in each layout; a layout without one has NULL there.
COMMON_COLUMNS = {
    "yellow": {"sender": "VendorID", "miles": "trip_distance", "fare": "fare_amount", "tip": "tip_amount"},
    "green": {"sender": "VendorID", "miles": "trip_distance", "fare": "fare_amount", "tip": "tip_amount"},
    "fhvh": {"sender": "hvfhs_license_num", "miles": "trip_miles", "fare": "base_passenger_fare", "tip": "tips"},
    "fhv": {"sender": "dispatching_base_num"},
}
UNIFIED_DDL = (
    "sender STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, pickup_zone INT, dropoff_zone INT, "
    "pickup_borough STRING, dropoff_borough STRING, minutes DOUBLE, miles DOUBLE, fare DOUBLE, tip DOUBLE"
)


def zone_columns(df: DataFrame) -> tuple[Column, Column]:
    """The pickup and dropoff zone of cleaned trips, however the layout spells them."""
    return tuple(F.col(resolve_name(df.columns, c)) for c in ("PULocationID", "DOLocationID"))


def unified_trips(clean: DataFrame, layout: Layout, zones: DataFrame) -> DataFrame:
    """Cleaned trips of one layout in the common columns, then the date keys.

    ``zones`` has ``zone_id`` and ``borough``; a zone listed twice counts once. A trip whose zone is
    missing or not listed has no borough.
    """
    own, (pickup_zone, dropoff_zone) = COMMON_COLUMNS[layout.name], zone_columns(clean)
    number = lambda name: (F.col(own[name]) if name in own else F.lit(None)).cast("double").alias(name)
    trips = clean.select(
        F.col(own["sender"]).cast("string").alias("sender"), F.col(layout.pickup).alias("pickup_datetime"), F.col(layout.dropoff).alias("dropoff_datetime"),
        pickup_zone.cast("int").alias("pickup_zone"), dropoff_zone.cast("int").alias("dropoff_zone"),
        duration_minutes(layout.pickup, layout.dropoff).alias("minutes"), number("miles"), number("fare"), number("tip"), *DATE_KEYS)
    for end in ("pickup", "dropoff"):
        boroughs = zones.where("zone_id IS NOT NULL").groupBy(F.col("zone_id").cast("int").alias(f"{end}_zone")).agg(F.min("borough").alias(f"{end}_borough"))
        trips = trips.join(boroughs, f"{end}_zone", "left")
    return trips.select("sender", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough",
                        "minutes", "miles", "fare", "tip", *DATE_KEYS)


def create_unified_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the common table, partitioned by layout and date keys.

    Its own overwrite mode makes a write replace a layout whole, whatever the session's setting.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({UNIFIED_DDL}, layout STRING, year INT, month INT, day INT) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (layout, year, month, day) LOCATION '{location}'"
    )


def publish_unified(spark: SparkSession, clean: DataFrame, layout: Layout, zones: DataFrame, table: str) -> None:
    """Replace all of one layout's rows in the common table; the other layouts' stay.

    A run that fails midway leaves the layout incomplete until it is run again.
    """
    rows = unified_trips(clean, layout, zones).hint("rebalance", *DATE_KEYS)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (layout = '{layout.name}', year, month, day) SELECT * FROM {{rows}}", rows=rows)


def trip_rules(clean: DataFrame, zones: DataFrame, fare_range: tuple[float, float] = (0.0, 400_000.0)) -> tuple[DataFrame, dict[str, Column]]:
    """The rules that a trip must keep to be published, as columns that are true where it breaks them.

    ``bad_fare``: the fare is missing or out of range. ``bad_vendor``: no vendor. ``bad_zone``: a zone
    that is not listed; NULL and 0 mean that there is none. A rule whose column the layout lacks is
    never broken. Returned with the trips, which carry two helper columns for the zone rule.
    """
    names = {c.lower(): c for c in clean.columns}
    listed = zones.select(F.col("zone_id").cast("int").alias("__zone")).dropna().distinct()
    out, unlisted = clean, F.lit(False)
    for i, zone in enumerate(zone_columns(clean)):
        out = out.join(listed.select(F.col("__zone").alias(f"__zone_{i}")), zone == F.col(f"__zone_{i}"), "left")
        unlisted = unlisted | (F.coalesce(zone, F.lit(0)) != 0) & F.col(f"__zone_{i}").isNull()
    never = F.lit(False)
    # NaN compares greater than any number, so it is out of range.
    fare = ~F.coalesce(F.col(names["fare_amount"]).between(*fare_range), F.lit(False)) if "fare_amount" in names else never
    vendor = F.col(names["vendorid"]).isNull() if "vendorid" in names else never
    return out, {"bad_fare": fare, "bad_vendor": vendor, "bad_zone": unlisted}


def publish_passing(spark: SparkSession, clean: DataFrame, layout: Layout, zones: DataFrame, database: str, root: str, thin_day: int = 100) -> DataFrame:
    """Publish the trips that pass ``trip_rules``, and account for every cleaned trip.

    Three tables of ``database``, stored under ``root`` and partitioned by date keys, receive the trips:
    ``<layout>_tripdata`` those that pass; ``<layout>_quarantine`` those that break a rule, whole, with
    the names of these rules in ``broken_rules``; ``<layout>_held`` the rest of days of which ``thin_day``
    or fewer trips pass. A rerun replaces the batch's days in all three, so a day that has moved from
    one to another is in one only. Read the tables by name: a day taken out of a table may leave its
    files behind.

    Returns one row per date keys of the batch, NULL keys included: ``total_rows``, the trips that break
    each rule, and ``quarantined_rows``, ``held_rows`` and ``published_rows``, which add up to the total.
    """
    trips, rules = trip_rules(clean, zones)
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    # Judged once: what is counted is what is written, also if a task runs again.
    judged_at, days_at = fresh_folder(spark, "judged-trips"), fresh_folder(spark, "judged-days")
    trips.select(*clean.columns, broken.alias("broken_rules")).write.parquet(judged_at)
    judged = spark.read.parquet(judged_at)
    passes = F.size("broken_rules") == 0
    counts = judged.groupBy(*DATE_KEYS).agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.array_contains("broken_rules", name)).alias(name) for name in rules], F.count_if(passes).alias("passing"))
    held = F.col("passing") <= thin_day
    counts.select(
        *DATE_KEYS, "total_rows", *rules, (F.col("total_rows") - F.col("passing")).alias("quarantined_rows"),
        F.when(held, F.col("passing")).otherwise(0).alias("held_rows"), F.when(held, 0).otherwise(F.col("passing")).alias("published_rows"),
    ).write.parquet(days_at)
    days = spark.read.parquet(days_at)

    thin = days.where("held_rows > 0").select(*[F.col(k).alias(f"__{k}") for k in DATE_KEYS])
    same_day = F.lit(True)
    for k in DATE_KEYS:
        same_day = same_day & F.col(k).eqNullSafe(F.col(f"__{k}"))
    passing = judged.where(passes).drop("broken_rules")
    places = {
        layout.table: ("published_rows", passing.join(thin, same_day, "left_anti")),
        f"{layout.name}_quarantine": ("quarantined_rows", judged.where(~passes)),
        f"{layout.name}_held": ("held_rows", passing.join(thin, same_day, "left_semi")),
    }
    for name, (count, rows) in places.items():
        table = f"{database}.{name}"
        create_trip_table(spark, layout, table, f"{root}/{name}")
        keys = lambda condition: map(tuple, days.where(condition).select(*DATE_KEYS).toLocalIterator())
        write_partitioned(spark, rows, table, days=keys(F.col(count) > 0))
        unregister_partitions(spark, table, keys(F.col(count) == 0))
    return days
