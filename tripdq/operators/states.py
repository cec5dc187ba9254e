"""Daily metrics kept as states that can be merged, so that any period is reported without its trips.

A day's state is one row: a count, sketches of distinct values and a sketch of a distribution. Sketches
of several days merge into that of all their rows, with the same error bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct counts err by about 0.4 %, ranks by about 0.4 % of the rows.
DISTINCT_SIZE, QUANTILE_SIZE = 16, 800

STATES = "layout string, batch_date date, trips bigint, zones binary, routes binary, minutes binary"


def day_states(trips: DataFrame, layout: str, day: Column, pickup_zone: Column, dropoff_zone: Column, minutes: Column) -> DataFrame:
    """One state for each ``day`` of ``trips``; missing zones and minutes are left out of its sketches."""
    route = F.when(pickup_zone.isNotNull() & dropoff_zone.isNotNull(), F.concat_ws(">", pickup_zone, dropoff_zone))
    rows = trips.select(day.alias("batch_date"), pickup_zone.cast("bigint").alias("zone"), route.alias("route"), minutes.cast("double").alias("minutes"))
    return rows.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg("zone", DISTINCT_SIZE).alias("zones"), F.hll_sketch_agg("route", DISTINCT_SIZE).alias("routes"),
        F.kll_sketch_agg_double("minutes", QUANTILE_SIZE).alias("minutes")).select(F.lit(layout).alias("layout"), "*")


def store_states(states: DataFrame, path: str) -> None:
    """Keep ``states`` at ``path``; a layout's day that comes again replaces its own state."""
    (states.repartition("layout").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("layout", "batch_date").parquet(path))


def period_metrics(spark: SparkSession, path: str, periods: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Report each of ``periods`` (``layout``, ``period``, ``start_date``, ``end_date``) from the states stored at ``path``.

    Adds ``trips``, estimates of ``pickup_zones`` and ``routes``, and the named ``quantiles`` of minutes. A
    period without trips has counts of 0, and NULL quantiles like one without known minutes.
    """
    states = spark.read.schema(STATES).parquet(path)
    days = periods.select("*", F.explode(F.sequence("start_date", "end_date")).alias("batch_date"))
    merged = days.join(states, ["layout", "batch_date"], "left").groupBy("layout", "period", "end_date").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.hll_union_agg("zones").alias("zones"), F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("minutes").alias("minutes"))
    distinct = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    known = F.coalesce(F.kll_sketch_get_n_double("minutes"), F.lit(0)) > 0
    return merged.select("layout", "period", "end_date", "trips", distinct("zones").alias("pickup_zones"), distinct("routes").alias("routes"),
                         *[F.when(known, F.kll_sketch_get_quantile_double("minutes", F.lit(q))).alias(name) for name, q in quantiles.items()])
