"""Drift of numeric columns: how far each day's distribution lies from that of the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def value_drift(
    df: DataFrame,
    columns: dict[str, Column],
    day: str = "batch_date",
    baseline_days: int = 7,
    threshold: float = 0.1,
    parts: int = 64,
    days: DataFrame | None = None,
) -> DataFrame:
    """Per day and column: two-sample Kolmogorov-Smirnov distance to the previous days.

    The distance is the largest gap between the share of the day's values up to some value and that
    of its baseline, the ``baseline_days`` calendar days before it. It sees a change of spread or
    shape that leaves mean and median alone. ``drifted`` is ``distance > threshold``; both are NULL
    for a day without baseline values. NULL and NaN values and rows without a day are left out, and
    so is a day on which a column has no other values. With ``days``, a table of distinct days, the
    result has a row for each of them and each column instead, with values or without.

    Equal values are counted first, so that all later steps grow with distinct values, not rows. Each
    column's range of values is cut into ``parts``; running shares are taken inside a part and then
    carried over from part to part, so that no task sorts all values of a day.
    """
    named = [F.struct(F.lit(n).alias("column_name"), F.nanvl(c.cast("double"), F.lit(None).cast("double")).alias("value")) for n, c in columns.items()]
    values = df.where(F.col(day).isNotNull()).select(F.col(day).alias("__day"), F.inline(F.array(*named))).where("value IS NOT NULL")
    counts = values.groupBy("__day", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    lag = F.col("__lag")
    sides = (
        counts.withColumn("__lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("__day", lag).alias("__day"), "column_name", "value")
        .agg(F.sum(F.when(lag == 0, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(lag > 0, F.col("n")).otherwise(0)).alias("base_n"))
    )
    group = ["__day", "column_name"]
    totals = sides.groupBy(*group).agg(F.sum("n").alias("rows"), F.sum("base_n").alias("baseline_rows"))
    if days is None:
        totals = totals.where("rows > 0")
    edges = counts.groupBy("column_name").agg(F.percentile_approx("value", [i / parts for i in range(1, parts)], 10_000).alias("edges"))

    gap = lambda n, base_n: n / F.nullif(F.col("rows"), F.lit(0)) - base_n / F.nullif(F.col("baseline_rows"), F.lit(0))
    # One row per watched column, so sent to every task instead of gathering a column's values in one.
    placed = sides.join(totals, group).join(F.broadcast(edges), "column_name").withColumn("part", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    inside = Window.partitionBy(*group, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("gap", gap(F.sum("n").over(inside), F.sum("base_n").over(inside)))
    by_part = running.groupBy(*group, "rows", "baseline_rows", "part").agg(
        F.min("gap").alias("low"), F.max("gap").alias("high"), F.sum("n").alias("n"), F.sum("base_n").alias("base_n"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = gap(*[F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "base_n")])
    carried = by_part.withColumn("before", before)
    widest = F.max(F.greatest(F.abs(F.col("before") + F.col("low")), F.abs(F.col("before") + F.col("high"))))
    found = carried.groupBy(*group, "rows", "baseline_rows").agg(widest.alias("distance"))
    if days is not None:
        every = days.select(F.col(day).alias("__day"), F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
        found = every.join(found, group, "left").fillna(0, ["rows", "baseline_rows"])
    return found.select(
        F.col("__day").alias(day), "column_name", "rows", "baseline_rows", "distance", (F.col("distance") > threshold).alias("drifted"))
