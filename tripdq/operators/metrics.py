"""Daily quality metrics of cleaned batches, in wide or long (metric history) layout.

Metrics are computed with one grouped aggregation per batch. A calendar of expected days is
left-joined to the aggregated rows (one row per day on both sides, so the join is small), so a
day without trips still appears: counts 0 and shares NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tripdq.functions.values import resolve_name
from tripdq.sources.layouts import DATE_KEYS, Layout

ROW_COUNT = "row_count"
DISTINCT_PICKUP_ZONES = "distinct_pickup_zones"
VENDOR_COMPLETENESS = "vendor_completeness"
FARE_IN_RANGE_RATIO = "fare_in_range_ratio"

COUNT_METRICS = (ROW_COUNT, DISTINCT_PICKUP_ZONES)
TAXI_METRICS = (ROW_COUNT, DISTINCT_PICKUP_ZONES, VENDOR_COMPLETENESS, FARE_IN_RANGE_RATIO)

FARE_RULE_RANGE = (0.0, 400000.0)


def daily_counts(df: DataFrame, name: str = ROW_COUNT) -> DataFrame:
    """Rows per ``year, month, day`` group, duplicates included; NULL keys form a group."""
    return df.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias(name))


def metrics_for(layout: Layout) -> tuple[str, ...]:
    return TAXI_METRICS if layout.defaults is not None else COUNT_METRICS


def _aggregates(df: DataFrame, metrics: tuple[str, ...]) -> dict[str, Column]:
    zone = resolve_name(df.columns, "PULocationID")
    aggs: dict[str, Column] = {"__rows": F.count(F.lit(1))}
    if DISTINCT_PICKUP_ZONES in metrics:
        aggs["__zones"] = F.count_distinct(zone) if zone else F.lit(None).cast("bigint")
    if VENDOR_COMPLETENESS in metrics:
        aggs["__vendors"] = F.count("VendorID")
    if FARE_IN_RANGE_RATIO in metrics:
        fare = F.col("fare_amount")
        low, high = FARE_RULE_RANGE
        aggs["__fares"] = F.count_if(F.coalesce(fare.between(low, high) & ~F.isnan(fare), F.lit(False)))
    return aggs


def daily_metrics(df: DataFrame, days: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """One row per day of ``days`` (``year, month, day, batch_date``) with one column per metric."""
    aggs = _aggregates(df, metrics)
    per_day = df.groupBy(*DATE_KEYS).agg(*[c.alias(n) for n, c in aggs.items()])
    joined = days.join(per_day, on=list(DATE_KEYS), how="left")
    n = F.coalesce(F.col("__rows"), F.lit(0))
    values = {
        ROW_COUNT: n.cast("double"),
        DISTINCT_PICKUP_ZONES: F.coalesce(F.col("__zones"), F.lit(0)).cast("double")
        if DISTINCT_PICKUP_ZONES in metrics
        else None,
        VENDOR_COMPLETENESS: F.try_divide(F.col("__vendors").cast("double"), n.cast("double"))
        if VENDOR_COMPLETENESS in metrics
        else None,
        FARE_IN_RANGE_RATIO: F.try_divide(F.col("__fares").cast("double"), n.cast("double"))
        if FARE_IN_RANGE_RATIO in metrics
        else None,
    }
    return joined.select(*DATE_KEYS, "batch_date", *[values[m].alias(m) for m in metrics])


def daily_metrics_long(
    df: DataFrame, days: DataFrame, layout: Layout, metrics: tuple[str, ...] | None = None
) -> DataFrame:
    """The layout's metrics per expected day as ``batch_date, metric, value`` rows."""
    metrics = metrics or metrics_for(layout)
    wide = daily_metrics(df, days, metrics)
    return wide.unpivot(["batch_date"], list(metrics), "metric", "value")


def column_profile(df: DataFrame, columns: list[str], by: tuple[str, ...] | list[str] = DATE_KEYS) -> DataFrame:
    """Per group and column: rows, non-NULL values, minimum, maximum, mean and sample deviation.

    All columns are profiled in one grouped aggregation (one scan, partial aggregation), then
    turned into one row per column by a projection.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"__n{i}"),
            F.min(v).alias(f"__min{i}"),
            F.max(v).alias(f"__max{i}"),
            F.avg(v).alias(f"__mean{i}"),
            F.stddev_samp(v).alias(f"__sd{i}"),
        ]
    grouped = df.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("non_null"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__max{i}").alias("max"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__sd{i}").alias("stddev"),
        )
        for i, c in enumerate(columns)
    ]
    return grouped.select(*by, F.col("__rows").alias("rows"), F.inline(F.array(*rows)))


def _tagged_text(field: StructField) -> Column:
    """A value as text that starts with its length, so that joined values stay apart; NULL is ``-``."""
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = c + F.lit(0).cast(field.dataType)  # turns -0.0 into 0.0, its equal
    text = F.hex(c) if isinstance(field.dataType, BinaryType) else c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def duplicate_rows(df: DataFrame, by: tuple[str, ...] | list[str] = DATE_KEYS) -> DataFrame:
    """Per group: rows, distinct rows and exact duplicate rows (copies beyond the first).

    Rows are compared on every column, NULLs equal. Identical rows are first counted together,
    which Spark combines map-side, so even a row repeated millions of times reaches the shuffle
    once per task. Only the group and a 256-bit digest of the row are shuffled, not the row;
    columns of nested types are compared as they are.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    flat = [f for f in df.schema.fields if f.name not in nested]
    row = df.select(*by, *[c for c in nested if c not in by], F.unhex(F.sha2(F.concat(*map(_tagged_text, flat)), 256)).alias("__digest"))
    copies = row.groupBy(*row.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_group = copies.groupBy(*by).agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_group.select(*by, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def column_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
    by: tuple[str, ...] | list[str] = DATE_KEYS,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group and column, approximate quantiles at ``probabilities`` (NULLs ignored).

    Uses Spark's mergeable quantile sketch, so every task summarises its rows and only the
    sketches are shuffled; a returned value's rank is within ``rows / accuracy`` of the exact one.
    """
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy).alias(f"__q{i}")
        for i, c in enumerate(columns)
    ]
    grouped = df.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"__q{i}")[j].alias(f"p{round(p * 100)}") for j, p in enumerate(probabilities)],
        )
        for i, c in enumerate(columns)
    ]
    return grouped.select(*by, F.inline(F.array(*rows)))


# Zone codes: 1-263 name real zones, 264 and 265 mean unknown, 0 is what cleaning fills in.
UNKNOWN_ZONES = (264, 265)


def zone_quality(df: DataFrame, zone_columns: dict[str, str], by: tuple[str, ...] | list[str] = DATE_KEYS) -> DataFrame:
    """Per group and zone column: rows, missing (NULL or 0), unknown (264, 265), out of range, known share.

    ``zone_columns`` maps a label (such as ``pickup``) to a column name, resolved ignoring case.
    All columns are counted in one grouped aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    labels = []
    for i, (label, name) in enumerate(zone_columns.items()):
        col = resolve_name(df.columns, name)
        if col is None:
            raise ValueError(f"zone column {name!r} is missing")
        z = F.col(col)
        aggs += [
            F.count_if(z.isNull() | (z == 0)).alias(f"__missing{i}"),
            F.count_if(z.isin(*UNKNOWN_ZONES)).alias(f"__unknown{i}"),
            F.count_if((z < 0) | (z > UNKNOWN_ZONES[1])).alias(f"__outside{i}"),
        ]
        labels.append(label)
    grouped = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, label in enumerate(labels):
        bad = F.col(f"__missing{i}") + F.col(f"__unknown{i}") + F.col(f"__outside{i}")
        rows.append(
            F.struct(
                F.lit(label).alias("zone_column"),
                F.col(f"__missing{i}").alias("missing"),
                F.col(f"__unknown{i}").alias("unknown"),
                F.col(f"__outside{i}").alias("out_of_range"),
                F.try_divide((F.col("__rows") - bad).cast("double"), F.col("__rows").cast("double")).alias("known_share"),
            )
        )
    return grouped.select(*by, F.col("__rows").alias("rows"), F.inline(F.array(*rows)))


def share_drift(
    df: DataFrame,
    category: str,
    day: str = "batch_date",
    baseline_days: int = 7,
    floor: float = 1e-4,
    threshold: float = 0.25,
) -> DataFrame:
    """Per day: population stability index of ``category`` shares against the previous days.

    The baseline of a day is the rows of the ``baseline_days`` calendar days before it. Shares
    below ``floor`` are raised to it so that a category missing on one side counts, not divides
    by zero. ``drifted`` is ``psi > threshold``; both are NULL for a day without baseline rows.

    Counts are aggregated per day and category first; each day's counts are then copied into
    the baselines of the following days (``explode`` of a short sequence, so the copies grow with
    days and categories, not rows) and joined to the day's own counts, NULL categories included.
    """
    counts = df.groupBy(day, category).agg(F.count(F.lit(1)).alias("n"))
    shifted = (
        counts.withColumn("__lag", F.explode(F.sequence(F.lit(1), F.lit(baseline_days))))
        .select(F.date_add(F.col(day), F.col("__lag")).alias(day), F.col(category), F.col("n"))
        .groupBy(day, category)
        .agg(F.sum("n").alias("base_n"))
    )
    current = counts.alias("c")
    base = shifted.alias("b")
    on = (F.col(f"c.{day}") == F.col(f"b.{day}")) & F.col(f"c.{category}").eqNullSafe(F.col(f"b.{category}"))
    joined = current.join(base, on, "full_outer").select(
        F.coalesce(F.col(f"c.{day}"), F.col(f"b.{day}")).alias(day),
        F.coalesce(F.col("c.n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("b.base_n"), F.lit(0)).alias("base_n"),
    )
    totals = joined.groupBy(day).agg(
        F.sum("n").alias("rows"), F.sum("base_n").alias("baseline_rows"), F.count_if(F.col("n") > 0).alias("categories")
    ).where(F.col("rows") > 0)
    s = F.greatest(F.col("n") / F.col("rows"), F.lit(floor))
    b = F.greatest(F.col("base_n") / F.col("baseline_rows"), F.lit(floor))
    terms = joined.join(totals, on=day).select(
        day, "rows", "baseline_rows", "categories",
        F.when(F.col("baseline_rows") > 0, (s - b) * F.log(s / b)).alias("term"),
    )
    psi = terms.groupBy(day, "rows", "baseline_rows", "categories").agg(F.sum("term").alias("psi"))
    return psi.select(
        day, "rows", "baseline_rows", "categories", "psi",
        F.when(F.col("psi").isNotNull(), F.col("psi") > F.lit(threshold)).alias("drifted"),
    )


def fare_consistency(
    df: DataFrame,
    fare: Column,
    minutes: Column,
    miles: Column,
    per_minute: tuple[float, float] = (0.5, 10.0),
    per_mile: tuple[float, float] = (1.0, 50.0),
    by: tuple[str, ...] | list[str] = DATE_KEYS,
) -> DataFrame:
    """Per group, trips whose fare per minute or per mile lies outside its inclusive bounds.

    A ratio is unknown, and never outside, without a fare or a positive divisor; ``unknown_rows``
    counts the trips with at least one unknown ratio.
    """
    number = lambda c: F.nanvl(c.cast("double"), F.lit(None).cast("double"))

    def ratio(divisor: Column) -> Column:
        divisor = number(divisor)
        return F.when(divisor > 0, number(fare) / divisor)

    ratios = df.select(*by, ratio(minutes).alias("per_minute"), ratio(miles).alias("per_mile"))
    outside = lambda name, bounds: F.coalesce(~F.col(name).between(*bounds), F.lit(False))
    slow, far = outside("per_minute", per_minute), outside("per_mile", per_mile)
    return ratios.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(slow).alias("outside_per_minute"),
        F.count_if(far).alias("outside_per_mile"),
        F.count_if(slow | far).alias("outside_any"),
        F.count_if(F.col("per_minute").isNull() | F.col("per_mile").isNull()).alias("unknown_rows"),
    )


def late_arrivals(df: DataFrame, sender: str, files: DataFrame) -> DataFrame:
    """Per pickup day, trips that arrived in a later run than the day's first trips.

    ``files`` logs the files received: ``pickup_date``, ``sender`` and ``received_at``. A trip came
    with the earliest file of its day and sender; one run takes in all files of a calendar day.
    Trips without a file are ``unlogged_rows`` and never late. Trips are counted per day and sender
    before they meet the log, so the join handles counts, not trips.
    """
    runs = files.dropna(subset=["pickup_date", "sender"]).groupBy("pickup_date", "sender").agg(F.to_date(F.min("received_at")).alias("run"))
    counts = df.groupBy(*DATE_KEYS, F.col(sender).alias("sender")).agg(F.count(F.lit(1)).alias("n"))
    dated = counts.withColumn("pickup_date", F.make_date("year", "month", "day"))
    by_run = dated.join(runs, ["pickup_date", "sender"], "left").groupBy(*DATE_KEYS, "run").agg(F.sum("n").alias("n"))
    logged = F.sum(F.when(F.col("run").isNotNull(), F.col("n")))
    return by_run.groupBy(*DATE_KEYS).agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(logged - F.min_by("n", "run"), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("run").isNull(), F.col("n"))), F.lit(0)).alias("unlogged_rows"),
        F.min("run").alias("first_run"),
    )
