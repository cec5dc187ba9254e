"""Taking in trip files as senders deliver them, and how each day's volume is judged as late ones come in.

A delivery log names each file: ``file_id``, ``layout``, ``pickup_date``, ``sender`` and ``received_at``.
One run takes in the files received on one calendar day. A store folder keeps, per run, the trips that
it added and the files that it took them from.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripdq.operators.anomalies import detect_anomalies

FILE_KEY = ("layout", "pickup_date", "sender")


def take_in_files(log: DataFrame, delivered: dict[str, DataFrame], store: str, run_date: dt.date) -> None:
    """Add to ``store`` the trips of the files received on ``run_date`` that no earlier run has seen.

    ``delivered`` holds each layout's trips with the ``file_id`` that brought them and the day
    ``received_on``. A file sent again, for the same layout, pickup day and sender, adds nothing; the
    earliest one counts. A run writes only its own folders, and decides by earlier runs alone: after a
    stop it can simply be run again, and running it twice changes nothing. Run the days in order.
    """
    spark = log.sparkSession
    today = log.where(F.to_date("received_at") == F.lit(run_date)).groupBy(*FILE_KEY).agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("file_id"))
    files = f"{store}/files"
    schema = today.schema.add("run_date", "date")
    # The store's first run finds no folder to read.
    spark.createDataFrame([], today.schema).write.mode("ignore").parquet(f"{files}/run_date=0001-01-01")
    seen = spark.read.schema(schema).parquet(files).where(F.col("run_date") < F.lit(run_date))
    new = today.join(seen, [today[k].eqNullSafe(seen[k]) for k in FILE_KEY], "left_anti")

    def keep(name: str) -> None:
        own = new.where(F.col("layout") == name).select("file_id")
        trips = delivered[name].where(F.col("received_on") == F.lit(run_date)).join(own, "file_id", "left_semi")
        trips.drop("received_on").write.mode("overwrite").parquet(f"{store}/trips/layout={name}/run_date={run_date}")

    with ThreadPoolExecutor(len(delivered)) as pool:
        list(pool.map(keep, delivered))
    # Written last: a run counts as done once its files are listed.
    new.write.mode("overwrite").parquet(f"{files}/run_date={run_date}")


def arrived_trips(spark: SparkSession, store: str, pickups: dict[str, str]) -> DataFrame:
    """Trips taken in so far: ``layout``, ``run_date``, ``batch_date`` (the pickup day) and ``trips``.

    ``pickups`` names each layout's pickup time column.
    """
    parts = []
    for name, pickup in pickups.items():
        trips = spark.read.schema(f"`{pickup}` timestamp_ntz, run_date date").parquet(f"{store}/trips/layout={name}")
        parts.append(trips.groupBy(F.lit(name).alias("layout"), "run_date", F.to_date(pickup).alias("batch_date")).agg(F.count(F.lit(1)).alias("trips")))
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def volume_verdicts(arrived: DataFrame, runs: DataFrame, first: dt.date, last: dt.date, layouts: tuple[str, ...]) -> DataFrame:
    """After each run, judge the volume of every layout's earlier days by what had arrived by then.

    ``runs`` lists each ``run_date`` once; the days judged are those from ``first`` to ``last``. ``revised`` tells that a day's
    verdict differs from the one after the run before; having no verdict counts as one of its own.
    All these tables hold a row per day and run at most, however many trips there are.
    """
    past = F.sequence(F.lit(first), F.least(F.lit(last), F.date_sub("run_date", 1)))
    grid = runs.where(F.col("run_date") > F.lit(first)).select("run_date", F.explode(past).alias("batch_date")).withColumn("layout", F.explode(F.array(*map(F.lit, layouts))))
    known = (grid.join(arrived.withColumnRenamed("run_date", "came"), ["layout", "batch_date"], "left")
             .groupBy("layout", "run_date", "batch_date")
             .agg(F.coalesce(F.sum(F.when(F.col("came") <= F.col("run_date"), F.col("trips"))), F.lit(0)).cast("double").alias("value")))
    judged = detect_anomalies(known, ["layout", "run_date"])
    earlier = Window.partitionBy("layout", "batch_date").orderBy("run_date")
    same = F.lag("is_anomaly").over(earlier).eqNullSafe(F.col("is_anomaly"))
    return judged.withColumn("revised", (F.row_number().over(earlier) > 1) & ~same).select(
        "layout", "run_date", "batch_date", "value", "n_history", "mean", "stddev", "is_anomaly", "revised")
