"""Incremental processing of arriving batch files with Structured Streaming.

* ``ingest_incremental`` cleans only files that earlier runs have not seen. The file source
  tracks processed files in the checkpoint and the file sink commits each micro-batch
  atomically, so a stopped and restarted run neither loses nor repeats rows. Cleaning is
  stateless, so no watermark is needed; rows that arrive late for a day simply join its
  partition.
* ``running_aggregates`` keeps per-day aggregates up to date. Each micro-batch emits only the
  groups it changed (update mode); every attempt writes them to its own folder under
  ``batch_id=N`` of an update log, and readers take the latest version of every group. A replayed
  micro-batch repeats the same rows, so replays are harmless, nothing is ever deleted, and the
  final state equals the batch computation whatever the file order or micro-batch boundaries.
  Once enough micro-batches have gathered they are merged into one state, and from then on readers
  take that state and the micro-batches after it. Folders of merged ones are no longer needed.
* ``recompute_touched_days`` re-evaluates a quality suite, after an ingest, for exactly the
  pickup days that the new files touched, replacing those days' results.

Runs use ``trigger(availableNow=True)``: process everything available, then stop.
"""

from __future__ import annotations

from itertools import islice

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tripdq.operators import quality as Q
from tripdq.operators.cleaning import clean_layout
from tripdq.sources.layouts import DATE_KEYS, Layout
from tripdq.sources.scan import exists, subfolders

# Touched days whose quality is recomputed together; their partitions alone are read.
DAYS_PER_RECOMPUTE = 200
# Micro-batches of an update log that readers combine at most before a run merges them.
MERGE_AFTER = 50


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (those matching ``file_glob``) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def clean_stream(stream: DataFrame, layout: Layout) -> DataFrame:
    """Clean a stream of raw batch rows exactly as a batch is cleaned."""
    return clean_layout(stream, layout)


def ingest_incremental(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    schema: StructType,
    sink: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StructType:
    """Clean the new files of ``folder`` and append them to ``sink``, partitioned by date keys.

    Rows are dealt by day before the write, large days over several tasks, so that the number of
    files follows the size of a day and not the number of tasks.
    Returns the schema of the cleaned rows.
    """
    cleaned = clean_stream(read_stream(spark, folder, schema, file_glob, max_files_per_trigger), layout)
    query = (
        cleaned.hint("rebalance", *DATE_KEYS).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*DATE_KEYS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return cleaned.schema


def read_ingested(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Read what the file sink committed, in the cleaned batch's column order."""
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def _log_updates(log: str, transform: Callable[[DataFrame], DataFrame] | None, files: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.repartition(files).write.parquet(f"{log}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def running_aggregates(
    stream: DataFrame,
    keys: list[str],
    aggregates: dict[str, Column],
    log: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    files_per_batch: int = 2,
    merge_after: int = MERGE_AFTER,
) -> StructType:
    """Maintain ``aggregates`` per ``keys`` over ``stream``, logging each micro-batch's updates.

    ``transform`` reshapes the updated groups before they are logged, in ``files_per_batch`` files
    for each micro-batch. A run that leaves more than ``merge_after`` micro-batches unmerged merges
    them. Returns the schema of the logged rows.
    """
    agg = stream.groupBy(*keys).agg(*[c.alias(n) for n, c in aggregates.items()])
    logged = transform(agg) if transform else agg
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_log_updates(log, transform, files_per_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_updates(stream.sparkSession, log, keys, merge_after)
    return logged.schema


def _log_parts(spark: SparkSession, log: str) -> tuple[str | None, dict[int, str]]:
    """The last complete merged state of an update log, and the later micro-batches by their number."""
    states = f"{log}/_states"
    complete = (s for s in sorted(subfolders(spark, states), reverse=True) if exists(spark, f"{states}/{s}/_SUCCESS"))
    last = next(complete, None)
    merged = int(last.partition("-")[0]) if last else -1
    numbers = (int(name.partition("=")[2]) for name in subfolders(spark, log) if name.startswith("batch_id="))
    return last and f"{states}/{last}", {n: f"{log}/batch_id={n}" for n in numbers if n > merged}


def _read_log(spark: SparkSession, log: str, state: str | None, batches: dict[int, str]) -> DataFrame:
    parts = [spark.read.parquet(state)] if state else []
    if batches:
        parts.append(spark.read.option("basePath", log).parquet(*batches.values()))
    typed = [p.withColumns({"batch_id": F.col("batch_id").cast("long"), "attempt": F.col("attempt").cast("string")}) for p in parts]
    return typed[0] if len(typed) == 1 else typed[0].unionByName(typed[1])


def merge_updates(spark: SparkSession, log: str, keys: list[str], merge_after: int = MERGE_AFTER) -> None:
    """Merge the last state of an update log and all later micro-batches into a new state, if there
    are more than ``merge_after`` of these.

    Of every group in ``keys`` the rows of its latest micro-batch stay, and of one that was replayed
    those of a single attempt. A merge that is cut off leaves no complete state and is ignored.
    """
    state, batches = _log_parts(spark, log)
    if len(batches) <= merge_after:
        return
    version = F.struct("batch_id", "attempt")
    rows = _read_log(spark, log, state, batches).withColumn("__latest", F.max(version).over(Window.partitionBy(*keys)))
    latest = rows.where(F.col("__latest") == version).drop("__latest")
    latest.write.parquet(f"{log}/_states/{max(batches):012d}-{uuid.uuid4().hex}")


def latest_state(
    spark: SparkSession, log: str, keys: list[str], values: list[str], schema: StructType | None = None
) -> DataFrame:
    """The latest logged version of every group: ``keys`` then ``values``.

    With ``schema`` (of the logged rows), a log that no micro-batch has written yet reads as empty.
    """
    if schema is not None and not exists(spark, log):
        return spark.createDataFrame([], schema).select(*keys, *values)
    updates = _read_log(spark, log, *_log_parts(spark, log))
    latest = updates.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])
    return latest.select(*keys, *values)


def suite_stream_plan(schema: StructType, suite) -> Q.SuitePlan:
    """Plan a suite for a stream: exact distinct counts cannot be kept as streaming state."""
    kept = tuple(c for c in suite if c.rule_type != Q.DISTINCT_VALUES_COUNT or c.approx)
    return Q.plan_suite(schema, kept)


def running_suite(
    stream: DataFrame, suite, keys: list[str], log: str, checkpoint: str
) -> StructType:
    """Keep a suite's per-group results up to date as rows stream in."""
    plan = suite_stream_plan(stream.schema, suite)
    width = len(stream.columns)
    return running_aggregates(
        stream, keys, plan.aggregates, log, checkpoint,
        transform=lambda batch: Q.suite_rows(batch, plan, width, keys),
    )


def _days_filter(days: list[tuple]) -> Column:
    cond = F.lit(False)
    for y, m, d in days:
        same = F.lit(True)
        for k, v in zip(DATE_KEYS, (y, m, d)):
            same = same & (F.col(k).isNull() if v is None else (F.col(k) == F.lit(v)))
        cond = cond | same
    return cond


def recompute_touched_days(
    spark: SparkSession,
    schema: StructType,
    sink: str,
    results: str,
    checkpoint: str,
    suite=Q.DEFAULT_SUITE,
    max_files_per_trigger: int | None = None,
) -> None:
    """For the rows that ``ingest_incremental`` added to ``sink`` since the last run, re-evaluate
    ``suite`` over every pickup day they touched, replacing the results of just those days.

    ``schema`` is what the ingest returned. New rows are found in the sink itself, so whatever was
    ingested gets its results on the next run, however the two jobs are scheduled.
    """

    def recompute(batch: DataFrame, batch_id: int) -> None:
        touched = map(tuple, batch.select(*DATE_KEYS).distinct().toLocalIterator())
        while days := list(islice(touched, DAYS_PER_RECOMPUTE)):
            ingested = spark.read.schema(schema).parquet(sink).where(_days_filter(days))
            evaluated = Q.evaluate_suite(ingested, suite, DATE_KEYS)
            (
                evaluated.select(*Q.CORE_COLUMNS, *DATE_KEYS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*DATE_KEYS)
                .parquet(results)
            )

    query = (
        read_stream(spark, sink, schema, max_files_per_trigger=max_files_per_trigger).select(*DATE_KEYS)
        .writeStream.foreachBatch(recompute)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
