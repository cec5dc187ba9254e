"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch is reduced to one row per distinct
text, merged with the index bucket by bucket (the index itself never moves), and the texts that the
index lacks are appended under the batch's name. A batch that is run again, because its result was lost
for instance, finds its own texts by this name, decides as before and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripdq.llm.arrays import staged


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text, unchanged; NULL counts as empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def open_index(spark: SparkSession, table: str, location: str, buckets: int | None = None) -> str:
    """Create the index at ``location``, or attach the one that is there; returns the table name.

    A later session must attach an index with the number of buckets it was made with.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def dedup_batch(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Decide for every row of a batch whether its text stays, and add new texts to ``index``.

    Of equal texts in one batch the row with the largest id stays; a text that another batch
    added before is dropped altogether. Returns, for each row, ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size`` (rows of this batch with the text), ``kept`` and ``text_sha256``.

    ``batch`` names the batch. By default it follows from the ids and texts, so that the same rows
    always get the same decisions; give equal rows that arrive as new data a new name.

    Rows without an id lose to rows with one; a text that only such rows hold has a NULL
    ``keep_id`` and is kept. Rows that repeat both id and text share one decision. An empty batch
    gives no rows and leaves the index as it is.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")), "digests")
    if batch is None:
        content = rows.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "text_sha256").cast("decimal(38,0)"))).first()
        batch = f"{content[0]} rows {content[1]}"
    groups = rows.groupBy("text_sha256").agg(F.max("doc_id").alias("own_id"), F.count("*").alias("group_size"))
    indexed = spark.table(index).select("text_sha256", F.col("keep_id").alias("indexed_id"), F.col("batch").eqNullSafe(F.lit(batch)).alias("is_own"))
    is_new = F.coalesce("is_own", F.lit(True))
    judged = staged(groups.join(indexed, "text_sha256", "left").select(
        "text_sha256", F.when(is_new, F.col("own_id")).otherwise(F.col("indexed_id")).alias("keep_id"), "group_size", is_new.alias("is_new"), F.col("is_own").isNull().alias("is_missing")), "text-groups")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first()["data_type"])
    missing = judged.filter("is_missing").select("text_sha256", "keep_id", F.lit(batch).alias("batch"))
    missing.repartition(buckets, "text_sha256").sortWithinPartitions("text_sha256").write.insertInto(index)
    return rows.join(judged, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay after ``dedup_batch``, one for each text, all columns kept."""
    id_key, digest, copy = "__kept_id", "__kept_digest", "__copy"
    kept = dedup_batch(docs, index, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias(id_key), F.col("text_sha256").alias(digest)
    ).distinct()
    joined = docs.join(
        kept, docs[id_col].cast("long").eqNullSafe(kept[id_key]) & (text_digest(docs[text_col]) == kept[digest])
    )
    order = Window.partitionBy(id_key, digest).orderBy(id_key)
    return joined.withColumn(copy, F.row_number().over(order)).filter(F.col(copy) == 1).select(
        *[joined[c] for c in docs.columns]
    )
