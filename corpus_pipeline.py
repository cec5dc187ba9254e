"""Turn a table of raw documents into packed training batches.

Each stage reads what its predecessor kept: low-quality text goes first, as it costs the least to
find, then exact copies, near copies and repeated passages, and what is left is packed.
``run`` writes every stage's result as Parquet in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.llm import exact_dedup, jaccard, packing, passages, quality, queries, tokens
from tripdq.llm.arrays import staged


def own_names(docs: DataFrame, added: set[str]) -> dict[str, str]:
    """Other names for those columns of ``docs`` that a step would replace by what it adds."""
    return {c: f"__own_{c}" for c in docs.columns if c.lower() in added}


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language or have a toxic stretch.

    Empty and missing texts stay, and repeated rows are judged alike."""
    own = own_names(docs, {"perplexity", "threshold", "toxicity", "toxicity_threshold", "kept"})
    judged = quality.judge_quality(docs.withColumnsRenamed(own), queries.trusted_ids(spark, sf_dir), queries.toxic_ids(spark, sf_dir))
    return judged.filter("kept").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return exact_dedup.drop_copies(docs, queries.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word five-grams."""
    return jaccard.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; character counts follow the new text.

    Missing texts stay missing; texts that share an id are ordered by text."""
    own = own_names(docs, {"n_words", "n_removed"})
    cut = passages.remove_repeats(docs.withColumnsRenamed(own)).withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document's text its token count, length bucket and batch. Missing texts have no tokens."""
    measured = tokens.count_tokens(docs.select("doc_id", "text"), queries.word_tokenizer(), keep_text=True)
    return packing.pack(staged(measured, "lengths"), "n_tokens")


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
