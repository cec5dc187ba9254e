"""Ready-made runs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.llm import alignment, exact_dedup, jaccard, packing, passages, pieces, quality, substrings, token_files, tokens, vectors, warc
from tripdq.llm.arrays import staged
from tripdq.session import fresh_folder

#: The id that ends a document in token files.
END_ID = 2
#: The word tokenizer's file inside the folder named by TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
#: The SentencePiece model's file in the same folder.
PIECE_MODEL = "piece_bpe_32k.model"
#: The byte-level tokenizer's file in the same folder.
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def new_index(spark: SparkSession) -> str:
    """An empty digest index in a folder of its own."""
    folder = fresh_folder(spark, "digest-index")
    return exact_dedup.open_index(spark, "digest_index_" + folder[-12:], folder)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_dedup.dedup_batch(table(spark, tables_dir, "documents"), new_index(spark))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, length bucket and batch."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack(staged(tokens.count_tokens(docs, word_tokenizer()), "lengths"), "n_tokens")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, word_tokenizer(), END_ID)
    return token_files.token_checksums(spark, path)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words that earlier passages cover and a digest of those that stay."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the bytes that long repeats cover and a digest of those that stay."""
    cut = substrings.remove_substrings(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents that people labelled good and harmless."""
    return table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents that people labelled toxic."""
    return table(spark, tables_dir, "labels").filter("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity and toxicity, its language's thresholds and whether it is kept."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs, trusted_ids(spark, tables_dir), toxic_ids(spark, tables_dir)).drop("text")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others of its label it nearly equals, and its group."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many others share most of its word five-grams, and its group."""
    return jaccard.similar_texts(table(spark, tables_dir, "documents"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids."""
    return pieces.encode_pieces(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how its byte-level tokens and its SentencePiece pieces go together."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_report(table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what record each page got."""
    path = fresh_folder(spark, "archives")
    warc.write_warc(table(spark, tables_dir, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("long")
    return warc.read_warc(spark, path, payloads=False).filter("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
