"""Piece encoding against the tokenizer library, and the way back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripdq.llm.pieces import decode_pieces, encode_pieces, word_blocks, word_requests

TEXTS = [None, "", " ", "  two  spaces ", "The quick brown fox, isn't it?", "tab\tand\nline\n\n feed", "naïve façade über Größe", "你好 \U0001f600 \u0001",
         "x" * 30, "abc" * 500, "international " * 3_000, "12345 67,89.0", "aaaaaaaa bbbbbbb", "Thntblere of thendndre edtioner",
         "1" + "e" * 90 + "7", "(" + "ab" * 40 + " " * 70 + "end", "a▁b \x01c"]


def test_ids_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (1, "again", "x")], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, path)
    got = {r["doc_id"]: r["ids"] for r in encoded.filter("doc_id > 1 OR doc_id = 0").collect()}
    assert got == {i: model.encode(t or "") for i, t in enumerate(TEXTS) if i != 1}
    assert encoded.count() == len(TEXTS) + 2
    back = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, path).filter("doc_id > 1").collect()}
    assert back == {i: t.replace("▁", " ") for i, t in enumerate(TEXTS) if i > 1}
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_a_block_asks_once_for_a_word_of_many_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(0, 120, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("one two "), 12_500), "id").alias("text"))
    blocks = word_blocks(docs, path)
    asked = word_requests(blocks)
    assert blocks.count() == 1 and asked.count() == asked.select("word").distinct().count()
    ids = {r["n"] for r in encode_pieces(docs, path).select(F.size("ids").alias("n")).collect()}
    assert min(ids) > 25_000 and len(ids) == 3
