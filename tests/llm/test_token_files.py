"""Token files: codes with random access, and a round trip through the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from tripdq.llm.token_files import TokenCodes, encode_ids, token_checksums, write_token_files


@pytest.mark.parametrize("top", [1, 256, 50_000, 2**32 - 1])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5_000])
def test_any_id_is_found_without_decoding_others(n, top):
    ids = (np.random.default_rng(n).random(n) ** 4 * top).astype(np.uint32)
    codes = TokenCodes(encode_ids(ids))
    assert (codes.all() == ids).all() and len(codes) == n
    for i in {0, n // 3, n // 2, n - 2, n - 1} if n > 1 else range(n):
        assert codes[i] == ids[i]
    with pytest.raises(IndexError):
        codes[n]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["", None, " ", "\n\n", "It's  the\nTHE the,", "é ́x", "a b\tc d \x1c e", "ΣΑΣ ς", "<|endoftext|> <|ENDOFTEXT|>",
           "naïve İ ǅ", "a.Σ a:Σ. It.s (so), é.!", "x<|endoftext|>y.", "x" * 3_000, "the word " * 60_000, "ends with space ", "\U0001f600 ok"]
    rows = [(50 - i, t, 1) for i, t in enumerate(odd)] + [(None, "no id", 1), (50, "", 1)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start long"), str(tmp_path / "t"), path, 2)
    got = token_checksums(spark, str(tmp_path / "t")).collect()
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_words_that_differ_only_in_white_space_are_encoded_once(monkeypatch):
    import pyarrow as pa

    from tripdq.llm import tokens

    path, asked, encode = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), [], tokens._encoded
    monkeypatch.setattr(tokens, "_encoded", lambda distinct, *rest: asked.append(distinct) or encode(distinct, *rest))
    ids, starts = tokens.encode_texts(pa.array(["same same\nsame", "same, same"]), path)
    assert sorted(asked[0]) == [b",", b"same"] and starts.tolist() == [0, 3, 6]
    assert len(set(ids.tolist())) == 2 and tokens.text_lengths(pa.array(["same same, ", None]), path).tolist() == [3, 0]


def test_many_new_words_are_encoded_a_few_thousand_at_a_time(monkeypatch):
    import pyarrow as pa

    from tripdq.llm import tokens

    path, asked = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), []
    tokenizer = tokens._tokenizer(path)

    class Counting:
        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    monkeypatch.setattr(tokens, "_tokenizer", lambda path: Counting())
    words = [f"new{i}word" for i in range(25_000)]
    got = tokens.text_lengths(pa.array(words), path)
    assert sum(asked) == 25_000 and max(asked) <= 10_000
    assert got.tolist() == [len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_counted_texts_can_stay(spark):
    from tripdq.llm.tokens import count_tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([("same same, ", 1), (None, 2), ("", 3)], "text string, doc_id long")
    kept = count_tokens(docs, path, keep_text=True)
    assert kept.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(map(tuple, kept.collect())) == [(1, "same same, ", 3), (2, None, 0), (3, "", 0)]
    assert sorted(map(tuple, count_tokens(docs, path).collect())) == [(1, 3), (2, 0), (3, 0)]


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), path, 2)
    assert token_checksums(spark, str(tmp_path / "t")).count() == 0
