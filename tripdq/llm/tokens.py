"""Encode whole texts with a tokenizer file, many times faster than text by text.

The tokenizer must never join characters across a space or line feed, nor a letter with one
of MARKS after it, and have no tokens for white space, as tokenizers with a word-splitting step that
drops white space do. Then the ids of a text are those of its words in
turn, and each task encodes every distinct word of a batch only once.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.llm.arrays import ranges, texts, utf8

#: Bytes of text that are encoded at a time.
CHUNK = 8 << 20
#: ASCII letters, and the marks that end a word after one; no special token has them there.
LETTERS = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b'.,;:!?)"', np.uint8))
#: Words whose ids a worker process gathers before it forgets older ones; about 200 bytes each.
KNOWN_WORDS = 400_000
#: Words that the tokenizer encodes at a time; what it returns takes about a kilobyte a word.
ENCODED_WORDS = 10_000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _ids(encoding) -> bytes:
    return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=4)
def _memory(path: str, wanted: Callable) -> list[dict]:
    """What this process knows of words that it has encoded."""
    return [{}, {}]


def _words(column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of all texts without the white space after them, the place among these of
    every word of the texts end to end, and where each text starts (one more at the end)."""
    data, starts = utf8(column)
    ends_word = np.zeros(len(data) + 1, bool)
    ends_word[1:] = (data == 32) | (data == 10)
    ends_word[1:-1] |= LETTERS[data[:-1]] & MARKS[data[1:]]
    ends_word[starts] = True
    cuts = np.flatnonzero(ends_word)
    words = texts(data, cuts).dictionary_encode()
    # White space has no tokens: a word before a space and one before a comma are the same.
    distinct = pc.utf8_rtrim(words.dictionary.cast(pa.large_string()), " \n").cast(pa.large_binary()).dictionary_encode()
    return distinct.dictionary.to_pylist(), distinct.indices.to_numpy()[words.indices.to_numpy()], np.searchsorted(cuts, starts)


def _encoded(distinct: list[bytes], tokenizer_file: str, wanted: Callable) -> list:
    """What is ``wanted`` of each word's encoding: its ids, or only their number."""
    memory = _memory(tokenizer_file, wanted)
    recent, older = memory
    known = {w: found for w in distinct if (found := recent.get(w) or older.get(w))}
    fresh = [w for w in distinct if w not in known]
    for start in range(0, len(fresh), ENCODED_WORDS):
        part = fresh[start : start + ENCODED_WORDS]
        encoded = _tokenizer(tokenizer_file).encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        known.update(zip(part, map(wanted, encoded)))
    recent.update((w, found) for w, found in known.items() if len(w) <= 64)
    if len(recent) > KNOWN_WORDS:  # words not met again until the next turn are forgotten
        memory[:] = {}, recent
    return [known[w] for w in distinct]


def encode_texts(column: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts end to end, and where each text starts (one more at the end)."""
    distinct, codes, starts = _words(column)
    found = _encoded(distinct, tokenizer_file, _ids)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    flat = np.frombuffer(b"".join(found), np.uint32)
    counts = sizes[codes] if len(codes) else np.zeros(0, np.int64)
    ids = flat[ranges((np.cumsum(sizes) - sizes)[codes], counts)] if len(codes) else flat
    return ids, np.concatenate([[0], np.cumsum(counts)])[starts]


def text_lengths(column: pa.Array, tokenizer_file: str) -> np.ndarray:
    """The number of tokens of each text, without gathering their ids."""
    distinct, codes, starts = _words(column)
    sizes = np.array(_encoded(distinct, tokenizer_file, len), np.int64)
    return np.diff(np.concatenate([[0], np.cumsum(sizes[codes])])[starts])


def pieces_of(batch: pa.RecordBatch, text_col: str, chunk: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch of rows so that each part holds about ``chunk`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // chunk
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", name: str = "n_tokens", keep_text: bool = False) -> DataFrame:
    """Replace the text column by ``name``, the number of its tokens, or put it before that if
    ``keep_text``; NULL text has none."""
    rows = docs.select(*[c for c in docs.columns if c not in (text_col, name)], F.col(text_col).alias("__text"))
    left = rows.withColumnRenamed("__text", text_col) if keep_text else rows.drop("__text")
    schema = left.withColumn(name, F.lit(0).cast("long")).schema

    def count(batches):
        for batch in batches:
            for part in pieces_of(batch, "__text"):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(schema) - 1], pa.array(text_lengths(part.column("__text"), tokenizer_file))], names=schema.names)

    return rows.mapInArrow(count, schema)
