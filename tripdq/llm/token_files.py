"""Write token ids so that any single token can be read without decoding the ones before it.

Documents are stored in ascending id order in segments of about a million tokens. A segment holds
its ids as directly addressable codes: level 0 has the lowest byte of every id, and a bit that
says whether the id continues on level 1, which holds the next byte of only those ids, and so on.
A directory with the number of set bits before every block of 512 finds an id's place on the next
level in constant time.

A segment is one row of a Parquet table, written uncompressed: Spark commits the files, replaces
those of lost executors, and reads them from any store it knows.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripdq.llm.arrays import LARGE_ROWS
from tripdq.llm.tokens import encode_texts, pieces_of

#: Tokens after which a segment ends; a document is never split.
SEGMENT_TOKENS = 1 << 20
#: Bits that one entry of a rank directory covers.
BLOCK = 512

SEGMENTS = "part int, place long, n_docs long, n_tokens long, doc_ids binary, doc_starts binary, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Layout, little-endian: number of levels (u32), then for each level its length n (u64), the
    rank directory (u32 for each block), the continuation bits (a whole number of blocks, lowest
    bit first) and n bytes.
    """
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest) or not out:
        more = rest > 255
        bits = np.packbits(np.pad(more, (0, -len(more) % BLOCK)), bitorder="little")
        ranks = np.cumsum(np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1), dtype=np.uint32)
        ranks = np.concatenate([np.zeros(1, np.uint32), ranks[:-1]]) if len(ranks) else ranks
        out.append(struct.pack("<Q", len(rest)) + ranks.tobytes() + bits.tobytes() + rest.astype(np.uint8).tobytes())
        rest = rest[more] >> 8
    return struct.pack("<I", len(out)) + b"".join(out)


class TokenCodes:
    """Random access to the ids in the codes of one segment."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 4
        for _ in range(struct.unpack_from("<I", codes)[0]):
            (n,) = struct.unpack_from("<Q", codes, at)
            blocks = -(-n // BLOCK)
            ranks = np.frombuffer(codes, "<u4", blocks, at + 8)
            bits = np.frombuffer(codes, np.uint8, blocks * BLOCK // 8, at + 8 + 4 * blocks)
            at += 8 + 4 * blocks + len(bits) + n
            self.levels.append((ranks, bits, np.frombuffer(codes, np.uint8, n, at - n)))

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, from one byte, one bit and one partial block on each level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (ranks, bits, low) in enumerate(self.levels):
            value |= int(low[i]) << (8 * level)
            if not bits[i // 8] >> (i % 8) & 1:
                break
            block = i // BLOCK
            inside = bits[block * BLOCK // 8 : i // 8]
            i = int(ranks[block]) + int(np.bitwise_count(inside).sum()) + int(bits[i // 8] & ((1 << (i % 8)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        value = np.zeros(0, np.uint32)
        for ranks, bits, low in reversed(self.levels):
            ids = low.astype(np.uint32)
            ids[np.unpackbits(bits, count=len(low), bitorder="little").astype(bool)] |= value << 8
            value = ids
        return value


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending id order.

    NULL text counts as empty. Rows without an id come first; rows that share an id are ordered by
    text. ``path`` must not exist. An empty table writes no segments.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Spark samples the range keys to the driver, so they hold only the beginnings of texts.
    rows = rows.repartitionByRange("doc_id", F.substring("text", 1, 64)).sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())

    def segments(batches):
        place, part, ids, sizes, tokens = 0, 0, [], [], []

        def segment():
            ends = np.cumsum(np.concatenate(sizes))
            flat = np.concatenate(tokens)
            keys = pa.concat_arrays(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "place": place, "n_docs": len(ends), "n_tokens": len(flat),
                "doc_ids": _pack_ids(keys), "doc_starts": np.concatenate([[0], ends]).astype("<u8").tobytes(),
                "codes": encode_ids(flat),
            }], schema=schema)

        for batch in batches:
            for rows in pieces_of(batch, "text"):
                part = rows.column("part")[0].as_py()
                found, starts = encode_texts(rows.column("text"), tokenizer_file)
                tokens.append(np.insert(found, starts[1:], end_id))
                sizes.append(np.diff(starts) + 1)
                ids.append(rows.column("doc_id"))
                if sum(map(len, tokens)) >= SEGMENT_TOKENS:
                    yield segment()
                    place += sum(map(len, tokens))
                    ids, sizes, tokens = [], [], []
        if ids:
            yield segment()

    schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.binary()), ("doc_starts", pa.binary()), ("codes", pa.binary())])
    rows.mapInArrow(segments, SEGMENTS).write.options(compression="none", **LARGE_ROWS).parquet(path)


def _pack_ids(ids: pa.Array) -> bytes:
    """A bit for each NULL id, then the ids as signed 64-bit integers."""
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    return np.packbits(missing, bitorder="little").tobytes() + ids.fill_null(0).to_numpy().astype("<i8").tobytes()


def _unpack_ids(packed: bytes, n: int) -> pa.Array:
    bits = -(-n // 8)
    missing = np.unpackbits(np.frombuffer(packed, np.uint8, bits), count=n, bitorder="little").astype(bool)
    return pa.array(np.frombuffer(packed, "<i8", n, bits), mask=missing)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path`` with ``start``, the number of ids in all segments before each."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote: a few thousand rows at most.
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("place")).drop("before")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: for each document its place among all ids, its length and a CRC-32
    of its ids as little-endian unsigned 32-bit integers."""

    def check(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                ids = TokenCodes(get("codes")).all().astype("<u4")
                starts = np.frombuffer(get("doc_starts"), "<u8").astype(np.int64)
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [_unpack_ids(get("doc_ids"), get("n_docs")), pa.array(starts[:-1] + get("start")), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_segments(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
