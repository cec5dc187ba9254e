"""Fingerprints of byte ranges and word windows, and which of them occur in several places.

Documents are dealt into blocks of a few megabytes, stored once in a bucketed table. To learn which
fingerprints occur in more than one block, each block sends its distinct ones, sorted and packed, to
shards by value; a shard sorts what it gets and answers each block with one bit per fingerprint.
A block sends a fingerprint once however often it holds it, so very frequent passages do not pile
up in one shard, and the documents themselves are never shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.session import fresh_folder

#: Text that a block holds, in bytes; a longer document is a block's only large one.
BLOCK_BYTES = 4 << 20
#: Most buckets that Spark lets a table have; beyond it a bucket holds several blocks.
MOST_BUCKETS = 100_000
#: Bytes that are fingerprinted at a time.
SLICE = 1 << 20

_random = np.random.Generator(np.random.PCG64(20_240_501))
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE + 4096), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE:
            _powers[base] = have
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint for each range of ``codes`` (bytes or 64-bit values).

    ``starts`` must ascend. Equal ranges get equal fingerprints wherever they start.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(starts, low + SLICE))
        high = int(ends[i:j].max())
        part = codes[low:high]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((BYTE_CODES[part] if part.dtype == np.uint8 else part) * powers(BASE, high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mixed((sums[b] - sums[a]) * powers(INVERSE, high - low + 1)[a])
        i = j
    return out


def blocks_of(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Store ``docs`` in blocks (column ``__block``), bucketed by block, and say how many there are."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    rows = docs.withColumn("__block", F.pmod(F.xxhash64(id_col, text_col), F.lit(n)))
    folder = fresh_folder(spark, "blocks")
    name = "text_blocks_" + folder[-12:]
    buckets = min(n, MOST_BUCKETS)
    (rows.repartition(buckets, "__block").write.bucketBy(buckets, "__block")
     .option("path", folder).option("compression", "zstd").saveAsTable(name))
    return spark.table(name), n


def by_shard(values: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split sorted 64-bit values into the ranges that belong to each shard, without empty ones."""
    edges = np.array([-(-(s << 64) // shards) for s in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
    return ((s, values[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


QUERIES = "shard long, block long, found binary"
QUERY_SCHEMA = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("found", pa.binary())])


def questions(block: int, values: np.ndarray, shards: int, exact: bool) -> pa.Table:
    """What one block asks: its distinct ``values``, packed by shard.

    If not ``exact``, 32 bits below those that choose the shard are sent: enough for a filter.
    """
    pieces = [(s, (v if exact else (v * np.uint64(shards) >> np.uint64(32)).astype(np.uint32)).tobytes()) for s, v in by_shard(values, shards)]
    return pa.table([[s for s, _ in pieces], [block] * len(pieces), [p for _, p in pieces]], schema=QUERY_SCHEMA)


def _split_like(lists: list[np.ndarray], answers: np.ndarray) -> list[np.ndarray]:
    """Answers to all values of ``lists`` end to end, cut where each list ends."""
    return np.split(answers, np.cumsum([len(x) for x in lists])[:-1])


def in_several_blocks(asked: DataFrame, exact: bool) -> DataFrame:
    """Answer every question with a bit for each value: does another block have it too?"""

    def repeated(lists: list[np.ndarray]) -> list[np.ndarray]:
        _, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        return _split_like(lists, (counts > 1)[which])

    return _answers(asked, np.uint64 if exact else np.uint32, repeated)


def marked_anywhere(asked: DataFrame) -> DataFrame:
    """Answer with a bit for each value: has any block sent it with its lowest bit set?"""

    def marked(lists: list[np.ndarray]) -> list[np.ndarray]:
        sent = np.concatenate(lists)
        values, which = np.unique(sent >> np.uint64(1), return_inverse=True)
        found = np.zeros(len(values), bool)
        found[which[sent & np.uint64(1) == 1]] = True
        return _split_like(lists, found[which])

    return _answers(asked, np.uint64, marked)


def _answers(asked: DataFrame, kind: type, test: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    def answer(table: pa.Table) -> pa.Table:
        bits = [np.packbits(x).tobytes() for x in test([np.frombuffer(x, kind) for x in table["found"].to_pylist()])]
        return pa.table([table["shard"], table["block"], pa.array(bits, pa.binary())], schema=QUERY_SCHEMA)

    return asked.groupBy("shard").applyInArrow(answer, QUERIES)


def answered(answers: pa.Table, values: np.ndarray, shards: int) -> np.ndarray:
    """Put the answers for one block back in the order of its distinct ``values``."""
    bits = dict(zip(answers["shard"].to_pylist(), answers["found"].to_pylist()))
    parts = [np.unpackbits(np.frombuffer(bits[s], np.uint8), count=len(v)) for s, v in by_shard(values, shards)]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def ask_blocks(blocks: DataFrame, answers: DataFrame | None, ask: Callable[[tuple, pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Run ``ask`` on every block: its key, its rows, and the answers that it got so far."""
    if answers is None:
        return blocks.groupBy("__block").applyInArrow(lambda key, table: ask(key, table, None), schema)
    return blocks.groupBy("__block").cogroup(answers.groupBy("block")).applyInArrow(ask, schema)


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` places lie in a range of ``width`` from one of ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, length), -1)
    return np.cumsum(change[:-1]) > 0
