"""Join texts whose sets of word n-grams overlap, pruning candidates by Bayesian inference.

Texts with the same set form one class. Classes that agree on a few MinHash values in some band
meet in that band's bucket. There their other MinHash values are compared a few at a time, and a
pair is dropped as soon as the probability that its similarity reaches the threshold, given the
agreements so far, falls below a tolerance. What remains is verified on the sets themselves.

A bucket with many classes is dealt over tiles of bounded size, one for each pair of its parts, so
no task holds a whole group. No pair is ever stored: a first look at a tile keeps the classes that
have a candidate, a second one, which has their sets, counts the links. Each pair belongs to one
tile of the first band that it shares, so the counts of all tiles add up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.llm.arrays import ranges, rows_with_ids, staged
from tripdq.llm.components import connected_components
from tripdq.llm.fingerprints import mixed
from tripdq.llm.passages import Windows
from tripdq.llm.tokens import pieces_of
from tripdq.llm.vectors import smallest_reachable

#: MinHash values: BANDS bands of ROWS; a pair at similarity 0.8 misses all bands once in 300,000.
BANDS, ROWS = 24, 4
#: MinHash values compared between two looks at the evidence.
STEP = 16
#: Classes that a part of a bucket holds on average.
PART = 1_000
#: Shingles looked up at a time when one set is compared with others.
LOOKED_UP = 1_000_000


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints of ``width`` consecutive words of each text, sorted, and where each
    text's set starts. A text with fewer words has one, of all its words."""
    windows = Windows(column, width)
    texts, hashes = windows.text_of[windows.at], windows.hashes
    sizes = np.diff(windows.first)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        whole = np.array([mixed(np.add.reduce(windows.words[a:b] * np.arange(1, b - a + 1, dtype=np.uint64), keepdims=True))[0]
                          for a, b in zip(windows.first[short].tolist(), windows.first[short + 1].tolist())], np.uint64)
        texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, whole])
    order = np.lexsort([hashes, texts])
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(sizes) + 1))


def minhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of each non-empty set."""
    factors = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([np.minimum.reduceat((hashes * f) >> np.uint64(32), starts) for f in factors], axis=1).astype(np.uint32)


def least_agreements(threshold: float, tolerance: float) -> list[int]:
    """How many of the first STEP, 2 * STEP, ... values must agree for a pair to stay.

    With a uniform prior the similarity given m agreements of n follows Beta(m + 1, n - m + 1); a
    pair stays while its probability of reaching ``threshold`` is at least ``tolerance``.
    """
    def reaches(m: int, n: int) -> float:
        return sum(math.comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def candidate_pairs(tile: pa.Table, enough: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b of the pairs in a tile that pass every look at their MinHash values, by a.

    Left out are pairs that met in an earlier band and, where a tile joins two parts of a bucket,
    pairs inside one part, which has a tile of its own.
    """
    own, band, split = tile["own"].to_numpy(), tile["band"][0].as_py(), tile["low"][0] != tile["high"][0]
    values = np.frombuffer(b"".join(tile["minhashes"].to_pylist()), np.uint32).reshape(len(own), -1)
    earlier = band_keys(values.reshape(-1, BANDS, ROWS))[:, :band]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(len(own) - 1):
        j = np.arange(i + 1, len(own))
        if split:
            j = j[own[j] != own[i]]
        agree = np.zeros(len(j), np.int32)
        for step, least in enumerate(enough):
            part = slice(step * STEP, (step + 1) * STEP)
            agree += (values[j, part] == values[i, part]).sum(axis=1)
            j, agree = j[agree >= least], agree[agree >= least]
        j = j[~(earlier[j] == earlier[i]).any(axis=1)]
        left.append(np.full(len(j), i))
        right.append(j)
    return np.concatenate(left), np.concatenate(right)


def similar_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs (a, b), ordered by a, have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    seen, both = np.zeros(len(values), bool), np.zeros(len(a), np.int64)
    firsts, heads = np.unique(a, return_index=True)
    for i, at in zip(firsts.tolist(), np.split(np.arange(len(a)), heads[1:])):
        own = codes[starts[i] : starts[i] + sizes[i]]
        seen[own] = True
        for part in np.split(at, np.flatnonzero(np.diff(np.cumsum(sizes[b[at]]) // LOOKED_UP)) + 1):
            others = b[part]
            hits = seen[codes[ranges(starts[others], sizes[others])]]
            both[part] = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        seen[own] = False
    return both >= threshold * (sizes[a] + sizes[b] - both)


def similar_texts(docs: DataFrame, threshold: float = 0.8, width: int = 5, tolerance: float = 1e-4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose Jaccard similarity on ``width``-word shingles is at least ``threshold``.

    Returns for every row ``doc_id``, ``class_id`` (the smallest id with the same set of shingles),
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether that is its own). Words are runs without white space, compared as they are.

    NULL and empty texts, and rows without an id, link with nothing and are kept. Texts of fewer
    than ``width`` words are similar only when equal. Rows that repeat an id and its text are in one
    class and share the decision. An empty table gives no rows.
    """
    def sketch(batches):
        for batch in batches:
            for part in pieces_of(batch, "text"):
                hashes, starts = shingle_sets(part.column("text"), width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys, values = np.zeros(len(sizes), np.int64), [None] * len(sizes)
                if len(full):
                    heads = starts[:-1][full]
                    sums = np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), heads)
                    keys[full] = mixed(sums + sizes[full].astype(np.uint64)).view(np.int64)
                    for i, found in zip(full.tolist(), minhashes(hashes, heads)):
                        values[i] = found.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(keys, mask=sizes == 0), pa.array(values, pa.binary())], names=["doc_id", "key", "minhashes"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(rows.mapInArrow(sketch, "doc_id long, key long, minhashes binary"), "sketches")
    sized = sketches.filter("doc_id IS NOT NULL AND key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("size"))
    classes = staged(sketches.join(sized, "key").filter("doc_id = id").select("key", "id", "size", "minhashes").dropDuplicates(["key"]), "text-classes")

    def bands(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("minhashes").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.repeat(np.arange(len(values)), BANDS))),
                                              pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(values))), pa.array(band_keys(values).ravel().view(np.int64))], names=["id", "band", "bucket"])

    banded = classes.select("id", "minhashes").mapInArrow(bands, "id long, band int, bucket long")
    buckets = banded.groupBy("band", "bucket").agg(F.count("*").alias("n")).filter("n > 1").withColumn("parts", F.ceil(F.col("n") / PART).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (
        banded.join(buckets, ["band", "bucket"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "band", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(classes.select("id", "size", "minhashes"), "id")
    )
    place, enough = ["band", "bucket", "low", "high"], least_agreements(threshold, tolerance)

    def with_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(pa.array(np.unique(np.concatenate(candidate_pairs(tile, enough)))))

    asked = staged(tiles.groupBy(*place).applyInArrow(with_candidates, tiles.schema), "candidates")

    def sets(batches):
        for batch in batches:
            for part in pieces_of(batch, "text"):
                hashes, starts = shingle_sets(part.column("text"), width)
                data = [hashes[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(data, pa.binary())], names=["id", "shingles"])

    wanted = rows_with_ids(rows, asked.select("id"), "doc_id").mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"])

    def count_links(tile: pa.Table) -> pa.Table:
        a, b = candidate_pairs(tile, enough)
        similar = similar_pairs([np.frombuffer(x, np.uint64) for x in tile["shingles"].to_pylist()], a, b, threshold)
        a, b, ids, sizes = a[similar], b[similar], tile["id"].to_numpy(), tile["size"].to_numpy()
        links = (np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))).astype(np.int64)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "root": smallest_reachable(ids, a, b)[linked], "links": links[linked]})

    found = staged(asked.join(wanted, "id").groupBy(*place).applyInArrow(count_links, "id long, root long, links long"), "text-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left").select(
        "key", F.col("id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    known = F.when(F.col("doc_id").isNotNull(), F.col("key"))
    return sketches.select("doc_id", known.alias("key")).join(members, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without those whose id ``similar_texts`` never keeps."""
    found = similar_texts(docs, id_col=id_col, text_col=text_col, **options)
    dropped = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("NOT kept").select("doc_id")
    return rows_with_ids(docs, staged(dropped, "dropped"), id_col, keep=False)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for the ROWS values of each band."""
    keys = np.zeros(values.shape[:2], np.uint64)
    for row in range(values.shape[2]):
        keys = mixed(keys + values[:, :, row] + np.uint64(1))
    return keys
