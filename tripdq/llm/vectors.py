"""Find near-duplicate embeddings by comparing neighbours in several random orders.

In every pass each vector gets a word of hash bits (on which side of random planes it lies). The vectors
of a label are sorted by word, equal words by a hash of their own, and the order is cut into windows of
bounded size. A window is compared with itself and with those that follow, as far as the word at its
edge goes on, so all vectors that share a word meet, however many they are. Two vectors at an angle t
share a bit with probability 1 - t / pi, so the number of passes follows from the number of bits and
the share of pairs that may be missed. Small labels need no bits and one pass: every pair is compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from tripdq.llm.arrays import staged
from tripdq.llm.components import connected_components

#: Hash bits of a word at most.
BITS = 30
#: Moving a vector to a comparison takes about as long as this many comparisons.
MOVE = 2_000
#: Vectors compared with a whole tile at a time.
STRIP = 256


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id reachable over the links between positions a and b."""
    roots = ids.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        if (before == roots).all():
            return roots


def passes_for(threshold: float, missed: float) -> dict[int, int]:
    """How many passes each useful number of hash bits needs, so that a pair whose cosine is
    ``threshold`` shares no word with probability ``missed`` at most."""
    agree = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    shares = {bits: min(agree**bits, 1 - 1e-9) for bits in range(2, BITS + 1, 2)}
    return {0: 1} | {bits: math.ceil(math.log(missed) / math.log1p(-share)) for bits, share in shares.items() if share > 0.02}


def hash_words(matrix: np.ndarray, seed: int, number: int, bits: int) -> np.ndarray:
    """The word of each row in one pass: its first bit is the highest."""
    planes = np.random.default_rng([seed, number, matrix.shape[1]]).standard_normal((BITS, matrix.shape[1]))[:bits]
    return ((matrix @ planes.T > 0) @ (1 << np.arange(bits)[::-1])).astype(np.int32)


def by_length(table: pa.Table):
    """Split a table by the length of its vectors ``v``: rows, and their vectors as a matrix."""
    vectors = table["v"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    for n in np.unique(lengths):
        at = pa.array(np.flatnonzero(lengths == n))
        yield table.take(at), vectors.take(at).flatten().to_numpy().reshape(len(at), n)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = 0.001, window: int = 4096, seed: int = 7,
                           id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``threshold``.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (whether that is its own).
    A pair just at the threshold is missed with probability ``missed`` at most, a closer one less
    often, whatever the sizes of the table and of its groups. Each task compares two windows of about
    ``window`` vectors; a word that fills many windows takes all pairs of them, so the work for a dense
    group grows with its square.

    Rows without a label, and vectors that are NULL, empty, all zero or hold a NULL, NaN or infinite
    component, link with nothing; so do vectors of different length. Equal vectors are compared
    once, as one class. Rows that share an id count as one vector each. An empty table gives none.
    """
    stored = vectors.schema[vector_col].dataType
    # Floats travel as floats; they are compared as doubles.
    kind = "array<float>" if isinstance(stored, ArrayType) and isinstance(stored.elementType, FloatType) else "array<double>"
    rows = staged(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                                 F.col(vector_col).cast(kind).alias("v")), "vectors")
    # NaN compares greater than infinity.
    sound = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = staged(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"))
                     .withColumns({"key": F.monotonically_increasing_id(), "length": F.size("v")}), "vector-classes")

    def first_words(batches):
        for batch in batches:
            for own, matrix in by_length(pa.table(batch)):
                yield from own.drop_columns("v").append_column("word", pa.array(hash_words(matrix, seed, 0, BITS))).to_batches()

    # The words of the first pass tell how evenly planes divide a label, and so how many bits cost least.
    passes = passes_for(threshold, missed)
    choices = F.array(*[F.struct(F.lit(b).alias("bits"), F.lit(n).alias("passes")) for b, n in passes.items()])
    crowds = (classes.select("label", "length", "v").mapInArrow(first_words, "label string, length int, word int")
              .groupBy("label", "length", "word").agg(F.count("*").alias("n"))
              .select("label", "length", "word", "n", F.inline(choices))
              .groupBy("label", "length", "bits", "passes", F.floor(F.col("word") / F.pow(F.lit(2), BITS - F.col("bits"))).alias("word")).agg(F.sum("n").cast("double").alias("n")))
    work = F.sum(F.col("n") * (F.col("n") / 2 + MOVE * F.ceil(F.col("n") / window))) * F.col("passes")
    plans = (crowds.groupBy("label", "length", "bits", "passes").agg(work.alias("work"))
             .groupBy("label", "length").agg(F.min_by("bits", "work").alias("bits")))

    def all_words(batches):
        for batch in batches:
            for same, _ in by_length(pa.table(batch)):
                plan = same["bits"].to_numpy()
                for bits in np.unique(plan):
                    own = same.take(pa.array(np.flatnonzero(plan == bits)))
                    matrix = own["v"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
                    words = np.stack([hash_words(matrix, seed, number, int(bits)) for number in range(passes[int(bits)])], axis=1)
                    offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * words.shape[1])
                    yield from own.append_column("words", pa.ListArray.from_arrays(offsets, pa.array(words.ravel()))).to_batches()

    hashed = staged(classes.join(plans, ["label", "length"]).select("label", "length", "v", "key", "id", "size", "bits")
                    .mapInArrow(all_words, f"label string, length int, v {kind}, key long, id long, size long, bits int, words array<int>"), "vector-words")
    order = ["label", "length", "run"]
    before = Window.partitionBy(*order).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    # Where each word begins in the order of its pass. There are about as many words as full windows.
    spans = staged(hashed.select("label", "length", F.posexplode("words").alias("run", "word")).groupBy(*order, "word").agg(F.count("*").alias("n"))
                   .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), "vector-order")
    at = lambda position: F.floor(position / window).cast("int")
    share = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    dealt = (hashed.select("label", "length", "v", "key", "id", "size", "bits", F.posexplode("words").alias("run", "word")).join(spans, [*order, "word"])
             .withColumn("own", at(F.col("start") + F.floor(F.col("n") * share)))
             .withColumn("other", F.explode(F.sequence(at(F.col("start")), at(F.col("start") + F.col("n") - 1))))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n", "start", "other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        run, low, high, bits = (table[c][0].as_py() for c in ("run", "low", "high", "bits"))
        window_of, word, ids, sizes = (table[c].to_numpy() for c in ("own", "word", "id", "size"))
        left, right = np.flatnonzero(window_of == low), np.flatnonzero(window_of == high)
        raw = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        matrix = raw.astype(np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
        earlier = None
        links, group = np.zeros(len(table), np.int64), np.arange(len(table))
        for start in range(0, len(left), STRIP):
            own, others = left[start : start + STRIP], right[start:] if low == high else right
            others = others[: np.searchsorted(word[others], word[own[-1]], "right")]
            a, b = np.nonzero(matrix[own] @ matrix[others].T >= threshold)
            a, b = own[a], others[b]
            a, b = a[word[a] == word[b]], b[word[a] == word[b]]
            if low == high:
                a, b = a[a < b], b[a < b]
            if len(a) and earlier is None:
                earlier = [hash_words(raw, seed, number, bits) for number in range(run)]
            for words in earlier or ():  # a pair counts in the first pass in which it shares a word
                new = words[a] != words[b]
                a, b = a[new], b[new]
            links += np.bincount(a, sizes[b], len(links)).astype(np.int64) + np.bincount(b, sizes[a], len(links)).astype(np.int64)
            a, b = group[a], group[b]
            if (a != b).any():
                group = smallest_reachable(np.arange(len(group)), a[a != b], b[a != b])[group]
        linked = np.flatnonzero(links)
        return pa.table({"key": table["key"].to_numpy()[linked], "id": ids[linked], "root": ids[group[linked]], "links": links[linked]})

    found = staged(dealt.groupBy(*order, "low", "high").applyInArrow(compare, "key long, id long, root long, links long"), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = classes.select("key", "id", "size", F.col("label").alias("l"), F.col("v").alias("w")).join(
        found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(roots, "id", "left")
    return rows.join(linked, (rows.label == linked.l) & (rows.v == linked.w), "left").select(
        "vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("size") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("vec_id"), F.lit(True)).alias("kept"))
