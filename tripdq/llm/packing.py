"""Pack documents into padded batches with little padding.

One histogram of all lengths decides where to cut them into buckets; dynamic programming finds the
cuts with the least padding. Inside a bucket, batches are filled up to a budget of padded tokens.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Lengths up to this are told apart exactly; longer ones in steps of at most 2 / this of the length.
FINE = 256
#: Rows that one task numbers; larger buckets are dealt over several tasks.
SHARD_ROWS = 50_000


def length_cell(length: Column) -> Column:
    """Round a length down to a grid that is exact up to FINE and relative beyond, so that the
    histogram has at most FINE / 2 cells for each doubling of the longest length."""
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))).cast("int") - int(math.log2(FINE)) + 1)
    return F.call_function("shiftleft", F.call_function("shiftright", length.cast("long"), step), step)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper lengths that pad ``counts`` documents of sorted ``lengths`` least."""
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = lengths[:n].astype(np.float64) * rows[1:]  # one bucket for all up to here: its padded size
    cuts = []
    for _ in range(min(buckets, n) - 1):
        best, cut = cost.copy(), np.full(n, -1)
        for last in range(1, n):  # padded size when the last bucket starts after cell j
            total = cost[:last] + lengths[last] * (rows[last + 1] - rows[1 : last + 1])
            j = int(np.argmin(total))
            if total[j] < best[last]:
                best[last], cut[last] = total[j], j
        cuts.append(cut)
        cost = best
    ends, at = [], n - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            ends.append(at)
            at = int(cut[at])
    return [int(lengths[i]) for i in sorted([*ends, at])]


def pack(docs: DataFrame, length_col: str, id_col: str = "doc_id", buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``batch_slot`` to every row of ``docs``.

    ``padded_length`` times the rows of a batch stays within ``token_budget``; a longer document
    forms a batch of its own. NULL and negative lengths count as 0. Each bucket leaves at most one
    unfilled batch for every SHARD_ROWS rows. Boundaries above FINE lie on a grid, so all rows padded to
    their bucket's length take at most 2 / FINE (0.8 %) more tokens than with the best boundaries. An empty table gives no rows. Columns of the added
    names are replaced.
    """
    added = ["bucket", "padded_length", "batch_id", "batch_slot"]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    length = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    cells = docs.select(length.alias("n")).groupBy(length_cell(F.col("n")).alias("cell")).agg(F.max("n").alias("n"), F.count("*").alias("rows"))
    histogram = sorted((r["n"], r["rows"]) for r in cells.collect())  # bounded by the grid
    lengths, counts = (np.array([h[i] for h in histogram], np.int64) for i in (0, 1))
    ends = best_boundaries(lengths, counts, buckets) or [0]
    sizes = [int(counts[(lengths > low) & (lengths <= high)].sum()) for low, high in zip([-1, *ends], ends)]

    def by_bucket(values: list[int]) -> Column:
        pairs = list(zip(ends, values))
        return reduce(lambda rest, p: F.when(length <= p[0], F.lit(p[1])).otherwise(rest), reversed(pairs[:-1]), F.lit(pairs[-1][1]))

    rows = docs.withColumns({
        "bucket": by_bucket(list(range(len(ends)))).cast("int"),
        "padded_length": by_bucket(ends).cast("long"),
        "__shard": F.pmod(F.xxhash64(id_col, length_col), by_bucket([max(1, -(-s // SHARD_ROWS)) for s in sizes])),
    })
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1)))).cast("long")
    place = F.row_number().over(Window.partitionBy("bucket", "__shard").orderBy(id_col)) - 1
    return (
        rows.withColumn("__place", place)
        .withColumn("batch_id", F.concat_ws("-", "bucket", "__shard", F.floor(F.col("__place") / per_batch)))
        .withColumn("batch_slot", (F.col("__place") % per_batch).cast("int"))
        .drop("__place", "__shard")
    )
