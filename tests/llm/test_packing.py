"""Length buckets against brute force; batches within budget."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np

from tripdq.llm.packing import best_boundaries, pack


def padded(lengths, counts, ends):
    return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))


def test_boundaries_pad_least():
    random = np.random.default_rng(1)
    for buckets in (1, 2, 3, 4, 20):
        lengths = np.unique(random.integers(0, 60, 9))
        counts = random.integers(1, 50, len(lengths))
        ends = best_boundaries(lengths, counts, buckets)
        tries = [[*c, lengths[-1]] for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k)]
        assert len(ends) <= buckets
        assert padded(lengths, counts, ends) == min(padded(lengths, counts, t) for t in tries)


def test_batches_hold_every_row_within_budget(spark):
    lengths = [None, -4, 0, 5, 5, 5, 100, 1_000_000, *range(1, 400)]
    docs = spark.createDataFrame([(i, n, "old") for i, n in enumerate(lengths)] + [(None, 7, "old")], "doc_id long, n long, bucket string")
    rows = pack(docs, "n", buckets=5, token_budget=2_000).collect()
    assert len(rows) == len(lengths) + 1
    batches = defaultdict(list)
    for r in rows:
        assert r["padded_length"] >= max(r["n"] or 0, 0)
        batches[r["batch_id"]].append(r)
    for batch in batches.values():
        assert len(batch) == 1 or len(batch) * batch[0]["padded_length"] <= 2_000
        assert len({r["padded_length"] for r in batch}) == 1
        assert sorted(r["batch_slot"] for r in batch) == list(range(len(batch)))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n long"), "n").count() == 0
