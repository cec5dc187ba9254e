"""The hash tree and its proofs against a plain recursive build. Rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripdq.llm import merkle
from tripdq.llm.merkle import folded_root, prove_rows, row_digest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """The last node over ``nodes``, and for each of them the digests beside its path."""
    proofs, above = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(above):
            run = runs[place // 16]
            proofs[leaf] += "".join(run[: place % 16] + run[place % 16 + 1 :])
        nodes, above = [H(*run) for run in runs], [place // 16 for place in above]
    return nodes[0], proofs


def expected(rows):
    """For (group, id, leaf) rows: id, leaf, subroot, root, proof."""
    nulls_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (nulls_first(r[0]), nulls_first(r[1]), r[2])):
        groups.setdefault(group, []).append((key, leaf))
    folded = [fold([leaf for _, leaf in members]) for members in groups.values()]
    root, tops = fold([subroot for subroot, _ in folded])
    return [(key, leaf, subroot, root, proof + top) for members, (subroot, proofs), top in zip(groups.values(), folded, tops) for (key, leaf), proof in zip(members, proofs)]


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [257, 2, 0, 1] + [1] * 20, [4096, 4097, 15], [8200]])
def test_proofs_match_a_plain_build(spark, sizes):
    names = [None, "", "é", "z", "Z", *(f"s{i}" for i in range(30))]
    rows = [(name, 7 * i % n - 3, H(name or "-", str(i))) for name, n in zip(names, sizes) for i in range(n)]
    rows += [(None, None, H("a")), (None, None, H("a")), ("", 5, H("b"))]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("root", F.lit("own"))
    proven = prove_rows(leaves).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"), F.col("path"))).withColumn(
        "other", folded_root(F.sha2(F.lit("x"), 256), F.col("proof"), F.col("path"))).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], bytes(r["proof"]).decode()) for r in proven]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert all(r["folded"] == r["root"] != r["other"] for r in proven)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([("s", 1, H("a"))], "source string, doc_id long, leaf string")
    row = prove_rows(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == H("a") and not row["proof"]
    assert prove_rows(one.limit(0)).count() == 0


def test_row_digest_keeps_values_apart(spark):
    df = spark.createDataFrame([(1, "é", None), (None, "", "-"), (11, ":", "a")], "a long, b string, c string")
    assert [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [H("1:1", "2:é", "-"), H("-", "0:", "1:-"), H("2:11", "1::", "1:a")]


def test_levels_and_nodes_of_a_block():
    assert merkle.levels_of(0, 1) == 0 and merkle.levels_of(0, 16) == 1 and merkle.levels_of(0, 17) == 2 and merkle.levels_of(1, 1) == 3
    assert len(merkle.inner_nodes([b"x"] * 4096, 3)) == 256 + 16 + 1
