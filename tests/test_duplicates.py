"""Duplicate rows are found by digest; values that only look alike stay apart."""

from __future__ import annotations

from tripdq.operators.metrics import duplicate_rows


def test_digest_keeps_nulls_and_neighbouring_values_apart(spark):
    rows = [
        (1, "a", None, 0.0), (1, None, "a", 0.0), (1, "-", None, 0.0), (1, None, None, 0.0),
        (1, "ab", "c", 1.0), (1, "a", "bc", 1.0), (1, "", None, 0.0),
        (2, "x", "y", 0.0), (2, "x", "y", -0.0), (2, None, None, None), (2, None, None, None),
        (2, "n", "n", float("nan")), (2, "n", "n", float("nan")),
    ]
    df = spark.createDataFrame(rows, "g INT, a STRING, b STRING, v DOUBLE")
    got = {r["g"]: tuple(r)[1:] for r in duplicate_rows(df, ["g"]).collect()}
    assert got == {1: (7, 7, 0), 2: (6, 3, 3)}


def test_nested_columns_are_compared_too(spark):
    df = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (1, [12]), (1, None)], "g INT, v ARRAY<INT>")
    assert tuple(duplicate_rows(df, ["g"]).first()) == (1, 4, 3, 1)
