"""Exact deduplication: winners, repeated batches, missing values."""

from __future__ import annotations

import hashlib
import random

from tripdq.llm.exact_dedup import dedup_batch, drop_copies, open_index

SCHEMA = "doc_id long, text string, text_sha256 string"


def index(spark, tmp_path, name):
    return open_index(spark, name, str(tmp_path / name), 3)


def test_largest_id_stays_and_missing_text_is_empty(spark, tmp_path):
    long = "word " * 50_000
    rows = [(1, "a", "x"), (5, "a", "y"), (3, "A", None), (2, None, "z"), (4, "", "z"), (None, "a", ""), (7, long, ""), (6, long, "")]
    got = {r["doc_id"]: r for r in dedup_batch(spark.createDataFrame(rows, SCHEMA), index(spark, tmp_path, "ix1")).collect()}
    assert {k: (r["keep_id"], r["group_size"], r["kept"]) for k, r in got.items()} == {
        1: (5, 3, False), 5: (5, 3, True), None: (5, 3, False), 3: (3, 1, True),
        2: (4, 2, False), 4: (4, 2, True), 7: (7, 2, True), 6: (7, 2, False)}
    assert got[2]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_later_batches_only_add_new_texts(spark, tmp_path):
    ix = index(spark, tmp_path, "ix2")
    frame = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    dedup_batch(frame((1, "a"), (2, "b")), ix).collect()
    again = dedup_batch(frame((8, "a"), (9, "c")), ix).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in again) == [(8, 1, False), (9, 9, True)]
    assert dedup_batch(frame().limit(0), ix).count() == 0
    assert sorted(r["keep_id"] for r in spark.table(ix).collect()) == [1, 2, 9]


def test_a_batch_that_is_run_again_decides_as_before(spark, tmp_path):
    ix = index(spark, tmp_path, "ix5")
    frame = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    decisions = lambda rows, **name: sorted(map(tuple, dedup_batch(frame(*rows), ix, **name).collect()), key=repr)
    dedup_batch(frame((1, "a")), ix)  # a batch whose result nobody takes
    first, second = [(1, "a")], [(5, "a"), (6, "b"), (7, "b"), (None, "n"), (None, None), (None, None)]
    kept = decisions(second)
    assert [r[0] for r in kept if r[3]] == [7, None, None, None]
    assert decisions(second[::-1]) == kept and spark.table(ix).count() == 4
    assert [r[3] for r in decisions(first)] == [True]
    assert not any(r[3] for r in decisions(second[:3], batch="new data")) and decisions(second) == kept


def test_decisions_match_brute_force(spark, tmp_path):
    pick = random.Random(2)
    ix, seen = index(spark, tmp_path, "ix6"), {}
    for size in (80, 120):  # made-up texts, many of them equal
        rows = [(pick.randrange(1_000), pick.choice(["", None, "A", "a", "a ", "é", *map(str, range(40))])) for _ in range(size)]
        groups = {}
        for key, text in rows:
            groups.setdefault(text or "", []).append(key)
        want = [(key, seen.get(text or "", max(groups[text or ""])), len(groups[text or ""]), (text or "") not in seen and key == max(groups[text or ""])) for key, text in rows]
        got = dedup_batch(spark.createDataFrame(rows, "doc_id long, text string"), ix).drop("text_sha256").collect()
        assert sorted(map(tuple, got)) == sorted(want)
        seen = {text: max(keys) for text, keys in groups.items()} | seen


def test_index_scan_needs_no_shuffle(spark, tmp_path):
    ix = index(spark, tmp_path, "ix3")
    assert "Bucketed: true" in spark.table(ix).groupBy("text_sha256").count()._jdf.queryExecution().toString()


def test_drop_copies_keeps_one_row_and_all_columns(spark, tmp_path):
    rows = [(1, "a", "p"), (1, "a", "p"), (0, "a", "q"), (None, "n", None), (None, "n", None)]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA), index(spark, tmp_path, "ix4"))
    assert kept.columns == ["doc_id", "text", "text_sha256"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a", "p"), (None, "n", None)]
