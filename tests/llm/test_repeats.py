"""Repeated passages and substrings against brute force, over many small blocks. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripdq.llm import fingerprints
from tripdq.llm.passages import remove_repeats
from tripdq.llm.substrings import COVER, COVER_PERIOD, remove_substrings


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 3_000)


def corpus(seed):
    """Texts that share passages, copies, and runs of one word."""
    pick = random.Random(seed)
    words = ["a", "bé", "c,", "dd", "ee", "f f", " g"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", "\n", "\t ", "\r\x0b"]) for _ in range(n))
    shared = [text(n) for n in (5, 40, 90, 130)]
    rows = [None, "", " ", "a", " a b ", "same " * 300, "same " * 40]
    rows += ["".join(pick.choice([text(pick.randrange(60)), pick.choice(shared)]) for _ in range(pick.randrange(1, 6))) for _ in range(60)]
    rows += [rows[-1], rows[-1], rows[-2]]
    pick.shuffle(rows)
    return [(3 * i - 20, t, "x") for i, t in enumerate(rows)]


def cut_words(rows, width):
    split = {k: re.findall("[^\x20\x09-\x0d]+", t or "") for k, t, _ in rows}
    seen, out = set(), {}
    for key in sorted(split):
        words, gone = split[key], set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone |= set(range(i, i + width))
            seen.add(window)
        out[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


@pytest.mark.parametrize("seed,width,minimiser", [(1, 20, 5), (2, 6, 2), (3, 7, 3)])
def test_passages_match_brute_force(spark, seed, width, minimiser):
    rows = corpus(seed)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), width=width, minimiser=minimiser)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    texts = {k: t for k, t, _ in rows}
    found = {r["doc_id"]: r for r in got.collect()}
    assert {k: (r["n_words"], r["n_removed"], re.findall("[^\x20\x09-\x0d]+", r["text"] or "")) for k, r in found.items()} == cut_words(rows, width)
    assert all(r["text"] == texts[k] for k, r in found.items() if not r["n_removed"])


def cut_bytes(rows, width):
    data = {k: (t or "").encode() for k, t, _ in rows}
    counts = Counter(d[i : i + width] for d in data.values() for i in range(len(d) - width + 1))
    out = {}
    for key, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if counts[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        out[key] = (len(d), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("seed,width", [(1, 200), (2, 134), (3, 150), (4, 200)])
def test_substrings_match_brute_force(spark, seed, width):
    rows = corpus(seed)
    got = remove_substrings(spark.createDataFrame(rows, "doc_id long, text string, kept string"), width=width)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()} == cut_bytes(rows, width)


def test_answers_match_a_plain_count_over_many_blocks(spark):
    pick = np.random.default_rng(3)
    lists = [np.unique(pick.integers(0, 4_000, pick.integers(0, 60), np.uint64)) for _ in range(120)]
    asked = spark.createDataFrame([(0, i, x.tobytes()) for i, x in enumerate(lists)], fingerprints.QUERIES)
    found = lambda answers: {r["block"]: np.unpackbits(np.frombuffer(r["found"], np.uint8), count=len(lists[r["block"]])).tolist() for r in answers.collect()}
    counts = Counter(v for x in lists for v in x.tolist())
    assert found(fingerprints.in_several_blocks(asked, exact=True)) == {i: [counts[v] > 1 for v in x.tolist()] for i, x in enumerate(lists)}
    marked = {v >> 1 for v in counts if v & 1}
    assert found(fingerprints.marked_anywhere(asked)) == {i: [v >> 1 in marked for v in x.tolist()] for i, x in enumerate(lists)}


def test_cover_has_every_difference():
    assert {(int(a) - int(b)) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "w " * 30), (None, "w " * 30), (7, "v " * 30), (7, "u " * 30), (7, "v " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["n_removed"] for r in remove_repeats(docs).collect()) == [29, 29, 29, 30, 30]
    assert remove_substrings(docs).count() == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == remove_substrings(docs).count() == 0
