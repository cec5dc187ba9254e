"""Near-duplicate vectors, similar texts and connected components against brute force. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripdq.llm import jaccard, vectors
from tripdq.llm.components import connected_components
from tripdq.llm.jaccard import least_agreements, similar_texts
from tripdq.llm.vectors import near_duplicate_vectors


def reachable(ids, links):
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if before == low:
            return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 9), (9, 3), (9, 200), (160, 100)]
    random.Random(1).shuffle(links)
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reachable({i for link in links for i in link}, links)
    want.pop(5)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("window", [40, 1024])
def test_vectors_match_brute_force(spark, window):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((12, 16))
    rows = []
    for i in range(400):
        v = centres[i % 12] + random_.standard_normal(16) * random_.choice([0.05, 0.2, 2])
        rows.append([1000 - i, v.tolist(), int(i % 3)])
    rows += [[i + 2000, rows[i // 9][1], rows[i // 9][2]] for i in range(60)]
    rows += [[3000, None, 1], [3001, [0.0] * 16, 1], [3002, [float("nan")] + [1.0] * 15, 1], [3003, [None] + [1.0] * 15, 1],
             [3004, rows[0][1], None], [3005, [], 1], [3006, [1.0, 2.0], 1], [3007, [2.0, 4.0], 1], [3008, [float("inf")] * 16, 1]]
    ok = [r for r in rows if r[0] < 3000]
    unit = np.array([r[1] for r in ok])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in ok])
    a, b = np.nonzero((unit @ unit.T >= 0.93) & (labels[:, None] == labels))
    links = [(ok[i][0], ok[j][0]) for i, j in zip(a, b) if i < j] + [(3006, 3007)]
    want = reachable([r[0] for r in rows], links)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(docs, window=window).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert all(r["kept"] == (k == want[k]) for k, r in got.items())
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(k in link for link in links) for k in want}


def test_large_groups_of_distinct_near_copies_have_all_links(spark):
    random_ = np.random.default_rng(5)
    near = random_.standard_normal(16) + 0.01 * random_.standard_normal((6000, 16))
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    got = near_duplicate_vectors(docs).select("n_links", "component_id").distinct().collect()
    assert [tuple(r) for r in got] == [(5999, 0)]


@pytest.mark.parametrize("window", [300, 4096])
def test_hashed_words_find_pairs_at_the_threshold(spark, monkeypatch, window):
    monkeypatch.setattr(vectors, "MOVE", 100)  # makes several hash bits the cheapest choice for few vectors
    random_ = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(random_.standard_normal((2000, 64)))
    across = random_.standard_normal((2000, 64))
    across = unit(across - (across * first).sum(axis=1, keepdims=True) * first)
    both = np.concatenate([first, 0.931 * first + np.sqrt(1 - 0.931**2) * across])
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(docs, window=window).collect()}
    pairs = [got[i]["component_id"] == got[i + 2000]["component_id"] for i in range(2000)]
    assert sum(pairs) >= 0.995 * len(pairs)
    assert all(r["n_links"] <= 1 for r in got.values())


def test_few_agreements_end_a_pair():
    least = least_agreements(0.8, 1e-4)
    assert least == sorted(least) and least[0] < 0.8 * jaccard.STEP and len(least) == 6


@pytest.mark.parametrize("part", [1000, 7])
def test_similar_texts_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard, "PART", part)
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(3))
    rows = [(None, "no id at all here now"), (900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one  two"), (905, "one two three")]
    for base in range(8):
        words = [word() for _ in range(pick.choice([30, 120, 400]))]
        for copy in range(30):
            own = list(words)
            for _ in range(pick.randrange(0, 5)):
                own[pick.randrange(len(own))] = word()
            rows.append((base * 50 + copy, " ".join(own)))
    rows += [(800 + i, rows[10][1]) for i in range(5)]
    sets = {}
    for key, text in rows[1:]:
        w = (text or "").split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    keys = sorted(k for k in sets if sets[k])
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_links int")
    got = {r["doc_id"]: r for r in similar_texts(frame).collect()}
    assert got.pop(None)["kept"]
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(k in link for link in links) for k in want}


def test_empty_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
