"""Tokens of two tokenizers aligned, against a plain walk over single texts. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tripdq.llm.alignment import align_texts, alignment_report, byte_characters, irregular_links, tokenizer_pair

ODD = [None, "", " ", "  two  spaces ", "a\nb\t c", "naïve Ünï cödé é é", "▁under", "ﬁ ﬀ ½ 　x", "<s> <|endoftext|> <0x41> </s>", "it's 12,345.67 (so)",
       "\U0001f600 ok \U0001f600\U0001f600", "x" * 500, "日本 語の テキスト", "a  b \u0085 c", "the the the", "nul\0 byte", "don't\r\nstop  now"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokens_of(text, files):
    """Ids and their bytes from both tokenizers, or nothing if one does not give the text back."""
    pair, to_byte = tokenizer_pair(*files), byte_characters()
    if not text:
        return [], []
    a = [(i, bytes(to_byte[c] for c in pair.a.id_to_token(i))) for i in pair.a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pair.b.is_byte(i) else p.replace("▁", " ").encode()) for i in pair.b.encode(text) for p in [pair.b.id_to_piece(i)]]
    whole = b"".join(x for _, x in a) == (" " + text).encode() == b"".join(x for _, x in b)
    return (a, b) if whole else ([], [])


def aligned(a, b):
    """Groups as text, and all pairs of ids whose byte ranges overlap."""
    ranges = lambda tokens: [(i, sum(len(x) for _, x in tokens[:k]), sum(len(x) for _, x in tokens[: k + 1])) for k, (i, _) in enumerate(tokens)]
    a, b = ranges(a), ranges(b)
    groups, start = [], 0
    for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
        side = lambda tokens: ",".join(str(i) for i, s, e in tokens if start <= s and e <= end)
        groups.append(f"{side(a)}|{side(b)}")
        start = end
    return groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def test_report_matches_a_plain_walk(spark, files):
    pick = random.Random(5)
    words = ["internationalization", "the", "zyzzyva", "Größe,", "12.5%", "qqqqq", "été", "un-believ-able!", "A.B.C.", "naïvely"]
    made = [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 40))) for _ in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(ODD + made + made[:3])] + [(None, "no id", "x"), (3, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    found = {t: aligned(*tokens_of(t, files)) for _, t, _ in rows}
    counts = Counter(p for _, t, _ in rows for p in found[t][1])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for i, t, _ in rows:
        (a, b), (groups, links) = tokens_of(t, files), found[t]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want.append((i, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest))
    assert sum(w[1] > 0 for w in want) > 40 and sum(w[1] == 0 for w in want) == 3
    assert sorted(map(tuple, alignment_report(docs, *files).collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, align_texts(docs, *files).collect()), key=repr) == sorted([(i, ";".join(found[t][0])) for i, t, _ in rows], key=repr)


@pytest.mark.parametrize("seed", range(30))
def test_irregular_groups_between_long_runs(seed):
    pick = random.Random(seed)
    both = sorted(pick.sample(range(1, 400), pick.randrange(1, 150))) + [400]
    own = lambda: np.array(sorted({*both, *pick.sample(range(1, 400), pick.choice([0, 2, 60]))}))
    a, b = own(), own()
    common = sorted({*a.tolist()} & {*b.tolist()})
    want, start = [], 0
    for end in common:
        left, right = ([k for k, e in enumerate(x.tolist()) if start < e <= end] for x in (a, b))
        if len(left) + len(right) > 2:
            first = lambda x, k: int(x[k - 1]) if k else 0
            links = [(i, j) for i in left for j in right if first(a, i) < b[j] and first(b, j) < a[i]]
            want += [(i, j, (i, j) == links[-1]) for i, j in links]
        start = end
    assert [(int(i), int(j), bool(x)) for i, j, x in zip(*irregular_links(a, b))] == want


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_report(docs, *files).count() == align_texts(docs, *files).count() == 0


def test_blocks_are_read_one_at_a_time(spark, files):
    docs = spark.range(0, 4, 1, 1).selectExpr("id AS doc_id", "repeat('some words again ', 200000) AS text")
    folders = lambda: set(Path(spark.conf.get("spark.checkpoint.dir")).glob("aligned-texts-*"))
    before = folders()
    assert alignment_report(docs, *files).count() == 4
    (stored,) = folders() - before
    footers = [pq.ParquetFile(f).metadata for f in stored.glob("*.parquet")]
    assert sum(f.num_rows for f in footers) == sum(f.num_row_groups for f in footers) == 4
