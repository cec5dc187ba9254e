"""The quality model: probabilities, held-out separation, odd rows. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripdq.llm.quality import STRETCH, SYMBOLS, add_logarithms, count_grams, grams, judge_quality, kneser_ney, worst_stretches

SCHEMA = "doc_id long, text string, lang string, kept string"


def text(pick, letters, n=150):
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randrange(2, 7))) for _ in range(n)) + "."


def test_probabilities_sum_to_one(spark):
    pick = random.Random(1)
    docs = spark.createDataFrame([(text(pick, "aeioulnrst"),) for _ in range(20)], "text string")
    counts = count_grams(docs)
    contexts = counts.select((F.col("gram") - F.col("gram") % SYMBOLS).alias("context")).distinct()
    asked = contexts.union(spark.createDataFrame([(0,), (SYMBOLS * ord("a"),)], "context long")).crossJoin(spark.range(SYMBOLS))
    model = add_logarithms(asked.select((F.col("context") + F.col("id")).alias("gram")), kneser_ney(counts), "log")
    sums = np.array([r[0] for r in model.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.exp("log"))).select("sum(EXP(log))").collect()])
    assert len(sums) > 400 and np.allclose(sums, 1, atol=1e-6)


def plain_kneser_ney(texts):
    """Interpolated modified Kneser-Ney for four bytes, from its definition: a function that gives
    the probability of the last byte of a string after the others."""
    levels = {4: Counter(t[i - 3 : i + 1] for t in (b"\xff" * 3 + t for t in texts) for i in range(3, len(t)))}
    for n in (3, 2, 1):
        before = Counter(g[1:] for g in levels[n + 1])
        levels[n] = {g: sum(c for x, c in levels[n + 1].items() if x[1:] == g) if g[0] == 0xFF else before[g] for g in before}
    discounts = {}
    for n, counts in levels.items():
        of = Counter(counts.values())
        y = of[1] / max(of[1] + 2 * of[2], 1)
        discounts[n] = [0, *(min(max(k - (k + 1) * y * of[k + 1] / of[k], 0.1), k) if of[k] and of[k + 1] and y else k / 2 for k in (1, 2, 3))]

    def probability(gram):
        if not gram:
            return 1 / 256
        counts, less = levels[len(gram)], discounts[len(gram)]
        seen = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not seen:
            return probability(gram[1:])
        own = counts.get(gram, 0)
        return (own - less[min(own, 3)] + sum(less[min(c, 3)] for c in seen) * probability(gram[1:])) / sum(seen)

    return probability


def test_probabilities_are_those_of_the_definition(spark):
    pick = random.Random(5)
    texts = [text(pick, "aeioulnrstä", 40) for _ in range(12)]
    counts = count_grams(spark.createDataFrame([(t,) for t in texts], "text string"))
    want = plain_kneser_ney([t.encode() for t in texts])
    known = pick.sample(sorted(r["gram"].to_bytes(4) for r in counts.collect()), 150)
    asked = {*known, *(g[:3] + b"e" for g in known), *(b"Q" + g[1:] for g in known), b"QQQQ", b"QQQa", b"\xff\xff\xffa", b"\xff\xffae"}
    got = add_logarithms(spark.createDataFrame([(int.from_bytes(g),) for g in asked], "gram long"), kneser_ney(counts), "log").collect()
    assert len(got) == len(asked)
    assert np.allclose([r["log"] for r in got], [np.log(want(r["gram"].to_bytes(4))) for r in got], atol=1e-9)


def test_grams_start_anew_in_each_text():
    import pyarrow as pa

    codes, starts = grams(pa.array(["abcde", None, "", "ab"]))
    first = [int.from_bytes(g) for g in (b"\xff\xff\xffa", b"\xff\xffab")]
    assert codes.tolist()[:2] == codes.tolist()[5:] == first
    assert codes[3] == int.from_bytes(b"abcd") and starts.tolist() == [0, 5, 5, 5, 7]


def test_characters_of_one_kind_are_told_apart(spark):
    counts = count_grams(spark.createDataFrame([("Ab 1 жя " * 50,)], "text string"))
    seen, unseen = (["Ab 1".encode(), "жя".encode()], ["Bb 1".encode(), "Ab 2".encode(), "жю".encode()])
    asked = spark.createDataFrame([(int.from_bytes(g),) for g in seen + unseen], "gram long")
    found = {r["gram"].to_bytes(4): r["log"] for r in add_logarithms(asked, kneser_ney(counts), "log").collect()}
    assert found[seen[0]] > found[unseen[1]] + 1 and found[seen[1]] > found[unseen[2]] + 1
    assert {r["gram"].to_bytes(4) for r in counts.collect()} & found.keys() == set(seen)


def test_noise_goes_and_clean_text_stays(spark):
    pick = random.Random(2)
    rows = [(i, text(pick, "aeioulnrst"), "en", "x") for i in range(300)] + [(1000 + i, text(pick, "aouäßchngk"), "de", "x") for i in range(300)]
    noise = [(2000 + i, text(pick, "%$#QXZ|0"), pick.choice(["en", "de", None, "xx"]), "x") for i in range(40)]
    odd = [(3000, None, "en", None), (3001, "", None, None), (None, rows[0][1], "en", None), (5, rows[5][1], "en", "x"), (3002, rows[1][1] * 300, "xx", None)]
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 200), *range(1000, 1200), None, 5]], "doc_id long")
    got = judge_quality(spark.createDataFrame(rows + noise + odd, SCHEMA), trusted).collect()
    assert len(got) == len(rows + noise + odd)
    assert not any(r["kept"] for r in got if 2000 <= (r["doc_id"] or 0) < 3000)
    held_out = [r["kept"] for r in got if 200 <= (r["doc_id"] or 0) < 1000 or 1200 <= (r["doc_id"] or 0) < 2000]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(r["kept"] for r in got if r["doc_id"] is None or r["doc_id"] >= 3000)


def test_a_few_toxic_words_in_long_fluent_text(spark):
    pick = random.Random(3)
    letters = "aeioulnrst"
    rows = [(i, text(pick, letters), "en", "x") for i in range(600)]
    # "kwyjibo" and "zgroffk" are made up and stand for insults.
    rows += [(1000 + i, f"{text(pick, letters, 100)} you {pick.choice(['kwyjibo', 'zgroffk'])} {text(pick, letters, 100)}", "en", "x") for i in range(80)]
    ids = lambda *parts: spark.createDataFrame([(i,) for part in parts for i in part], "doc_id long")
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA), ids(range(400)), ids(range(1000, 1040))).collect()}
    assert not any(got[i] for i in range(1040, 1080))
    assert sum(got[i] for i in range(400, 600)) >= 0.95 * 200


def test_defaults_separate_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = read("labels").withColumn("held_out", F.col("doc_id") % 3 == 0)
    known = labels.filter("NOT held_out")
    judged = judge_quality(read("documents"), known.filter("quality = 1 AND toxic = 0").select("doc_id"), known.filter("toxic = 1").select("doc_id"))
    shares = judged.join(labels.filter("held_out"), "doc_id").groupBy("quality", "toxic").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"), F.avg((F.col("perplexity") <= F.col("threshold")).cast("int")).alias("fluent"))
    rows = {(r["quality"], r["toxic"]): r for r in shares.collect()}
    assert rows[1, 0]["kept"] >= 0.97 and rows[0, 0]["kept"] <= 0.06 and rows[1, 1]["kept"] <= 0.3, rows
    assert rows[0, 0]["fluent"] <= 0.08, rows


def test_worst_stretch_stays_inside_its_text():
    values, starts = np.random.default_rng(4).standard_normal(200), np.array([0, 0, 5, 5, 90, 190, 200, 200])
    want = [max((values[max(a, i - STRETCH) : i].sum() / STRETCH for i in range(a + 1, b + 1)), default=0) for a, b in zip(starts, starts[1:])]
    assert np.allclose(worst_stretches(values, starts), want, atol=1e-5)


def test_nothing_trusted_or_nothing_to_judge(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    assert [r["kept"] for r in judge_quality(docs, none).collect()] == [True]
    assert judge_quality(docs.limit(0), none).count() == 0
