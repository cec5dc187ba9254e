"""The whole pipeline on a small table with copies, noise and odd rows. Texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_they_should(spark, tmp_path):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 7)))
    body = lambda n: " ".join(word() for _ in range(n))
    shared = body(60)
    rows = [(i, body(200), "en", "s", 1) for i in range(80)]
    rows += [(100, rows[3][1], "en", "s", 1), (101, rows[4][1] + " more", "en", "s", 1), (102, "%$#! " * 90, "en", "s", 1)]
    rows += [(103, f"{body(50)} {shared} {body(50)}", "en", "s", 1), (104, f"{body(50)} {shared} {body(50)}", "en", "s", 1), (105, None, None, None, None)]
    path = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, path)
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    every = {r[0] for r in rows}
    assert kept[0].keys() == every - {102}
    assert kept[1].keys() == every - {102, 3}
    assert kept[2].keys() == every - {102, 3, 101}
    assert kept[3].keys() == kept[2].keys()
    assert shared in kept[3][103]["text"] and shared not in kept[3][104]["text"]
    assert len(kept[3][104]["text"].split()) == 100 and kept[3][104]["n_chars"] == len(kept[3][104]["text"])
    assert kept[3][7] == kept[0][7]
    packed = corpus_pipeline.run(spark, path).collect()
    assert {r["doc_id"]: r["text"] for r in packed} == {k: r["text"] for k, r in kept[3].items()}
    assert all(r["batch_id"] and r["n_tokens"] >= 0 for r in packed)


def test_noise_in_capitals_goes_where_capitals_are_trusted(spark, tmp_path):
    pick = random.Random(5)
    body = lambda letters: " ".join("".join(pick.choice(letters) for _ in range(pick.randrange(2, 7))) for _ in range(150))
    rows = [(i, body("AEIOULNRST"), "en", "s", 1) for i in range(80)] + [(100 + i, body("QXZJKWVBGH"), "en", "s", 1) for i in range(5)]
    path = str(tmp_path)
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, spark.createDataFrame(rows, SCHEMA), path).collect()}
    assert len(kept) >= 75 and max(kept) < 100


def test_columns_of_other_names_keep_their_values(spark, tmp_path):
    # Made-up columns named like those that the stages add for themselves.
    names = ["kept", "threshold", "n_words", "n_removed", "perplexity"]
    rows = [(i, f"text number {i} of a few", "en", "s", 1, *[f"{n} {i}" for n in names]) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    path = str(tmp_path)
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, path)
        assert docs.columns == columns
    assert docs.count() > 0 and all(r[n] == f"{n} {r['doc_id']}" for r in docs.collect() for n in names)


def test_an_empty_table_passes_every_stage(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
