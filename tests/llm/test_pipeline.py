"""Every stage of the corpus pipeline on odd rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, n_removed string, offset string, score string"


def test_stages_keep_clean_rows_whole(spark, tmp_path):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    item = words(30)
    texts = [words(40) for _ in range(30)] + ["you idiot " + words(20) for _ in range(30)]  # the labels call these toxic
    texts += [None, "", " \n", words(300_000), texts[0], words(50) + " " + item + " " + words(50)]
    rows = [(i, t, None, "s", len(t or ""), 77, "own", "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    spark.createDataFrame([(i, int(i >= 30)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "best_fit_packing":
            assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
            assert {(r["n_lines"], r["n_removed"], r["offset"], r["score"]) for r in docs.collect()} == {(77, "own", "x", "y")}
    assert kept["toxicity"] == set(range(30)) | set(range(60, 66))
    assert kept["line_dedup"] == kept["toxicity"]
    assert kept["simhash_near_dedup"] >= set(range(30)) | {60, 63, 65}
    assert kept["benchmark_decontamination"] == kept["simhash_near_dedup"] - {65}
    assert kept["best_fit_packing"] == kept["benchmark_decontamination"]
