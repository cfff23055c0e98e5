"""The corpus pipeline: each stage takes effect and keeps the documents' columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_in_turn(spark, tmp_path):
    rng = random.Random(6)
    text = {i: " ".join("".join(rng.choices(["ka", "mo", "tir", "lu", "é"], k=3)) for _ in range(60)) for i in range(40)}
    item = "a passage of thirteen or more words that stands in the benchmark and in a text"
    # Made-up documents: a near copy, a leaked passage, a secret, and one without letters.
    text |= {100: text[3] + " more", 101: text[4] + " " + item, 102: text[5] + " " + text[6] + " password=hunter22", 103: "1 2 3", 104: None}
    rows = [(i, t, "aa", "src", len(t or "")) for i, t in text.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{at}")
        docs = spark.read.parquet(f"{tmp_path}/{at}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or at == len(corpus_pipeline.STAGES) - 1
        if at == 3:
            assert docs.where("doc_id = 102").first().text.endswith(" [secret]")
    everything = set(text)
    assert ids == [everything - {103, 104}, everything - {103, 104, 100}, *[everything - {103, 104, 100, 101}] * 3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
