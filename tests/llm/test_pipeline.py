"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, prose, tmp_path):
    passage = prose(500, 60).replace("\n", " ")
    texts = {i: prose(i, 150) for i in range(6)}
    near = texts[1].split(" ")
    near[70] = "changed"
    texts |= {
        10: " ".join(near).replace("\n", " "),
        11: texts[1].replace("\n", " "),
        12: "# $ % &",
        13: f"{prose(13, 60)}\n{passage}",
        14: f"{prose(14, 60)}\n{passage}",
        15: prose(15, 100) + " " + prose(900, 30),
        16: None,
    }
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id: row.text for row in docs.collect()})
    assert kept[0].keys() == texts.keys() - {12, 16}
    assert passage in kept[1][13] and passage not in kept[1][14]
    assert kept[2].keys() == kept[1].keys() - {10, 11}  # 1 has the same words in other lines, and stays
    assert kept[3].keys() == kept[2].keys() - {15}
    result = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: row.text for i, row in result.items()} == kept[3]
    assert all(row.n_tokens == len(row.ids) > 0 for row in result.values())
