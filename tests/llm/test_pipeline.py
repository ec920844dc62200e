"""The corpus pipeline as a whole."""

import corpus_pipeline


def test_pipeline_packs_one_copy_of_everything(spark, tmp_path):
    line = "a line that many of the documents share and that is long enough\n"
    rows = [(i, (line if i % 4 == 0 else "") + " ".join(f"the{i}of{k} and" for k in range(40)), "en", f"s{i % 5}", 0) for i in range(40)]
    rows += [(100 + i, rows[i][1], "en", "s1", 0) for i in range(1, 30, 2)]  # copies
    rows += [(200, None, None, None, None), (201, "12345", "en", "s1", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(40))
    assert sum(line.strip() in r["text"] for r in packed if r["doc_id"] != 36) == 0
