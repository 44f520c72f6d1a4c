"""The pipeline: what each stage drops, on a few made-up documents."""

import corpus_pipeline

LONG = "one two three four five six seven eight nine ten eleven twelve"


def test_stages_take_effect(spark, tmp_path):
    docs = [
        (1, "A plain text about boats."), (2, "A plain text about boats."), (3, "You are an idiot and a moron"),
        (4, f"So: {LONG}!"), (5, "Write to ann.lee@example.com please"), (6, None), (7, ""),
    ]
    root = str(tmp_path)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*d, "en", "s", 0) for d in docs], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    table, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, root)
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in table.collect()))
    assert kept == [[1, 2, 4, 5, 6, 7], [1, 4, 5, 6], [1, 5, 6], [1, 5, 6]]
    assert "ann.lee" not in " ".join(r.text or "" for r in table.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {1, 5, 6}
