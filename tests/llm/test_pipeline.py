"""The corpus pipeline over a few documents made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    random.seed(12)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re") for b in ("na", "so", "du", "ki", "pe")]
    text = lambda n: " ".join(random.choices(words, k=n))
    leak = text(30)
    rows = [(i, text(200), "one", f"s{i % 2}", 0) for i in range(40)]
    rows += [(100, rows[0][1], "one", "s0", 0), (101, None, None, None, None), (102, "12 !?", "one", "s0", 0),
             (103, text(90) + " " + leak + " " + text(90), "one", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(40))
    assert kept == [clean | {100, 103}, clean | {103}, clean]
    assert set(corpus_pipeline.run(spark, str(tmp_path)).toPandas()["doc_id"]) <= clean
