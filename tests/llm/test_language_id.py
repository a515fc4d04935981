"""Held-out accuracy of the byte network on text made up for the test, and on the documents table."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerhouse.llm.common import documents
from ledgerhouse.llm.language_id import cut, languages_held_out


def test_windows_cover_the_whole_text():
    texts = [b"", b"a" * 256, bytes(range(1, 200)) * 5]
    windows, lengths, owner = cut(texts)
    for n, text in enumerate(texts):
        assert b"".join(w.tobytes()[:k] for w, k in zip(windows[owner == n], lengths[owner == n])) == text


def test_held_out_accuracy(spark, sf):
    docs = documents(spark, sf)
    found = languages_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_odd_rows(spark):
    random.seed(6)
    text = lambda letters: " ".join("".join(random.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcde") if i % 2 else text("éüvwx"), "one" if i % 2 else "two", None) for i in range(80)]
    rows += [(900, None, "one", 1.0), (901, "123 !?", "two", 1.0), (None, text("abcde") * 3000, None, 1.0), (1, text("abcde"), "one", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = languages_held_out(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    of = {r.doc_id: r.lang_pred for r in got}
    assert of[900] == of[901] == "und" and of[None] == "one"
    assert all(of[i] == ("one" if i % 2 else "two") for i in range(80))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).where("doc_id < 3")
    assert {r.lang_pred for r in languages_held_out(unlabelled).collect()} == {"und"}
    assert languages_held_out(docs.limit(0)).count() == 0
