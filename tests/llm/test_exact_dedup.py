"""Exact duplicates against plain grouping, on texts made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerhouse.llm.exact_dedup import build_index, digests, exact_duplicates, look_up


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()


def test_equals_plain_grouping(spark):
    texts = ["Same", "same", "sAME", "É", "é", None, "", " same", "x" * 100_000, "X" * 100_000]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts * 3)] + [(1000 + i, f"text {i % 180}", None) for i in range(300)]
    rows += [(5000, "twice", "x"), (5000, "twice", "x"), (None, "same", "x"), (None, "alone", "x")]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(normal(text), []).append(i)
    want = []
    for i, text, _ in rows:
        ids = groups[normal(text)]
        want.append((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(normal(text)).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    # What counts as history decides the way, not the result.
    for history in (None, F.lit(True), F.lit(False), F.col("doc_id") % 3 == 0):
        got = exact_duplicates(docs, history).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(want, key=str)
        kept = [r for r in got if r.kept]
        assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
        assert all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_is_minimal_and_refuses_strangers(spark):
    known = digests(spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    known = known.select("digest", F.struct("doc_id", "row").alias("winner"), F.lit(1).cast("long").alias("rows"))
    index = build_index(known, 200)
    assert index.agg(F.sum(F.size("slots"))).first()[0] == 500
    rows = digests(spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    found = look_up(rows, index, 200).select("doc_id", "known.winner.doc_id").collect()
    assert len(found) == 1000 and all(winner == (i if i < 500 else None) for i, winner in found)
