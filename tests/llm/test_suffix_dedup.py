"""Removal of repeated bytes against a direct search over all 50-byte strings."""

import hashlib
import random

from ledgerhouse.llm import suffix_dedup


def expected(rows):
    """Texts are made up for the test."""
    found = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        earlier = [(t or "").encode() for i, t, *_ in rows
                   if (-1 if i is None else i) < (-1 if doc_id is None else doc_id)]
        covered = [False] * len(data)
        for at in range(len(data) - 49):
            if any(data[at:at + 50] in other for other in earlier):
                covered[at:at + 50] = [True] * 50
        spans = sum(c and not (n and covered[n - 1]) for n, c in enumerate(covered))
        kept = bytes(b for b, c in zip(data, covered) if not c)
        found.append((doc_id, len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def corpus():
    random.seed(3)
    words = ["aé", "bo", "cu", "da", "the ", "of ", "\n", "x"]
    text = lambda n: "".join(random.choice(words) for _ in range(n))
    shared = [text(60), text(90), text(25)]
    rows = [(i, text(random.randrange(60)) + random.choice(shared) + text(random.randrange(60)), "en") for i in range(70)]
    rows += [(200 + i, "z" * (45 + i), "en") for i in range(12)]
    rows += [(300, "ab" * 400, "en"), (301, "ab" * 50 + "c" + "ab" * 60, None), (302, None, "en"), (303, "", None)]
    rows += [(304, shared[1], "x"), (304, shared[1], "x"), (None, shared[1] + "!", "x"), (305, rows[3][1], "en")]
    return rows


def test_equals_direct_search(spark, monkeypatch):
    rows = corpus()
    for block_bytes, busy in ((10**6, 5000), (1500, 5000), (1500, 3)):
        monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(suffix_dedup, "BUSY", busy)
        docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
        got = suffix_dedup.remove_repeated_bytes(docs).drop("kept").collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
