"""Ranked search against plain scoring of every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerhouse.llm import lexical_search
from ledgerhouse.llm.lexical_search import build_index, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, count):
    held = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in words(text) if counts[t]), doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [300, 8_000_000])
def test_equals_plain_scoring(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    draw = random.Random(3)
    vocabulary = ["the", "The", "a1", "naïve", "NAÏVE", "漢字", "x", "rare", "of", "b", "\x85", "c-d", "\x00e", "é"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    def text(size):
        return " ".join(draw.choices(vocabulary, weights, k=size))

    docs = [(i, text(draw.randrange(1, 60))) for i in range(400)]
    docs += [(i, docs[3][1]) for i in range(400, 460)] + [(500, None), (501, ""), (502, " .,"), (503, "rare " * 500)]
    items = [(i, text(draw.randrange(1, 25))) for i in range(40)] + [(90, "unknown"), (91, None), (92, ""), (93, "rare rare of")]
    index = build_index(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms long"))
    found = search(index, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "item_id long, text string")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in search(build_index(docs), items).collect()) == [
        (0, 1, 0), (0, 2, 1), (0, 3, 1), (1, 1, 1), (1, 2, 1)]
