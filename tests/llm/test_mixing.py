"""Poisson replication against the distribution itself, on documents made up for the test."""

import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerhouse.llm.mixing import cumulative, mix_sources, repetition_rates


def test_distribution(spark):
    for rate in (0.0, 0.01, 1.0, 7.5, 2000.0):
        steps = spark.range(1).select(cumulative(F.lit(rate)).alias("s")).first().s
        assert abs(steps[-1] - 1) < 1e-9 and steps == sorted(steps)
        k = int(rate)
        want = sum(math.exp(i * math.log(rate) - rate - math.lgamma(i + 1)) for i in range(k + 1)) if rate else 1.0
        assert math.isclose(steps[k], want, rel_tol=1e-9)


def test_shares_counts_and_order(spark):
    rows = [(i, "x" * (10 if i % 3 else 40), ["big", "big", "small"][i % 3] if i % 300 else None, 0) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate long")
    weights = {"big": 1.0, "small": 3.0, "": 0.5}
    rates = {r.source: r.rate for r in repetition_rates(docs, weights).collect()}
    mixed = mix_sources(docs, weights)
    got = mixed.collect()
    size = Counter()
    for r in got:
        size[r.source or ""] += len(r.text)
    for source, weight in weights.items():
        assert abs(size[source] / sum(size.values()) - weight / 4.5) < 0.02
    copies = Counter(r.doc_id for r in got if r.source == "small")
    small = [copies[i] for i in range(2, 30_000, 3)]
    for k in range(5):
        want = math.exp(-rates["small"]) * rates["small"]**k / math.factorial(k)
        assert abs(sum(c == k for c in small) / len(small) - want) < 0.02
    assert all(sorted(r._copy for r in got if r.doc_id == i) == list(range(1, copies[i] + 1)) for i in (2, 5, 8))
    order = [r.doc_id for r in got]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.02
    assert order == [r.doc_id for r in mix_sources(docs, weights).collect()]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 7), (1, "", "a", 7), (1, "", "a", 7)], "doc_id long, text string, source string, _copy long")
    assert mix_sources(docs, size=50.0).columns == ["doc_id", "text", "source", "_copy"]
    assert mix_sources(docs, size=50.0).count() > 0
    assert mix_sources(docs, {"none": 1.0}).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
