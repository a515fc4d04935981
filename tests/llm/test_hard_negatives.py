"""Hard negatives against a plain search of all pairs, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows, step, scale=256):
    usable = {i: (label, np.array([math.floor(float(np.float32(x)) * scale) for x in v], object)) for i, label, v, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, v) in usable.items():
        if a % step:
            continue
        scores = sorted(((-int(v @ w), i, other) for i, (other, w) in usable.items() if i != a))
        for score, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found += [(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [40, 30_000])
def test_equals_a_plain_search(spark, block_rows):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 5))
    rows = [(i, int(draw.integers(3)), [float(x) for x in centres[i % 6] + draw.normal(size=5) / (1 + i % 9)], "x")
            for i in range(600)]
    # Copies, ties, zero vectors and unusable rows.
    rows += [(i, i % 3, [0.5, 0.5, 0.0, 0.25, 1.0], "x") for i in range(600, 900)]
    rows += [(900, 1, [0.0] * 5, "x"), (901, None, [1.0] * 5, "x"), (902, 1, None, "x"), (910, 2, [1.0, None, 1.0, 1.0, 1.0], "x"),
             (920, 2, [1.0, math.nan, 1.0, 1.0, 1.0], "x"), (930, 2, [1.0, math.inf, 1.0, 1.0, 1.0], "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_without_usable_rows_and_with_repeats(spark):
    assert hard_negatives(spark.createDataFrame([(1, None, [1.0], "x")], SCHEMA), F.lit(True)).count() == 0
    rows = [(1, 0, [1.0], "x"), (2, 0, [1.0], "x"), (3, 1, [0.9], "x")]
    found = hard_negatives(spark.createDataFrame(rows * 2, SCHEMA), F.col("vec_id") == 1)
    assert [tuple(r)[:4] for r in found.collect()] == [(1, 2, 1, 3)]
