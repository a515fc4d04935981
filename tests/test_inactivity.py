"""Scores of customers who may fall silent: ranking, stored model, and no look into the future."""

import random

from pyspark.sql import functions as F

from ledgerhouse.plans import inactivity as I


def ranking(pairs):
    """Chance that an inactive customer scores above an active one, ties counting half."""
    silent, active = ([s for s, y in pairs if y == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in silent for b in active) / (len(silent) * len(active))


def made_up_use(spark, seed=4):
    """Customers whose monthly events fall off at their own pace."""
    draw = random.Random(seed)
    rows = []
    for customer in range(500):
        rate = draw.random()
        rows += [(f"c{customer}", 2024 * 12 + m, int(40 * rate) + 1, 1 + int(9 * rate), draw.randrange(3))
                 for m in range(1, 13) if draw.random() < 0.35 + 0.6 * rate]
    return spark.createDataFrame(rows, "customer_id string, month int, events bigint, days bigint, transactions bigint")


def test_scores(spark, tmp_path):
    use = made_up_use(spark)
    customers = spark.createDataFrame([(f"c{i}", 30 + i % 40, 1) for i in range(0, 500, 2)], "customer_id string, age int, current_flag int")
    december = 2024 * 12 + 12

    def scores(table, name):
        rows = I.examples(table, customers, I.FIRST_EXAMPLE, I.LAST_MONTH)
        model = I.fit(rows.where(F.col("month") < december - 1), str(tmp_path / name))
        return {r.customer_id: r for r in I.score(model, rows.where(F.col("month") == december - 1)).collect()}

    found = scores(use, "first")
    months = {}
    for r in use.collect():
        months.setdefault(r.customer_id, {})[r.month] = r.events
    recent = {c for c, m in months.items() if set(m) & {december - 1, december - 2, december - 3}}
    assert set(found) == recent
    assert all(r.observed_inactive == (december not in months[c]) and 0 <= r.inactivity_score <= 1 for c, r in found.items())
    plain = ranking([(-sum(n for m, n in months[c].items() if m < december), r.observed_inactive) for c, r in found.items()])
    assert ranking([(r.inactivity_score, r.observed_inactive) for r in found.values()]) > plain - 0.02
    later = scores(use.where(F.col("month") < december), "second")
    assert all(abs(later[c].inactivity_score - r.inactivity_score) < 1e-3 for c, r in found.items())
    assert {r.observed_inactive for r in later.values()} == {1}


def test_without_examples(spark, tmp_path):
    rows = I.examples(made_up_use(spark).limit(0), spark.createDataFrame([], "customer_id string, age int, current_flag int"),
                      I.FIRST_EXAMPLE, I.LAST_MONTH)
    assert I.fit(rows, str(tmp_path / "none")) is None and I.score(None, rows).count() == 0
