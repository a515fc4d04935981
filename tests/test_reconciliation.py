"""What becomes of source entities in the facts: made-up extracts by hand, and sums over the test tables."""

from pyspark.sql import functions as F

from ledgerhouse.plans import reconciliation as R
from ledgerhouse.plans.warehouse_jobs import bank_model


def test_outcomes_add_up_to_views_and_facts(spark, data_root):
    for scale in ("sf0.001", "odd"):
        model = bank_model(spark, f"{data_root}/{scale}")
        got = R.outcomes(R.entity_rows(model)).collect()
        assert len({(r.fact_name, r.outcome) for r in got}) == len(got)
        facts = {f: (view, model.get(f).count()) for f, (view, _) in R.ENTITIES.items()}
        facts["fact_activity_monthly"] = (
            "base_activity", model.get("fact_activity_monthly").agg(F.sum("total_events")).first()[0])
        for fact, (view, rows) in facts.items():
            mine = [r for r in got if r.fact_name == fact]
            assert sum(r.staged_rows for r in mine) == model.get(view).count()
            assert sum(r.fact_rows for r in mine) == rows
            assert all((r.outcome == "MISSING") == (r.fact_rows == 0) for r in mine)


def test_outcomes_by_hand(spark):
    rows = [("f", "A", 1, 1, 1), ("f", "B", 2, 0, 0), ("f", "C", 1, 2, 0), ("f", None, 3, 1, 0), ("f", "D", 1, 1, 1)]
    entities = spark.createDataFrame(
        rows, "fact_name string, entity string, staged_rows bigint, fact_rows bigint, known_rows bigint")
    assert {tuple(r) for r in R.outcomes(entities).collect()} == {
        ("f", "MATCHED", 2, 2, 2), ("f", "MISSING", 1, 2, 0), ("f", "REPEATED", 1, 1, 2), ("f", "NO_CUSTOMER", 1, 3, 1)}


def test_transactions_against_a_plain_count(spark, data_root):
    model = bank_model(spark, f"{data_root}/odd")
    staged = [r[0] and r[0].upper() for r in model.get("base_transaction").select("txn_id").collect()]
    fact = [(r[0] and r[0].upper(), r[1]) for r in model.get("fact_transactions").select("txn_id", "customer_id").collect()]
    want = {}
    for entity in set(staged):
        found = [customer for e, customer in fact if e == entity]
        outcome = ("MISSING" if not found else "REPEATED" if len(found) > 1 else
                   "NO_CUSTOMER" if found[0] is None else "MATCHED")
        n, s, f = want.get(outcome, (0, 0, 0))
        want[outcome] = (n + 1, s + staged.count(entity), f + len(found))
    got = R.outcomes(R.entity_rows(model)).where("fact_name = 'fact_transactions'").collect()
    assert {r.outcome: (r.entities, r.staged_rows, r.fact_rows) for r in got} == want
