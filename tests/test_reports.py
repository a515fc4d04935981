"""Mart reports against a brute-force computation over the collected facts."""

from collections import defaultdict
from decimal import Decimal

from ledgerhouse.plans import warehouse_jobs


def test_loan_portfolio_by_branch(spark, sf):
    got = {(r.branch_code, r.loan_type): r for r in warehouse_jobs.loan_portfolio_by_branch(spark, sf).collect()}
    model = warehouse_jobs.bank_model(spark, sf, ["customer_profile", "card_account", "loan_account"])
    code_of = defaultdict(list)
    for r in model.get("dim_branch").collect():
        code_of[r.branch_sk].append(r.branch_code)
    loans = {}
    for r in model.get("fact_loan_snapshot").collect():
        loans[(r.loan_id, r.branch_sk, r.loan_type, r.loan_amount, r.is_outstanding, r.days_outstanding)] = r
    want = defaultdict(lambda: {"ids": set(), "out": 0, "amt": None})
    for (loan_id, sk, ltype, amt, out, _days) in loans:
        code = min(code_of[sk]) if sk in code_of else None
        w = want[(code, ltype)]
        w["ids"].add(loan_id)
        w["out"] += out
        if amt is not None:
            w["amt"] = (w["amt"] or Decimal(0)) + amt
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].loans == len(w["ids"])
        assert got[k].outstanding_loans == w["out"]
        assert got[k].total_amount == w["amt"]


def test_deposit_balance_monthly(spark, sf):
    got = {(r.snapshot_month, r.account_type): r for r in warehouse_jobs.deposit_balance_monthly(spark, sf).collect()}
    model = warehouse_jobs.bank_model(spark, sf, ["customer_profile", "deposit_account"])
    rows = {(r.account_id, r.snapshot_month, r.account_type, r.balance, r.is_balance_suspect)
            for r in model.get("fact_account_snapshot").collect()}
    want = defaultdict(lambda: {"ids": set(), "total": None, "suspect": 0})
    for (acc, month, atype, bal, suspect) in rows:
        w = want[(month, atype.upper() if atype else None)]
        w["ids"].add(acc)
        if bal is not None:
            w["total"] = (w["total"] or Decimal(0)) + bal
        w["suspect"] += suspect
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].accounts == len(w["ids"])
        assert got[k].total_balance == w["total"]
        assert got[k].suspect_balances == w["suspect"]


def test_summarize_report_against_brute_force(spark):
    from ledgerhouse.operators.quality import summarize_report

    rows = [
        ("t1", "hub_card", "card_hk", "unique", "error", 0),
        ("t2", "hub_card", "card_id", "not_null", "error", 3),
        ("t3", "hub_card", "card_id", "not_null", "error", 3),
        ("t4", "hub_card", "customer_hk", "relationships", "warn", 5),
        ("t5", "fact_transactions", "customer_sk", "relationships", "warn", 0),
        ("t6", "fact_transactions", "fact_txn_sk", "unique", "error", 0),
    ]
    schema = "test_name string, table_name string, column_name string, test_type string, severity string, failures bigint"
    report = spark.createDataFrame(rows, schema).selectExpr(
        "*", "failures > 0 AS should_warn", "failures > 0 AND severity = 'error' AS should_error")
    got = {(r.table_name, r.severity): r for r in summarize_report(report).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for _, table, _, _, sev, n in rows:
        w = want[(table, sev)]
        w[0] += 1
        w[1] += n > 0
        w[2] += n
    assert set(got) == set(want)
    for k, (tests, failing, failures) in want.items():
        r = got[k]
        assert (r.tests, r.failing_tests, r.failures) == (tests, failing, failures)
        assert r.should_warn == (failures > 0)
        assert r.should_error == (failures > 0 and k[1] == "error")
