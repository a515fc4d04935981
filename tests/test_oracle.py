"""Spark jobs against their DuckDB reference SQL over the same source tables."""

import duckdb
import pytest
from ledgerhouse.plans import checks, ingest_jobs, perturb_jobs, prep_jobs, warehouse_jobs
from ledgerhouse.plans.sql import available, load

JOBS = {
    "parse_birth_dates": warehouse_jobs.parse_birth_dates,
    "source_extract_to_landing": ingest_jobs.source_extract_to_landing,
    "landing_to_raw": ingest_jobs.landing_to_raw,
    "base_customer": warehouse_jobs.base_customer,
    "base_deposit": warehouse_jobs.base_deposit,
    "base_card": warehouse_jobs.base_card,
    "base_lending": warehouse_jobs.base_lending,
    "base_transaction": warehouse_jobs.base_transaction,
    "base_activity": warehouse_jobs.base_activity,
    "hub_customer": warehouse_jobs.hub_customer,
    "hub_activity": warehouse_jobs.hub_activity,
    "hub_card": warehouse_jobs.hub_card,
    "lnk_customer_card": warehouse_jobs.lnk_customer_card,
    "dim_currency": warehouse_jobs.dim_currency,
    "dim_customer": warehouse_jobs.dim_customer,
    "dim_branch": warehouse_jobs.dim_branch,
    "dim_fin_inst": warehouse_jobs.dim_fin_inst,
    "hub_account": warehouse_jobs.hub_account,
    "hub_loan": warehouse_jobs.hub_loan,
    "hub_transaction": warehouse_jobs.hub_transaction,
    "lnk_customer_account": warehouse_jobs.lnk_customer_account,
    "lnk_customer_loan": warehouse_jobs.lnk_customer_loan,
    "lnk_customer_transaction": warehouse_jobs.lnk_customer_transaction,
    "dim_card_subtype": warehouse_jobs.dim_card_subtype,
    "lnk_customer_activity": warehouse_jobs.lnk_customer_activity,
    "product_count_deltas": prep_jobs.product_count_deltas,
    "explode_activity": prep_jobs.explode_activity,
    "explode_transactions": prep_jobs.explode_transactions,
    "explode_deposits": prep_jobs.explode_deposits,
    "deaggregate_summaries": prep_jobs.deaggregate_summaries,
    "explode_cards": prep_jobs.explode_cards,
    "explode_loans": prep_jobs.explode_loans,
    "value_counts": checks.value_counts,
    "quality_suite_run": checks.quality_suite_run,
    "quality_report_by_table": checks.quality_report_by_table,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_accepted_values": checks.check_accepted_values,
    "check_relationships": checks.check_relationships,
    "audit_counts": checks.audit_counts,
    "convert_currency": perturb_jobs.convert_currency,
    "inject_customer_faults": perturb_jobs.inject_customer_faults,
    "inject_card_faults": perturb_jobs.inject_card_faults,
    "inject_transaction_faults": perturb_jobs.inject_transaction_faults,
    "inject_loan_faults": perturb_jobs.inject_loan_faults,
    "inject_deposit_faults": perturb_jobs.inject_deposit_faults,
    "inject_activity_faults": perturb_jobs.inject_activity_faults,
    "fact_activity_monthly": warehouse_jobs.fact_activity_monthly,
    "monthly_txn_by_currency": warehouse_jobs.monthly_txn_by_currency,
    "peak_weekday_monthly": warehouse_jobs.peak_weekday_monthly,
    "fact_card_snapshot": warehouse_jobs.fact_card_snapshot,
    "fact_loan_snapshot": warehouse_jobs.fact_loan_snapshot,
    "fact_transactions": warehouse_jobs.fact_transactions,
    "fact_account_snapshot": warehouse_jobs.fact_account_snapshot,
    "orphan_report": checks.orphan_report,
    "sat_transaction_details": warehouse_jobs.sat_transaction_details,
    "sat_customer_details": warehouse_jobs.sat_customer_details,
    "sat_account_details": warehouse_jobs.sat_account_details,
    "sat_loan_details": warehouse_jobs.sat_loan_details,
    "sat_activity_details": warehouse_jobs.sat_activity_details,
    "sat_card_details": warehouse_jobs.sat_card_details,
}

TABLES = ("customer_profile", "deposit_account", "card_account", "loan_account", "online_txn", "online_activity",
          "deposit_monthly", "card_monthly", "loan_monthly", "activity_hourly", "txn_hourly", "branch_list")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_sql_has_a_job():
    assert set(available()) <= set(JOBS)
