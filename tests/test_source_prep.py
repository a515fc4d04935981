"""Exact random shares and the prepared source tables."""

import math

import pytest
from ledgerhouse.plans import perturb_jobs
from ledgerhouse.plans.source_prep import TABLES, prepare_source_tables

SHARES = {
    "sex": 0.3, "birth_date": 0.2, "register_date": 0.01, "legal_id": 0.007, "zero": 0.015, "negated": 0.005,
    "blocked": 0.005, "expired": 0.0199, "status_case": 0.25, "orphan": 0.005, "null_amount": 0.01, "future": 0.005,
    "null_name": 0.02, "late": 0.01, "non_positive": 0.03, "wrong_lv2": 0.01, "null_time": 0.005, "foreign": 0.15,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepared_tables(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    report = {(r.table_name, r.rule): r for r in prepare_source_tables(spark, source).collect()}
    assert {t for t, _ in report} == set(TABLES) and len(report) == 20
    customers = spark.read.parquet(f"{source}/customer_profile.parquet").count()
    repeated = report.pop(("Data_customer", "repeated"))
    assert repeated.drawn == customers * 2 // 100 and repeated.rows_written == customers + repeated.drawn
    for (_, rule), r in report.items():
        share = SHARES[rule]
        assert abs(r.drawn - share * r.rows_written) <= 4 * math.sqrt(share * (1 - share) * r.rows_written) + 2, rule
    written = {t: spark.table(f"prepared.{t}") for t in TABLES}
    for table, df in written.items():
        assert not [c for c in df.columns if c.startswith("_")]
        again = TABLES[table](spark, source, perturb_jobs.FAULT_SEED).select(*df.columns)
        assert df.exceptAll(again).count() == again.exceptAll(df).count() == 0
    txn = written["Data_MyVIB_Transaction"]
    assert txn.where("(upper(TRANS_LV2) = 'OUTSIDE_VIB') != (FIN_INST_ID IS NOT NULL)").count() == 0
    cards = written["Data_card"]
    assert cards.where("(CARD_TYPE = 'CREDIT') != (BRANCH_CODE IS NOT NULL AND CARD_SUBTYPE IS NOT NULL)").count() == 0
    assert {r.STATUS for r in cards.select("STATUS").distinct().collect()} >= {"ACTIVE", "Active", "active", "EXPIRED"}


def test_a_card_with_any_credit_record_is_a_credit_card(spark, data_root):
    cards = spark.read.parquet(f"{data_root}/odd/card_account.parquet")
    credit = {r.CARD_ID for r in cards.where("upper(trim(CARD_TYPE)) = 'CREDIT'").select("CARD_ID").collect()}
    kinds = perturb_jobs.enrich_loans_and_cards(spark, f"{data_root}/odd").where("entity_type LIKE '%CARD'").collect()
    assert credit == {r.entity_id for r in kinds if r.entity_type == "CREDIT_CARD"}
