"""The warehouse's declared data tests (149) and the quality jobs built on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators import quality as Q
from ..operators.quality import Check
from ..sources.landing import raw_from_tables
from ..sources.warehouse import Warehouse
from .bank import AS_OF, HUBS, LINKS, SATELLITES, BankModel


def _nn(table, *cols, severity="error"):
    return [Check(table, c, "not_null", severity=severity) for c in cols]


def _uq(table, *cols, together=False):
    return [Check(table, c, "unique", together=together) for c in cols]


def _av(table, col, values, severity="error"):
    return [Check(table, col, "accepted_values", tuple(values), severity=severity)]


def _rel(table, col, parent, field, severity="error", together=False):
    return [Check(table, col, "relationships", parent=parent, field=field, severity=severity, together=together)]


FLAGS = (0, 1)


def source_checks() -> list[Check]:
    """Tests on the raw extracts: ids and customer numbers present, transaction ids unique."""
    out = _nn("base_customer", "CUSTOMER_NUMBER")
    out += _nn("base_activity", "EVENT_ID", "CUSTOMER_NUMBER")
    out += _nn("base_transaction", "TXN_ID") + _uq("base_transaction", "TXN_ID")
    out += _nn("base_transaction", "CUSTOMER_NUMBER")
    out += _nn("base_card", "CARD_ID", "CUSTOMER_NUMBER")
    out += _nn("base_lending", "LOAN_ID", "CUSTOMER_NUMBER")
    out += _nn("base_deposit", "ACCOUNT_ID", "CUSTOMER_NUMBER")
    return out


def vault_checks() -> list[Check]:
    """Tests on hubs, links and satellites."""
    out = []
    for hub, (_, key, hk) in HUBS.items():
        out += _nn(hub, hk) + _uq(hub, hk, together=True) + _nn(hub, key)
        if hub == "hub_customer":
            out += _nn(hub, "record_source")
    for lnk, (_, _, hk) in LINKS.items():
        parent = next(h for h, v in HUBS.items() if v[2] == hk)
        out += _nn(lnk, f"{lnk}_hk") + _uq(lnk, f"{lnk}_hk")
        out += _nn(lnk, "customer_hk") + _rel(lnk, "customer_hk", "hub_customer", "customer_hk")
        out += _nn(lnk, hk) + _rel(lnk, hk, parent, hk, together=True)
    for sat, (_, hk) in SATELLITES.items():
        parent = next(h for h, v in HUBS.items() if v[2] == hk)
        out += _nn(sat, hk) + _rel(sat, hk, parent, hk, together=True) + _nn(sat, "hash_diff")
    out += _nn("sat_customer_details", "client_sex") + _av("sat_customer_details", "client_sex", "MFU")
    out += _av("sat_account_details", "account_type", ["CURRENT", "TERM_DEPOSIT"])
    out += _av("sat_card_details", "status", ["ACTIVE", "EXPIRED", "BLOCKED"])
    out += _av("sat_loan_details", "loan_type", ["MORTGAGE", "BUSINESS", "PERSONAL", "AUTO"])
    out += _av("sat_loan_details", "loan_amount_flag", ["VALID", "NULL_SOURCE", "NEGATIVE"])
    out += _av("sat_transaction_details", "is_amount_suspect", FLAGS)
    out += _av("sat_transaction_details", "is_lv_mismatch", FLAGS)
    out += _av("sat_activity_details", "is_activity_name_null", FLAGS)
    return out


def mart_checks() -> list[Check]:
    """Tests on dimensions and facts; foreign keys of facts only warn."""
    w = "warn"
    out = _nn("dim_customer", "dim_customer_sk") + _uq("dim_customer", "dim_customer_sk")
    out += _nn("dim_customer", "customer_id") + _av("dim_customer", "client_sex", "MFU", w)
    out += _nn("dim_customer", "current_flag") + _av("dim_customer", "current_flag", FLAGS)
    out += _nn("dim_customer", "valid_from", "valid_to")
    for dim, cols in (("dim_date", ("date_id", "calendar_date")),
                      ("dim_currency", ("currency_sk", "currency_code")),
                      ("dim_fin_inst", ("fin_inst_sk", "fin_inst_id")),
                      ("dim_branch", ("branch_sk", "branch_code")),
                      ("dim_card_subtype", ("card_subtype_sk", "card_subtype"))):
        for c in cols:
            out += _nn(dim, c) + _uq(dim, c)
        if dim == "dim_currency":
            out += _av(dim, "is_domestic", FLAGS)
    f = "fact_transactions"
    out += _nn(f, "fact_txn_sk") + _uq(f, "fact_txn_sk") + _nn(f, "txn_id") + _nn(f, "trans_amount", severity=w)
    out += _rel(f, "date_id", "dim_date", "date_id", w)
    out += _av(f, "is_amount_suspect", FLAGS) + _av(f, "is_lv_mismatch", FLAGS)
    out += _nn(f, "currency_sk", severity=w) + _rel(f, "currency_sk", "dim_currency", "currency_sk", w)
    out += _rel(f, "fin_inst_sk", "dim_fin_inst", "fin_inst_sk", w)
    f = "fact_card_snapshot"
    out += _nn(f, "fact_card_sk") + _uq(f, "fact_card_sk") + _nn(f, "card_id")
    out += _av(f, "status", ["ACTIVE", "EXPIRED", "BLOCKED"])
    for c in ("is_active", "is_blocked", "is_expired"):
        out += _av(f, c, FLAGS)
    out += _rel(f, "branch_sk", "dim_branch", "branch_sk", w)
    out += _rel(f, "card_subtype_sk", "dim_card_subtype", "card_subtype_sk", w)
    f = "fact_loan_snapshot"
    out += _nn(f, "fact_loan_sk") + _uq(f, "fact_loan_sk") + _nn(f, "loan_id")
    out += _av(f, "loan_type", ["MORTGAGE", "BUSINESS", "PERSONAL", "AUTO"]) + _av(f, "is_outstanding", FLAGS)
    out += _rel(f, "branch_sk", "dim_branch", "branch_sk", w)
    f = "fact_account_snapshot"
    out += _nn(f, "fact_account_snapshot_sk") + _uq(f, "fact_account_snapshot_sk") + _nn(f, "account_id")
    out += _av(f, "account_type", ["CURRENT", "TERM_DEPOSIT"])
    out += _av(f, "is_balance_suspect", FLAGS) + _av(f, "is_open", FLAGS)
    out += _rel(f, "customer_sk", "dim_customer", "dim_customer_sk", w)
    return out


def warehouse_suite() -> list[Check]:
    """All declared tests: sources, vault and mart."""
    return source_checks() + vault_checks() + mart_checks()


# Tables whose entity id (first column) and customer number must be present.
NOT_NULL_SOURCES = {
    "base_customer": "CUSTOMER_NUMBER",
    "base_deposit": "ACCOUNT_ID",
    "base_card": "CARD_ID",
    "base_lending": "LOAN_ID",
    "base_transaction": "TXN_ID",
    "base_activity": "EVENT_ID",
}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null tests on the raw extracts: one row per NULL id or customer number.

    ``row_key`` is the row's id, or its customer number when the id is the
    NULL one. Each table is scanned once for both of its columns.
    """
    raw = raw_from_tables(spark, folder)
    parts = []
    for table, first in NOT_NULL_SOURCES.items():
        df = raw[table]
        cols = [first] if first == "CUSTOMER_NUMBER" else [first, "CUSTOMER_NUMBER"]
        items = []
        for c in cols:
            key = F.col("CUSTOMER_NUMBER") if c == first else F.col(first)
            items.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), key.alias("row_key"))))
        exploded = df.select(F.explode(F.array(*items)).alias("_f")).where(F.col("_f").isNotNull())
        parts.append(exploded.select(F.lit(table).alias("table_name"), "_f.column_name", "_f.row_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_tests() -> list[Check]:
    return [c for c in warehouse_suite() if c.kind == "unique"]


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 unique tests over the built warehouse: one row per duplicated value."""
    from .build import build_warehouse

    tables = build_warehouse(spark, folder, run_checks=False).tables
    parts = [Q.unique_failures(tables[c.table], c.table, c.column, c.together) for c in unique_tests()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """The eight accepted-values tests on cleansed satellite codes and flags."""
    model = BankModel(spark, raw_from_tables(spark, folder))
    tests = [c for c in vault_checks() if c.kind == "accepted_values"]
    parts = [Q.accepted_values_failures(model.get(c.table), c.table, c.column, c.values) for c in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Links and satellites whose parent hub row is missing: failures per child column.

    The vault is published first, so each hub is computed once and read by
    every test that needs it.
    """
    from .build import build_vault

    tables = build_vault(spark, BankModel(spark, raw_from_tables(spark, folder)), Warehouse(spark))
    tests = [c for c in vault_checks() if c.kind == "relationships"]
    parts = [Q.relationship_count(tables[c.table], c.table, c.column, tables[c.parent], c.field, c.together)
             for c in tests]
    # Sixteen independent one-row jobs, run concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = [tuple(r) for part in pool.map(lambda p: p.collect(), parts) for r in part]
    return spark.createDataFrame(rows, "child_table string, column_name string, failures bigint")


def quality_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and run all 149 declared tests; one report row per test."""
    from .build import build_warehouse

    return build_warehouse(spark, folder, run_checks=True, fail_on_error=False).report


def quality_report_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run the 149 tests and sum their failures per table and severity."""
    return Q.summarize_report(quality_suite_run(spark, folder))


# Code columns profiled per raw table.
PROFILED = {
    "base_customer": ("CLIENT_SEX",),
    "base_deposit": ("ACCOUNT_TYPE",),
    "base_card": ("CARD_TYPE", "STATUS", "CARD_SUBTYPE"),
    "base_lending": ("LOAN_TYPE",),
    "base_transaction": ("TRANS_LV1", "TRANS_LV2", "CURRENCY"),
    "base_activity": ("ACTIVITY_NAME",),
}


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each exact value of the code columns of the raw extracts."""
    raw = raw_from_tables(spark, folder)
    parts = [Q.value_counts(raw[t], t, cols) for t, cols in PROFILED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Planted problems per staged table: rows, NULL, negative, non-positive,
    future and unparseable values (one aggregation per table)."""
    model = BankModel(spark, raw_from_tables(spark, folder))
    c = F.col
    dep = model.get("base_deposit")
    lend = model.get("base_lending")
    txn = model.get("base_transaction")
    act = model.get("base_activity")
    card = model.get("base_card")
    tts = P.event_timestamp("trans_timestamp")
    ats = P.event_timestamp("activity_timestamp")
    parts = [
        Q.audit_counts(dep, "base_deposit", {
            "balance_null": c("balance").isNull(), "balance_zero": c("balance") == 0,
            "balance_negative": c("balance") < 0}),
        Q.audit_counts(lend, "base_lending", {
            "loan_amount_null": c("loan_amount").isNull(), "loan_amount_negative": c("loan_amount") < 0,
            "disbursement_future": c("disbursement_date") > F.lit(AS_OF)}),
        Q.audit_counts(txn, "base_transaction", {
            "amount_non_positive": c("trans_amount") <= 0, "amount_null": c("trans_amount").isNull(),
            "timestamp_null": c("trans_timestamp").isNull(),
            "timestamp_unparseable": c("trans_timestamp").isNotNull() & tts.isNull()}),
        Q.audit_counts(act, "base_activity", {
            "activity_name_null": c("activity_name").isNull(), "timestamp_null": c("activity_timestamp").isNull(),
            "timestamp_unparseable": c("activity_timestamp").isNotNull() & ats.isNull()}),
        Q.audit_counts(card, "base_card", {"orphan_customer": c("customer_number").startswith("CUST_ORPHAN")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(~((F.col("table_name") == "base_card") & (F.col("measure") == "rows")))


# Product and event tables checked for unknown customers: staged view → entity id.
ORPHAN_TABLES = {
    "base_deposit": "account_id",
    "base_card": "card_id",
    "base_lending": "loan_id",
    "base_transaction": "txn_id",
    "base_activity": "event_id",
}


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct entities and distinct customers pointing at customers
    missing from the customer master, per product and event table.

    Rows are first counted per customer (a partial aggregation, so a busy
    customer is collapsed map-side) and anti-joined with the known customers;
    only rows of the unknown customers are then semi-joined back to count
    their distinct entities.
    """
    model, wh = BankModel(spark, raw_from_tables(spark, folder)), Warehouse(spark)
    known = model.get("base_customer").select(F.upper("customer_number").alias("_cu")).distinct()
    parts = []
    for table, entity in ORPHAN_TABLES.items():
        staged = model.get(table).select(F.upper("customer_number").alias("_cu"), F.upper(entity).alias("_eu"))
        per_customer = staged.groupBy("_cu").agg(F.count(F.lit(1)).alias("_rows"))
        # Written first, so that its size is known: a few unknown customers are broadcast, and the table stays in place.
        path = wh.scratch("unknown-customers")
        per_customer.join(known, "_cu", "left_anti").select("_cu").write.parquet(path)
        unknown = spark.read.schema("_cu string").parquet(path)
        orphan_rows = staged.join(unknown, staged["_cu"].eqNullSafe(unknown["_cu"]), "left_semi")
        parts.append(orphan_rows.agg(
            F.count(F.lit(1)).alias("orphan_rows"),
            F.count_distinct("_eu").alias("orphan_entities"),
            F.count_distinct("_cu").alias("orphan_customers"),
        ).select(F.lit(table).alias("table_name"), "orphan_rows", "orphan_entities", "orphan_customers"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
