"""Reproducible corruption and enrichment of the bank's extracts.

Fault injection exercises the warehouse's cleansing and data tests with
known problems at known rates; enrichment attaches attributes (loan type,
card subtype, branch, currency, counterparty bank) by fixed weights. All
draws are keyed (see ``ledgerhouse.operators.perturb``), so a rerun with the
same seed gives the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import perturb as R
from ..sources.landing import raw_from_tables
from ..sources.warehouse import read_source
from .bank import AS_OF, BankModel

FAULT_SEED = 99
ENRICH_SEED = 42


def _raw(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return next(iter(raw_from_tables(spark, folder, tables=[source]).values()))


# Respellings of client sex codes; a draw may return the original spelling.
SEX_VARIANTS = {"M": ("M", "Male", "male", "1"), "F": ("F", "Female", "female", "2")}

# Card states that are respelled.
STATUSES = ("ACTIVE", "BLOCKED", "EXPIRED")


def respelled_sex(sex: Column, u: Column) -> Column:
    """A client sex code in another spelling; other values stay."""
    expr = sex
    for code, variants in SEX_VARIANTS.items():
        expr = F.when(F.upper(sex) == code, R.pick(u, variants)).otherwise(expr)
    return expr


def reshaped_date(text: Column, u: Column) -> Column:
    """A yyyy-MM-dd date written in another shape; other texts stay."""
    date, shape = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"), F.floor(u * 4)
    shapes = ("dd/MM/yyyy", "MM-dd-yyyy", "dd-MM-yyyy", "yyyyMMdd")
    expr = text
    for i, pattern in enumerate(shapes):
        expr = F.when(date.isNotNull() & (shape == i), F.date_format(date, pattern)).otherwise(expr)
    return expr


def respelled_status(status: Column, u: Column) -> Column:
    """A card status in upper, title or lower case; unknown ones stay."""
    spellings = F.array(F.upper(status), F.initcap(status), F.lower(status))
    return F.when(F.upper(status).isin(*STATUSES), F.get(spellings, F.floor(u * 3).cast("int"))).otherwise(status)


def orphan_customer(u: Column) -> Column:
    """A customer number that no customer has."""
    return F.concat(F.lit("CUST_ORPHAN_"), (F.lit(90000) + F.floor(u * 9999)).cast("string"))


def inject_customer_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED) -> DataFrame:
    """Customer master with repeats (new legal id), sex respellings, birth
    dates in other shapes, missing sign-up dates and missing legal ids.

    Rates: repeats 2%, sex 30%, birth-date shape 20%, sign-up date 1%,
    legal id 0.7%.
    """
    df = _raw(spark, folder, "customer_profile")
    key = F.col("CUSTOMER_NUMBER")
    df = R.inject_duplicates(df, R.keyed_uniform(seed, "duplicate", key), 0.02)
    k = [key, F.col("copy_no")]
    legal = F.when(F.col("copy_no") == 2, R.assign_digits(R.keyed_uniform(seed, "legal_id", *k), 12)).otherwise(
        F.col("LEGAL_ID"))
    legal = R.inject_values(legal, R.keyed_uniform(seed, "legal_id_null", *k), 0.007, F.lit(None).cast("string"))
    sex = F.when(R.keyed_uniform(seed, "sex", *k) < 0.30,
                 respelled_sex(F.col("CLIENT_SEX"), R.keyed_uniform(seed, "sex_pick", *k))).otherwise(F.col("CLIENT_SEX"))
    dob_out = F.when(R.keyed_uniform(seed, "dob", *k) < 0.20,
                     reshaped_date(F.col("DATE_OF_BIRTH"), R.keyed_uniform(seed, "dob_shape", *k))).otherwise(
        F.col("DATE_OF_BIRTH"))
    ib = R.inject_values(F.col("IB_REGISTER_DATE"), R.keyed_uniform(seed, "ib_null", *k), 0.01,
                         F.lit(None).cast("string"))
    cols = {"LEGAL_ID": legal, "CLIENT_SEX": sex, "DATE_OF_BIRTH": dob_out, "IB_REGISTER_DATE": ib}
    return df.select(*[cols.get(c, F.col(c)).alias(c) for c in df.columns if c != "copy_no"])


def inject_deposit_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED) -> DataFrame:
    """Staged deposit rows with zero balances (1.5%), then sign errors (0.5%)."""
    staged = BankModel(spark, raw_from_tables(spark, folder, tables=["deposit_account"])).get("base_deposit")
    k = [F.col("account_id"), F.date_format("snapshot_month", "yyyy-MM-dd")]
    bal = R.inject_values(F.col("balance"), R.keyed_uniform(seed, "zero", *k), 0.015, F.lit(0).cast("decimal(18,2)"))
    bal = R.inject_sign_errors(bal, R.keyed_uniform(seed, "sign", *k), 0.005)
    return staged.select("account_id", "customer_number", "snapshot_month", "account_type",
                         bal.cast("decimal(18,2)").alias("balance"), "open_date", "close_date")


def inject_card_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED) -> DataFrame:
    """Card records with blocked (0.5%) and expired (2%) status, mixed status
    case (25%) and customer numbers pointing at unknown customers (0.5%)."""
    df = _raw(spark, folder, "card_account")
    k = [F.col(c) for c in df.columns]
    u = R.keyed_uniform(seed, "status", *k)
    status = F.when(u < 0.005, F.lit("BLOCKED")).when(u < 0.025, F.lit("EXPIRED")).otherwise(F.col("STATUS"))
    status = F.when(R.keyed_uniform(seed, "status_case", *k) < 0.25,
                    respelled_status(status, R.keyed_uniform(seed, "status_pick", *k))).otherwise(status)
    orphan = orphan_customer(R.keyed_uniform(seed, "orphan_no", *k))
    cust = F.when(R.keyed_uniform(seed, "orphan", *k) < 0.005, orphan).otherwise(F.col("CUSTOMER_NUMBER"))
    cols = {"STATUS": status, "CUSTOMER_NUMBER": cust}
    return df.select(*[cols.get(c, F.col(c)).alias(c) for c in df.columns])


def inject_loan_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Loan records with missing (1%) and negated (0.5%) amounts and
    disbursements 366 to 729 days after ``as_of`` (0.5%). Draws are keyed by
    loan id, so every repeat of a loan carries the same fault."""
    df = _raw(spark, folder, "loan_account")
    key = F.col("LOAN_ID")
    amt = F.col("LOAN_AMOUNT")
    amt = R.inject_values(amt, R.keyed_uniform(seed, "amount_null", key), 0.01, F.lit(None).cast("string"))
    neg = F.when(amt.startswith("-"), F.substr(amt, F.lit(2))).otherwise(F.concat(F.lit("-"), amt))
    amt = F.when(R.keyed_uniform(seed, "amount_sign", key) < 0.005, neg).otherwise(amt)
    days = (F.lit(366) + F.floor(R.keyed_uniform(seed, "future_days", key) * 364)).cast("int")
    future = F.date_format(F.date_add(F.lit(as_of), days), "yyyy-MM-dd")
    disb = F.when(R.keyed_uniform(seed, "future", key) < 0.005, future).otherwise(F.col("DISBURSEMENT_DATE"))
    cols = {"LOAN_AMOUNT": amt, "DISBURSEMENT_DATE": disb}
    return df.select(*[cols.get(c, F.col(c)).alias(c) for c in df.columns])


def inject_activity_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED) -> DataFrame:
    """App events with missing names (2%) and late events (1%) moved back one
    to four days, written without a fraction of a second."""
    df = _raw(spark, folder, "online_activity")
    k = [F.col("EVENT_ID"), F.col("ACTIVITY_TIMESTAMP")]
    name = R.inject_values(F.col("ACTIVITY_NAME"), R.keyed_uniform(seed, "name_null", *k), 0.02,
                           F.lit(None).cast("string"))
    ts = F.col("ACTIVITY_TIMESTAMP").try_cast("timestamp_ntz")
    back = (F.lit(1) + F.floor(R.keyed_uniform(seed, "late_days", *k) * 4)).cast("int")
    moved = F.date_format(F.timestamp_add("DAY", -back, ts), "yyyy-MM-dd HH:mm:ss")
    late = (R.keyed_uniform(seed, "late", *k) < 0.01) & ts.isNotNull()
    out = df.select("EVENT_ID", "CUSTOMER_NUMBER", name.alias("ACTIVITY_NAME"),
                    F.when(late, moved).otherwise(F.col("ACTIVITY_TIMESTAMP")).alias("ACTIVITY_TIMESTAMP"),
                    late.alias("_late"))
    return out.drop("_late")


# Non-positive amounts planted in transactions, and a sub-category that fits no category.
BAD_AMOUNTS = ("0", "-1", "-100", "-999")
UNMAPPED_LV2 = "Unknown_Service"


def inject_transaction_faults(spark: SparkSession, folder: str, seed: int = FAULT_SEED) -> DataFrame:
    """Transactions with non-positive amounts (3%), sub-categories that fit no
    category (1%) and missing times (0.5%)."""
    df = _raw(spark, folder, "online_txn")
    k = [F.col("TXN_ID"), F.col("TRANS_TIMESTAMP")]
    amt = R.inject_values(F.col("TRANS_AMOUNT"), R.keyed_uniform(seed, "amount", *k), 0.03,
                          R.pick(R.keyed_uniform(seed, "amount_pick", *k), BAD_AMOUNTS))
    lv2 = R.inject_values(F.col("TRANS_LV2"), R.keyed_uniform(seed, "lv2", *k), 0.01, F.lit(UNMAPPED_LV2))
    ts = R.inject_values(F.col("TRANS_TIMESTAMP"), R.keyed_uniform(seed, "time_null", *k), 0.005,
                         F.lit(None).cast("string"))
    cols = {"TRANS_AMOUNT": amt, "TRANS_LV2": lv2, "TRANS_TIMESTAMP": ts}
    return df.select(*[cols.get(c, F.col(c)).alias(c) for c in df.columns])


# Loan types and their weights.
LOAN_TYPE_WEIGHTS = (("PERSONAL", 0.15), ("MORTGAGE", 0.55), ("AUTO", 0.10), ("BUSINESS", 0.20))
# Credit card subtypes and their weights.
SUBTYPE_WEIGHTS = (("Titan Rewards", 0.07), ("Lotus Lady", 0.25), ("Step Starter", 0.68))
# Share of loans and of credit cards served by the online channel.
ONLINE_SHARE_LOANS = 0.04
ONLINE_SHARE_CARDS = 0.82
ONLINE_CODE = "ONLINE"


def with_branch(df: DataFrame, entity: str, online_share: Column, branches: DataFrame, online_name: str | None,
                seed: int = ENRICH_SEED) -> DataFrame:
    """Add BRANCH_CODE and BRANCH_NAME: the online channel with the given share, else a branch by its probability.

    Draws depend on the entity's id alone; rows with a NULL share get no branch.
    """
    bounds = R.cumulative_bounds(branches, "probability", ["BRANCH_CODE"], ["BRANCH_NAME"])
    by_channel = df.withColumn("_online", R.keyed_uniform(seed, "online", F.col(entity)) < online_share)
    drawn = by_channel.withColumn("_u", F.when(~F.col("_online"), R.keyed_uniform(seed, "branch", F.col(entity))))
    return R.assign_from_lookup(drawn, "_u", bounds, ["BRANCH_CODE", "BRANCH_NAME"]).withColumns({
        "BRANCH_CODE": F.when(F.col("_online"), F.lit(ONLINE_CODE)).otherwise(F.col("BRANCH_CODE")),
        "BRANCH_NAME": F.when(F.col("_online"), F.lit(online_name)).otherwise(F.col("BRANCH_NAME")),
    }).drop("_online", "_u")


def loan_type(entity: Column, seed: int = ENRICH_SEED) -> Column:
    return R.assign_weighted(R.keyed_uniform(seed, "loan_type", entity), LOAN_TYPE_WEIGHTS)


def card_subtype(entity: Column, seed: int = ENRICH_SEED) -> Column:
    return R.assign_weighted(R.keyed_uniform(seed, "card_subtype", entity), SUBTYPE_WEIGHTS)


def enrich_loans_and_cards(spark: SparkSession, folder: str, seed: int = ENRICH_SEED) -> DataFrame:
    """Loan type, credit card subtype and branch per loan and card id by fixed weights.

    A card with a credit record is a credit card, whatever its other records
    say. Branches come from ``branch_list`` by its probabilities, except the
    online channel share; other cards get no subtype or branch.
    """
    loans = read_source(spark, folder, "loan_account")
    cards = read_source(spark, folder, "card_account")
    online_name = (
        loans.select("BRANCH_CODE", "BRANCH_NAME").unionByName(cards.select("BRANCH_CODE", "BRANCH_NAME"))
        .where(F.trim("BRANCH_CODE") == ONLINE_CODE).agg(F.min("BRANCH_NAME")).first()[0]
    )
    entity = F.col("entity_id")
    loan_ids = loans.select(F.col("LOAN_ID").alias("entity_id")).distinct().select(
        "entity_id", F.lit("LOAN").alias("entity_type"), loan_type(entity, seed).alias("assigned_type"),
        F.lit(ONLINE_SHARE_LOANS).alias("_share"))
    kind = F.upper(F.trim("CARD_TYPE"))
    card_ids = cards.groupBy(F.col("CARD_ID").alias("entity_id")).agg(
        F.when(F.max(kind == "CREDIT"), "CREDIT_CARD").when(F.max(kind == "DEBIT"), "DEBIT_CARD").alias("entity_type"))
    credit = F.col("entity_type") == "CREDIT_CARD"
    card_ids = card_ids.select("entity_id", "entity_type", F.when(credit, card_subtype(entity, seed)).alias("assigned_type"),
                               F.when(credit, F.lit(ONLINE_SHARE_CARDS)).alias("_share"))
    placed = with_branch(loan_ids.unionByName(card_ids), "entity_id", F.col("_share"),
                         read_source(spark, folder, "branch_list"), online_name, seed)
    return placed.select("entity_id", "entity_type", "assigned_type", F.col("BRANCH_CODE").alias("branch_code"),
                         F.col("BRANCH_NAME").alias("branch_name"))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """VND transaction amounts expressed in each transaction's own currency."""
    staged = BankModel(spark, raw_from_tables(spark, folder, tables=["online_txn"])).get("base_transaction")
    return staged.select(
        "txn_id", F.upper("currency").alias("currency"),
        R.convert_amount(F.col("trans_amount"), F.col("currency")).alias("trans_amount"),
    )


# Share of transactions in a foreign currency, and the split among them.
FOREIGN_SHARE = 0.15
FOREIGN_WEIGHTS = (("USD", 0.65), ("EUR", 0.25), ("GBP", 0.10))


def bank_list(txn: DataFrame) -> DataFrame:
    """Counterparty banks weighted by how often transactions name them."""
    return (
        txn.where(F.col("FIN_INST_ID").isNotNull())
        .groupBy(F.upper("FIN_INST_ID").alias("_id"))
        .agg(F.min("FIN_INST_ID").alias("FIN_INST_ID"), F.min("FIN_INST_NAME").alias("FIN_INST_NAME"),
             F.count(F.lit(1)).cast("double").alias("probability"))
        .drop("_id")
    )


def with_bank(txn: DataFrame, u: Column, banks: DataFrame) -> DataFrame:
    """Add FIN_INST_ID and FIN_INST_NAME: for transfers to other banks one of ``banks`` by its probability, else NULL."""
    bounds = R.cumulative_bounds(banks, "probability", ["FIN_INST_ID"], ["FIN_INST_NAME"])
    drawn = txn.withColumn("_u", F.when(F.upper("TRANS_LV2") == "OUTSIDE_VIB", u))
    return R.assign_from_lookup(drawn, "_u", bounds, ["FIN_INST_ID", "FIN_INST_NAME"]).drop("_u")


def enrich_transactions(spark: SparkSession, folder: str, seed: int = ENRICH_SEED) -> DataFrame:
    """Transactions with a drawn currency (amount converted from VND) and, for
    transfers outside the bank, a counterparty bank drawn from the bank list.

    The bank list is derived from the transactions themselves (banks weighted
    by frequency); it holds one row per bank, a small reference table.
    """
    txn = _raw(spark, folder, "online_txn")
    key = F.col("TXN_ID")
    foreign = R.keyed_uniform(seed, "foreign", key) < FOREIGN_SHARE
    cur = F.when(foreign, R.assign_weighted(R.keyed_uniform(seed, "currency", key), FOREIGN_WEIGHTS)).otherwise("VND")
    base = txn.select(*[c for c in txn.columns if c not in ("CURRENCY", "FIN_INST_ID", "FIN_INST_NAME")], cur.alias("CURRENCY"))
    out = with_bank(base, R.keyed_uniform(seed, "bank", key), bank_list(txn))
    amount = F.when(F.col("TRANS_AMOUNT").rlike(r"^[+-]?\d+(\.\d+)?$"),
                    R.convert_amount(F.col("TRANS_AMOUNT").try_cast("decimal(18,2)"), F.col("CURRENCY")).cast("string")
                    ).otherwise(F.col("TRANS_AMOUNT"))
    return out.select(*[amount.alias(c) if c == "TRANS_AMOUNT" else F.col(c) for c in txn.columns])
