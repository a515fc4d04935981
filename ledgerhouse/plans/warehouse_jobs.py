"""Runnable jobs over a folder of source tables: staging, vault and mart.

Every job takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that build a
vault or mart table also publish it to the shared warehouse (see
``ledgerhouse.sources.warehouse``) and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..sources.landing import raw_from_tables, to_raw
from ..sources.warehouse import Warehouse, read_source
from .bank import VAULT_BUCKET, BankModel, model_zone


def bank_model(spark: SparkSession, folder: str, tables: list[str] | None = None) -> BankModel:
    """The warehouse models over the source tables of ``folder`` (raw in-plan)."""
    return BankModel(spark, raw_from_tables(spark, folder, tables=tables))


def publish_model(spark: SparkSession, model: BankModel, name: str) -> DataFrame:
    wh = Warehouse(spark)
    df, _ = wh.publish(model.get(name), model_zone(name), name, bucket_by=VAULT_BUCKET.get(name))
    model.set(name, df)
    return df


def _staged(name: str, source: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        model = bank_model(spark, folder, [source])
        return Warehouse(spark).publish_view(model.get(name), "raw", name)

    job.__name__ = name
    job.__doc__ = f"Staging view ``{name}`` over the ``{source}`` extract."
    return job


base_customer = _staged("base_customer", "customer_profile")
base_deposit = _staged("base_deposit", "deposit_account")
base_card = _staged("base_card", "card_account")
base_lending = _staged("base_lending", "loan_account")
base_transaction = _staged("base_transaction", "online_txn")
base_activity = _staged("base_activity", "online_activity")


def parse_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct birth-date text of the customer master and the date it reads as."""
    raw = to_raw(read_source(spark, folder, "customer_profile").select("DATE_OF_BIRTH"))
    texts = raw.select(P.cut("DATE_OF_BIRTH", 20).alias("date_of_birth")).where(
        F.col("date_of_birth").isNotNull()
    ).distinct()
    return texts.select("date_of_birth", P.mixed_date("date_of_birth").alias("birth_date"))


# Source extracts each model needs (so a single-model job scans only those).
_MODEL_SOURCES = {
    "hub_customer": ["customer_profile"],
    "hub_account": ["deposit_account"],
    "hub_card": ["card_account"],
    "hub_loan": ["loan_account"],
    "hub_transaction": ["online_txn"],
    "hub_activity": ["online_activity"],
    "lnk_customer_account": ["deposit_account"],
    "lnk_customer_card": ["card_account"],
    "lnk_customer_loan": ["loan_account"],
    "lnk_customer_transaction": ["online_txn"],
    "lnk_customer_activity": ["online_activity"],
    "sat_customer_details": ["customer_profile"],
    "sat_account_details": ["deposit_account"],
    "sat_card_details": ["card_account"],
    "sat_loan_details": ["loan_account"],
    "sat_transaction_details": ["online_txn"],
    "sat_activity_details": ["online_activity"],
    "dim_customer": ["customer_profile"],
    "dim_branch": ["card_account", "loan_account"],
    "dim_card_subtype": ["card_account"],
    "dim_currency": ["online_txn"],
    "dim_fin_inst": ["online_txn"],
    "fact_transactions": ["customer_profile", "online_txn"],
    "fact_account_snapshot": ["customer_profile", "deposit_account"],
    "fact_card_snapshot": ["customer_profile", "card_account", "loan_account"],
    "fact_loan_snapshot": ["customer_profile", "card_account", "loan_account"],
    "fact_activity_monthly": ["customer_profile", "online_activity"],
}


def _published(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        model = bank_model(spark, folder, _MODEL_SOURCES[name])
        return publish_model(spark, model, name)

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the source extracts and publish it to the {model_zone(name)} zone."
    return job


hub_customer = _published("hub_customer")
hub_account = _published("hub_account")
hub_card = _published("hub_card")
hub_loan = _published("hub_loan")
hub_transaction = _published("hub_transaction")
hub_activity = _published("hub_activity")
lnk_customer_account = _published("lnk_customer_account")
lnk_customer_card = _published("lnk_customer_card")
lnk_customer_loan = _published("lnk_customer_loan")
lnk_customer_transaction = _published("lnk_customer_transaction")
lnk_customer_activity = _published("lnk_customer_activity")
sat_customer_details = _published("sat_customer_details")
sat_account_details = _published("sat_account_details")
sat_card_details = _published("sat_card_details")
sat_loan_details = _published("sat_loan_details")
sat_transaction_details = _published("sat_transaction_details")
sat_activity_details = _published("sat_activity_details")
dim_customer = _published("dim_customer")
dim_branch = _published("dim_branch")
dim_card_subtype = _published("dim_card_subtype")
dim_currency = _published("dim_currency")
dim_fin_inst = _published("dim_fin_inst")
fact_transactions = _published("fact_transactions")
fact_account_snapshot = _published("fact_account_snapshot")
fact_card_snapshot = _published("fact_card_snapshot")
fact_loan_snapshot = _published("fact_loan_snapshot")
fact_activity_monthly = _published("fact_activity_monthly")


def peak_weekday_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest weekday of each known customer in each month, with its event count."""
    return bank_model(spark, folder, ["customer_profile", "online_activity"]).peak_weekday_monthly()


def entry_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """From raw customer and activity extracts to the monthly activity fact.

    The two extracts are converted to raw tables and published, the raw
    tables are staged, loaded into the vault and turned into the customer
    dimension and the fact, which is published and returned.
    """
    wh = Warehouse(spark)
    raw = raw_from_tables(spark, folder, wh, tables=["customer_profile", "online_activity"])
    model = BankModel(spark, raw)
    return publish_model(spark, model, "fact_activity_monthly")


def monthly_txn_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transaction rows, customers, suspect rows and amounts per
    currency and category; amounts of different currencies are never added."""
    model = bank_model(spark, folder, ["customer_profile", "online_txn"])
    fact = model.get("fact_transactions")
    cur = model.get("dim_currency").select("currency_sk", "currency_code")
    dates = model.get("dim_date").select("date_id", "year_month")
    from ..operators.facts import join_lookup

    df = join_lookup(fact, cur, "currency_sk", "inner")
    # The calendar is a fixed 16-year range: its size is bounded by construction.
    df = df.join(F.broadcast(dates), "date_id", "inner")
    return df.groupBy("year_month", "currency_code", "transaction_category").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("is_amount_suspect") == 1).alias("suspect_rows"),
        F.sum("trans_amount").cast("decimal(28,2)").alias("total_amount"),
    )


def loan_portfolio_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Risk report: loans, outstanding loans, amount and age per branch and loan type.

    Counted over distinct loans: the loan snapshot fact repeats a loan once
    per customer link, so it is first reduced to one row per loan, and the
    branch dimension to one code per branch key (a code may carry two names).
    """
    model = bank_model(spark, folder, ["customer_profile", "card_account", "loan_account"])
    loans = model.get("fact_loan_snapshot").select(
        "loan_id", "branch_sk", "loan_type", "loan_amount", "is_outstanding", "days_outstanding"
    ).distinct()
    branches = model.get("dim_branch").groupBy("branch_sk").agg(F.min("branch_code").alias("branch_code"))
    from ..operators.facts import join_lookup

    df = join_lookup(loans, branches, "branch_sk", "left")
    return df.groupBy("branch_code", "loan_type").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count_if(F.col("is_outstanding") == 1).alias("outstanding_loans"),
        F.sum("loan_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum(F.when(F.col("is_outstanding") == 1, F.col("loan_amount"))).cast("decimal(28,2)").alias(
            "outstanding_amount"),
        F.avg("days_outstanding").alias("avg_days_outstanding"),
    )


def deposit_balance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end deposit position per account type: accounts, total and
    average balance, and suspect (zero or negative) balances.

    Balances are levels, so they are summed across accounts within a month
    only. The snapshot fact is first reduced to its distinct account-month
    values (an account linked to two customers, or a re-sent row, appears
    twice in it with the same values).
    """
    model = bank_model(spark, folder, ["customer_profile", "deposit_account"])
    rows = model.get("fact_account_snapshot").select(
        "account_id", "snapshot_month", "account_type", "balance", "is_balance_suspect"
    ).distinct()
    return rows.groupBy("snapshot_month", F.upper("account_type").alias("account_type")).agg(
        F.count_distinct("account_id").alias("accounts"),
        F.sum("balance").cast("decimal(28,2)").alias("total_balance"),
        F.avg("balance").cast("decimal(22,6)").alias("avg_balance"),
        F.count_if(F.col("is_balance_suspect") == 1).alias("suspect_balances"),
    )
