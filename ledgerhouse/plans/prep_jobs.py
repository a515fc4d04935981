"""One-time data preparation: expand the bank's summaries into row-level extracts.

The monthly deposit, card and loan summaries and the hourly activity and
transaction summaries are turned into the six row-level source extracts
the warehouse loads (account rows per month, card and loan records, app
events and transactions), with derived ids that are stable across reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import deaggregate as X
from ..sources.warehouse import Warehouse, read_source


def product_count_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month change of each customer's current and term account counts."""
    m = read_source(spark, folder, "deposit_monthly")
    d = X.count_deltas(m, ["CUSTOMER_NUMBER"], "MONTH", "COUNT_CA_ACCT", "ca_delta")
    d = X.count_deltas(d, ["CUSTOMER_NUMBER"], "MONTH", "COUNT_TD_ACCT", "td_delta")
    return d.select(F.col("CUSTOMER_NUMBER").alias("customer_number"), F.col("MONTH").alias("month"),
                    "ca_delta", "td_delta")


def deposits_from_monthly(monthly: DataFrame) -> DataFrame:
    """Deposit account rows per month from monthly counts and average balances."""
    stacked = X.unpivot_products(monthly, "CUSTOMER_NUMBER", "MONTH",
                                 [("CA", "COUNT_CA_ACCT", "AVG_CA_BALANCE"), ("TD", "COUNT_TD_ACCT", "AVG_TD_BALANCE")])
    items = X.expand_lifecycle(stacked, ["CUSTOMER_NUMBER", "_product"], "MONTH", closes=True)
    p, s = F.col("_product"), F.col("seq")
    return items.select(
        X.derived_id(p, F.col("CUSTOMER_NUMBER"), p, s).alias("ACCOUNT_ID"),
        "CUSTOMER_NUMBER", "MONTH",
        F.when(p == "CA", "CURRENT").otherwise("TERM_DEPOSIT").alias("ACCOUNT_TYPE"),
        X.spread_amount(F.col("_avg"), s, F.col("_count")).alias("BALANCE"),
        X.spread_date(F.col("open_month"), s).alias("OPEN_DATE"),
        X.spread_date(F.col("close_month"), s).alias("CLOSE_DATE"),
    )


def cards_from_monthly(monthly: DataFrame, *keep: str) -> DataFrame:
    """Card records, one per card and reported month, from monthly counts; ``keep`` may add the column MONTH."""
    stacked = X.unpivot_products(monthly, "CUSTOMER_NUMBER", "MONTH",
                                 [("CR", "COUNT_CREDITCARD", None), ("DE", "COUNT_DEBITCARD", None)])
    items = X.expand_lifecycle(stacked, ["CUSTOMER_NUMBER", "_product"], "MONTH", closes=False)
    p, s = F.col("_product"), F.col("seq")
    return items.select(
        X.derived_id(p, F.col("CUSTOMER_NUMBER"), p, s).alias("CARD_ID"),
        "CUSTOMER_NUMBER",
        F.when(p == "CR", "CREDIT").otherwise("DEBIT").alias("CARD_TYPE"),
        X.spread_date(F.col("open_month"), s).alias("ISSUE_DATE"),
        F.lit("ACTIVE").alias("STATUS"), *keep,
    )


def loans_from_monthly(monthly: DataFrame, *keep: str) -> DataFrame:
    """Loan records, one per loan and reported month, with FIFO payoff dates; ``keep`` may add the column MONTH."""
    stacked = X.unpivot_products(monthly, "CUSTOMER_NUMBER", "MONTH", [("LN", "COUNT_OF_LOAN", "AVG_LOAN_AMOUNT")])
    items = X.expand_lifecycle(stacked, ["CUSTOMER_NUMBER", "_product"], "MONTH", closes=True)
    s = F.col("seq")
    return items.select(
        X.derived_id("LN", F.col("CUSTOMER_NUMBER"), F.lit("LN"), s).alias("LOAN_ID"),
        "CUSTOMER_NUMBER",
        X.spread_amount(F.col("_avg"), s, F.col("_count")).alias("LOAN_AMOUNT"),
        X.spread_date(F.col("open_month"), s).alias("DISBURSEMENT_DATE"),
        X.spread_date(F.col("close_month"), s).alias("PAYOFF_DATE"), *keep,
    )


def _minute_of_hour(date: str, hour: str, seq: F.Column) -> F.Column:
    start = F.timestamp_add("HOUR", F.col(hour), F.col(date).cast("timestamp_ntz"))
    return F.timestamp_add("MINUTE", ((seq - 1) % 60).cast("int"), start)


def events_from_hourly(hourly: DataFrame) -> DataFrame:
    """App events from hourly counts, spread over the minutes of the hour."""
    rows = X.expand_by_count(hourly, "ACTIVITY_NO", "seq",
                             key=["CUSTOMER_NUMBER", "ACTIVITY_DATE", "ACTIVITY_HOUR", "ACTIVITY_NAME"])
    s = F.col("seq")
    return rows.select(
        X.derived_id("EV", F.col("CUSTOMER_NUMBER"), F.date_format("ACTIVITY_DATE", "yyyy-MM-dd"),
                     F.col("ACTIVITY_HOUR"), s).alias("EVENT_ID"),
        "CUSTOMER_NUMBER", "ACTIVITY_NAME",
        _minute_of_hour("ACTIVITY_DATE", "ACTIVITY_HOUR", s).alias("ACTIVITY_TIMESTAMP"),
    )


def transactions_from_hourly(hourly: DataFrame) -> DataFrame:
    """Transactions from hourly counts and totals, each an equal share of the total."""
    rows = X.expand_by_count(hourly, "TRANS_NO", "seq",
                             key=["CUSTOMER_NUMBER", "TRANS_DATE", "TRANS_HOUR", "TRANS_LV1", "TRANS_LV2"])
    s = F.col("seq")
    share = F.col("TRANS_AMOUNT").cast("decimal(18,2)") / F.col("TRANS_NO").cast("decimal(10,0)")
    return rows.select(
        X.derived_id("TX", F.col("CUSTOMER_NUMBER"), F.date_format("TRANS_DATE", "yyyy-MM-dd"),
                     F.col("TRANS_HOUR"), s).alias("TXN_ID"),
        "CUSTOMER_NUMBER", "TRANS_LV1", "TRANS_LV2",
        F.round(share, 2).cast("decimal(18,2)").alias("TRANS_AMOUNT"),
        _minute_of_hour("TRANS_DATE", "TRANS_HOUR", s).alias("TRANS_TIMESTAMP"),
    )


def explode_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Deposit account rows per month with spread balances and FIFO open and close dates."""
    return deposits_from_monthly(read_source(spark, folder, "deposit_monthly"))


def explode_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card records from monthly card counts, one per card and reported month."""
    return cards_from_monthly(read_source(spark, folder, "card_monthly"))


def explode_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loan records from monthly loan counts with spread amounts and payoff dates."""
    return loans_from_monthly(read_source(spark, folder, "loan_monthly"))


def explode_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Individual app events from hourly activity counts."""
    return events_from_hourly(read_source(spark, folder, "activity_hourly"))


def explode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Individual transactions from hourly transaction counts and totals."""
    return transactions_from_hourly(read_source(spark, folder, "txn_hourly"))


# Written table name → (summary table, expansion).
PREPARED = {
    "Data_deposit": ("deposit_monthly", deposits_from_monthly),
    "Data_card": ("card_monthly", cards_from_monthly),
    "Data_lending": ("loan_monthly", loans_from_monthly),
    "Data_MyVIB_Activity": ("activity_hourly", events_from_hourly),
    "Data_MyVIB_Transaction": ("txn_hourly", transactions_from_hourly),
}


def deaggregate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Expand all five summaries, write each as a table of the ``prepared``
    zone, and report the rows written per table (observed while writing)."""
    wh = Warehouse(spark)
    rows = []
    for table, (summary, expand) in PREPARED.items():
        _, n = wh.publish(expand(read_source(spark, folder, summary)), "prepared", table)
        rows.append((table, n))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
