"""Which app customers fall silent next month: a logistic model learned from the mart, stored, and used for scoring.

An example is a customer and a month: what the customer did up to that month, and whether the app was used in the next
one. The model learns from months whose outcome was known at the time of scoring, so nothing later can change a score.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .warehouse_jobs import bank_model

#: Months that a customer counts as recently active for.
RECENT = 3
#: The first month whose outcome is learned from; earlier ones have too little history behind them.
FIRST_EXAMPLE = "2024-05"
LAST_MONTH = "2024-11"
FEATURES = ("events_a_month", "events_last_month", "events_recent", "days_recent", "transactions_recent",
            "months_active", "months_silent", "age", "age_missing")


def month_number(month: Column) -> Column:
    """Months since year 0 of a text or date that begins with yyyy-MM."""
    text = month.cast("string")
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int")


def monthly_use(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """customer_id, month (number), events, days and transactions; one row per customer and month with any of them."""
    app = activity.groupBy("customer_id", month_number(F.col("activity_month")).alias("month")).agg(
        F.max("total_events").alias("events"), F.max("active_days").alias("days"))
    paid = transactions.where("trans_timestamp IS NOT NULL").groupBy(
        "customer_id", month_number(F.col("trans_timestamp")).alias("month")).agg(
        F.count_distinct("txn_id").alias("transactions"))
    return app.join(paid, ["customer_id", "month"], "full").where("customer_id IS NOT NULL").fillna(0)


def examples(use: DataFrame, customers: DataFrame, first: str, last: str) -> DataFrame:
    """customer_id, month, the features and inactive (1 if the app isn't used in the following month).

    One row per month from first to last and customer who used the app in it or the two months before.
    """
    low, high = (month_number(F.lit(m)) for m in (first, last))
    # A month's use counts for itself, as the outcome of the month before, and as history of all later ones.
    spread = use.where(F.col("month") <= high + 1).select(
        "*", F.explode(F.sequence(F.greatest(F.col("month") - 1, low), high)).alias("at"))
    ago = F.col("at") - F.col("month")
    used = F.col("events") > 0

    def total(column: str, within: Column) -> Column:
        return F.coalesce(F.sum(F.when(within, F.col(column))), F.lit(0))

    recent = ago.between(0, RECENT - 1)
    grouped = spread.groupBy("customer_id", "at").agg(
        F.log1p(total("events", ago >= 0) / (F.first("at") - month_number(F.lit("2024-01")) + 1)).alias("events_a_month"),
        F.log1p(total("events", ago == 0)).alias("events_last_month"),
        F.log1p(total("events", recent)).alias("events_recent"),
        F.log1p(total("days", recent)).alias("days_recent"),
        F.log1p(total("transactions", recent)).alias("transactions_recent"),
        F.count_if(used & (ago >= 0)).cast("double").alias("months_active"),
        F.min(F.when(used & (ago >= 0), ago)).cast("double").alias("months_silent"),
        F.max(F.when(used & (ago == -1), 1).otherwise(0)).alias("next"),
    ).where(F.col("months_silent") < RECENT)
    ages = customers.where("current_flag = 1").groupBy("customer_id").agg(F.max("age").alias("age"))
    return grouped.join(ages, "customer_id", "left").select(
        "customer_id", F.col("at").alias("month"), *FEATURES[:-2], F.coalesce("age", F.lit(0)).cast("double").alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"), (1 - F.col("next")).alias("inactive"))


def fit(rows: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Learn from examples, store the model at ``path`` and return it as stored; None without examples."""
    if rows.isEmpty():
        return None
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="inactive", regParam=0.001, tol=1e-8, maxIter=100).fit(known)
    model.save(path)
    return LogisticRegressionModel.load(path)


def score(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    """customer_id, inactivity_score (0 to 1; 0.5 for all without a model) and observed_inactive."""
    if model is None:
        scored = rows.withColumn("score", F.lit(0.5))
    else:
        known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        scored = model.transform(known).withColumn("score", vector_to_array("probability")[1])
    return scored.select("customer_id", F.col("score").alias("inactivity_score"),
                         F.col("inactive").cast("int").alias("observed_inactive"))


def inactivity_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer who used the app in the three months to November 2024 for falling silent in December."""
    mart = bank_model(spark, folder)
    wh = Warehouse(spark)
    use, _ = wh.publish(monthly_use(mart.get("fact_activity_monthly"), mart.get("fact_transactions")), "risk", "monthly_use")
    rows, _ = wh.publish(examples(use, mart.get("dim_customer"), FIRST_EXAMPLE, LAST_MONTH), "risk", "inactivity_examples")
    last = month_number(F.lit(LAST_MONTH))
    model = fit(rows.where(F.col("month") < last), wh.path("models", f"inactivity-{uuid.uuid4().hex}"))
    return score(model, rows.where(F.col("month") == last))
