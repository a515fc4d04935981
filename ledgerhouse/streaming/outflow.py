"""Alerts on the money that customers send out, from the stream of transactions.

No transaction is too late: there is no watermark, and a day's total and the time it passed the limit follow from all
transactions of the day, in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import string_key
from ..operators.staging import stage_source
from ..plans import bank as B
from ..plans.risk import MONEY, in_vnd
from ..sources.landing import to_raw
from ..sources.warehouse import Warehouse
from .files import event_stream, run_batches, store_batch

OUTGOING = ("TRANSFER", "PAYMENT", "WITHDRAWAL")
DAILY_LIMIT_VND = 10_000_000


def outgoing(staged: DataFrame) -> DataFrame:
    """customer_number, time and vnd of the staged transactions that send money out."""
    # Cleansing keeps the id column only, so the customer takes its place.
    clean = B.cleanse("sat_transaction_details", staged.withColumn("txn_id", F.upper("customer_number")))
    sent = clean.where(F.col("trans_lv1").isin(*OUTGOING)).withColumn(
        "currency_sk", string_key(F.coalesce("currency", F.lit("VND"))))
    return sent.select(
        F.col("txn_id").alias("customer_number"), F.col("trans_timestamp").alias("time"), in_vnd().alias("vnd"),
    ).dropna()


def _totals(rows: DataFrame, transactions) -> DataFrame:
    return rows.groupBy("customer_number", "time").agg(
        transactions.cast("bigint").alias("transactions"), F.sum("vnd").cast(MONEY).alias("vnd"))


def stream_outflow(spark: SparkSession, source: str, checkpoint: str, state: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Add the transactions under ``source`` that have arrived since the last run to the totals at ``state``.

    A transaction delivered again with equal values is counted once: the checkpoint's state remembers those seen.
    """
    staged = stage_source("base_transaction", to_raw(event_stream(spark, source, max_files_per_trigger)), B.LOAD_TS)
    run_batches(spark, outgoing(staged.dropDuplicates()),
                lambda batch, batch_id: store_batch(_totals(batch, F.count("*")), state, batch_id), checkpoint)


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    """The stored totals; none if no transaction sent money out."""
    schema = f"customer_number string, time timestamp_ntz, transactions bigint, vnd {MONEY}, batch_id bigint"
    return spark.read.schema(schema).parquet(state)


def outflow_alerts(totals: DataFrame, limit: int = DAILY_LIMIT_VND) -> DataFrame:
    """Days on which a customer sent out more than ``limit`` VND, with the time at which the limit was passed."""
    by_time = _totals(totals, F.sum("transactions")).withColumn("outflow_date", F.to_date("time"))
    day = ["customer_number", "outflow_date"]
    running = by_time.withColumn("upto", F.sum("vnd").over(Window.partitionBy(*day).orderBy("time")))
    return running.groupBy(*day).agg(
        F.sum("transactions").alias("transactions"), F.sum("vnd").cast(MONEY).alias("total_vnd"),
        F.min(F.when(F.col("upto") > limit, F.col("time"))).alias("passed_at"),
    ).where(F.col("total_vnd") > limit)


def outflow_alerts_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transactions of ``folder`` as a stream and return the alerts after all of them."""
    root = Warehouse(spark).scratch("outflow")
    # A stream reads folders or patterns; this pattern matches the table whether it is one file or a folder.
    stream_outflow(spark, f"{folder.rstrip('/')}/online_txn.parque[t]", f"{root}/checkpoint", f"{root}/totals")
    return outflow_alerts(read_totals(spark, f"{root}/totals"))
