"""Fact-building operators shared by the mart.

The event tables are heavily skewed: one busy customer may own a large
share of all app events. Everything customer-keyed here therefore
aggregates to a customer-day grain first (a partial aggregation that
collapses the busy customer map-side) and only then touches customer tables,
so no task ever receives a busy customer's raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_key

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

def join_lookup(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a lookup dimension without a static broadcast hint.

    Adaptive execution measures the dimension once its shuffle stage has
    run and switches to a broadcast join only when that measured size is
    under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; a dimension
    that grows past it stays a shuffle join, with skewed keys split at run
    time. The size check is Spark's own, made on real data.
    """
    return fact.join(dim, on, how)


def current_customers(hub_customer: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``(customer_hk, customer_id, customer_sk)`` of each customer's current version."""
    current = dim_customer.where(F.col("current_flag") == 1).select(
        "customer_id", F.col("dim_customer_sk").alias("customer_sk")
    )
    return hub_customer.select("customer_hk", "customer_number").join(
        current, F.col("customer_number") == F.col("customer_id"), "left"
    ).select("customer_hk", "customer_id", "customer_sk")


def resolve_customer(df: DataFrame, entity_hk: str, link: DataFrame, customers: DataFrame) -> DataFrame:
    """Entity → link → current customer (left joins; NULLs for orphans).

    An entity linked to two customers yields two rows, one per link row. They
    move with the customer's hash as bytes, half the size of its text.
    """
    hk = F.unhex("customer_hk").alias("_customer")
    linked = df.join(link.select(entity_hk, hk), entity_hk, "left")
    return linked.join(customers.select(hk, "customer_id", "customer_sk"), "_customer", "left").drop("_customer")


def daily_activity(events: DataFrame, customer: str, ts: str, name: str,
                   counted_name: str = "TRANSFER_VIB_ACCOUNT") -> DataFrame:
    """Events per (customer, day) with the number of one named activity."""
    return events.groupBy(customer, F.to_date(F.col(ts)).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.upper(F.col(name)) == F.lit(counted_name.upper())).alias("named_events"),
    )


def monthly_activity(daily: DataFrame, customer: str) -> DataFrame:
    """Per (customer, yyyy-MM) from daily counts.

    Returns total events, active days, first and last day, the named-event
    count, and the busiest weekday (Sunday = 1; ties to the lowest number)
    with its count, all from one aggregation: the seven weekday totals are
    conditional sums and the peak is the maximum of (count, -weekday).
    """
    dow = F.dayofweek("activity_date")
    weekday_sums = [
        F.sum(F.when(dow == k, F.col("events")).otherwise(F.lit(0))).alias(f"_wd{k}") for k in range(1, 8)
    ]
    monthly = daily.groupBy(customer, F.date_format("activity_date", "yyyy-MM").alias("activity_month")).agg(
        F.sum("events").alias("total_events"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.sum("named_events").alias("transfer_vib_count"),
        *weekday_sums,
    )
    peak = F.array_max(F.array(*[F.struct(F.col(f"_wd{k}").alias("n"), F.lit(-k).alias("neg")) for k in range(1, 8)]))
    names = F.array(*[F.lit(w) for w in WEEKDAYS])
    return (
        monthly.withColumn("_peak", peak)
        .withColumn("peak_weekday_num", (-F.col("_peak.neg")).cast("int"))
        .withColumn("peak_weekday", F.element_at(names, F.col("peak_weekday_num")))
        .withColumn("peak_weekday_count", F.col("_peak.n").cast("bigint"))
        .drop("_peak", *[f"_wd{k}" for k in range(1, 8)])
    )


def month_first_date_id(month_text: str) -> F.Column:
    """``yyyyMMdd`` of the first day of a ``yyyy-MM`` month, as an int."""
    return F.concat(F.regexp_replace(F.col(month_text), "-", ""), F.lit("01")).cast("int")


def surrogate(df: DataFrame, name: str, *cols: str) -> F.Column:
    return hash_key(df, *cols).alias(name)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)
