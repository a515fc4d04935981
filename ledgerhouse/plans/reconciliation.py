"""Does the mart agree with the sources: what became of each source entity in its fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import string_key
from .bank import BankModel
from .warehouse_jobs import bank_model

# Fact, its staged view, and the columns that identify an entity in both.
ENTITIES = {
    "fact_transactions": ("base_transaction", ["txn_id"]),
    "fact_account_snapshot": ("base_deposit", ["account_id", "snapshot_month"]),
    "fact_card_snapshot": ("base_card", ["card_id"]),
    "fact_loan_snapshot": ("base_lending", ["loan_id"]),
}
KEY = ["fact_name", "entity", "month"]


def _keyed(rows: DataFrame, fact: str, entity: Column, month: Column | None = None,
           staged: bool = False, known: Column | None = None) -> DataFrame:
    """One row per entity with its number of staged or fact rows."""
    here = F.count("*")
    none = F.lit(0).cast("bigint")
    return rows.groupBy(
        F.lit(fact).alias("fact_name"), entity.alias("entity"),
        (F.lit(None) if month is None else month).cast("date").alias("month"),
    ).agg(
        (here if staged else none).alias("staged_rows"), (none if staged else here).alias("fact_rows"),
        (none if known is None else F.count_if(known)).alias("known_rows"),
    )


def entity_rows(model: BankModel) -> DataFrame:
    """fact_name, entity, month, staged_rows, fact_rows and known_rows (fact rows with a customer) per source entity."""
    parts = []
    for fact, (view, columns) in ENTITIES.items():
        key = [F.upper(columns[0]), *map(F.col, columns[1:])]
        parts.append(_keyed(model.get(view), fact, *key, staged=True))
        parts.append(_keyed(model.get(fact), fact, *key, known=F.col("customer_id").isNotNull()))
    # The monthly fact has no event ids: an event's part in it is the events that enter its sums.
    fact = "fact_activity_monthly"
    counted = model.activity_events().join(model.get("hub_customer").select("customer_hk"), "customer_hk", "left_semi")
    parts.append(_keyed(model.get("base_activity"), fact, string_key("event_id"), staged=True))
    parts.append(_keyed(counted, fact, F.col("activity_hk"), known=F.lit(True)))
    # Grouping, unlike a join, brings entities without an id together too.
    return reduce(DataFrame.unionByName, parts).groupBy(*KEY).agg(
        *(F.sum(c).alias(c) for c in ("staged_rows", "fact_rows", "known_rows")))


def outcomes(entities: DataFrame) -> DataFrame:
    """Entities, staged rows and fact rows per fact and outcome: MISSING, REPEATED, NO_CUSTOMER or MATCHED."""
    outcome = (
        F.when(F.col("fact_rows") == 0, "MISSING").when(F.col("fact_rows") > 1, "REPEATED")
        .when(F.col("known_rows") == 0, "NO_CUSTOMER").otherwise("MATCHED")
    )
    return entities.groupBy("fact_name", outcome.alias("outcome")).agg(
        F.count("*").alias("entities"), F.sum("staged_rows").alias("staged_rows"), F.sum("fact_rows").alias("fact_rows"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which source entities each fact misses, repeats or holds without a customer."""
    return outcomes(entity_rows(bank_model(spark, folder)))
