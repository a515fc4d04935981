"""Incremental refresh of mart facts after a vault load.

The transaction, account, card and loan facts are refreshed per entity: the
entities a load touched (new satellite versions, new links, customers new
to the hub, and entities of lookup codes whose dimension gained a row, since
such a row multiplies fact rows) are recomputed, every other stored row is
kept with its customer's current key.

The monthly activity fact is refreshed per customer-month, as follows.

A full rebuild of ``fact_activity_monthly`` aggregates every stored app
event, the largest table of the warehouse. After an incremental vault load
only some customer-months can have changed, so the refresh recomputes just
those and keeps every other stored row:

1. Touched customer-months, from the rows the load appended:
   * every month of every version of an event that received a new
     satellite version (the old month loses the event, the new one gains it);
   * the month of each event with a new link row (a new event, or an event
     now also linked to another customer);
   * every month of the events of customers new to the customer hub (their
     events were orphans before and now count).
2. Events of the touched months only: once each event's newest version is
   chosen (a window over the satellite, which needs no shuffle when the
   satellite is stored bucketed by its hash key), events outside the
   touched month range are dropped, the rest are aggregated to a
   customer-day grain (which collapses a busy customer map-side) and only
   then semi-joined to the touched customer-months. The range cannot be
   applied before the newest version is chosen: an older version inside it
   would stand in for a newer one outside.
3. The stored fact loses the touched rows, gains the recomputed ones, and
   every kept row gets its customer's current ``customer_sk`` (a new
   customer version changes it in every month).

The result equals a full rebuild over the appended vault.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import string_key
from ..operators import vault as V
from ..sources.warehouse import Warehouse
from . import bank as B
from .bank import BankModel
from .build import joins_in_place


def _month(ts: str) -> F.Column:
    return F.date_format(F.to_date(F.col(ts)), "yyyy-MM")


def touched_activity_months(model: BankModel, load_ts: dt.datetime) -> DataFrame:
    """``(customer_hk, activity_month)`` pairs whose fact row a load can change.

    ``model`` reads the vault after the load; rows stamped ``load_ts`` are
    the ones it appended.
    """
    sat = model.get("sat_activity_details").select("activity_hk", "activity_timestamp", "load_ts")
    link = model.get("lnk_customer_activity").select("activity_hk", "customer_hk", "load_ts")
    hubc = model.get("hub_customer").select("customer_hk", "load_ts")
    new = F.col("load_ts") == F.lit(load_ts)

    changed = sat.where(new).select("activity_hk").distinct()
    versions = sat.join(changed, "activity_hk", "left_semi").select(
        "activity_hk", _month("activity_timestamp").alias("activity_month"))
    newest = V.newest_load(sat, ["activity_hk"]).select(
        "activity_hk", _month("activity_timestamp").alias("activity_month"))
    linked = link.select("activity_hk", "customer_hk")

    by_version = versions.join(linked, "activity_hk")
    by_link = newest.join(link.where(new).select("activity_hk", "customer_hk"), "activity_hk")
    new_customers = hubc.where(new).select("customer_hk")
    # All links move to find those of new customers: as bytes, half the size of the hashes' text.
    as_bytes = linked.select(F.unhex("activity_hk").alias("activity_hk"), F.unhex("customer_hk").alias("customer_hk"))
    of_new = as_bytes.join(new_customers.select(F.unhex("customer_hk").alias("customer_hk")), "customer_hk", "left_semi")
    by_customer = newest.join(of_new.select(*[F.hex(c).alias(c) for c in of_new.columns]), "activity_hk")

    cols = ["customer_hk", "activity_month"]
    return (
        by_version.select(*cols).unionByName(by_link.select(*cols)).unionByName(by_customer.select(*cols))
        .where(F.col("activity_month").isNotNull())
        .distinct()
    )


def _month_bounds(touched: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """First instant of the earliest touched month and of the month after the latest."""
    row = touched.agg(F.min("activity_month").alias("lo"), F.max("activity_month").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo = dt.datetime.strptime(row["lo"], "%Y-%m")
    hi = dt.datetime.strptime(row["hi"], "%Y-%m")
    after = dt.datetime(hi.year + hi.month // 12, hi.month % 12 + 1, 1)
    return lo, after


def refresh_activity_monthly(model: BankModel, stored_fact: DataFrame, touched: DataFrame) -> DataFrame:
    """The monthly activity fact after a load, recomputing only touched customer-months.

    ``model`` reads the vault after the load (its customer dimension is
    derived from the appended customer hub and satellite); ``stored_fact``
    is the fact as published before the load; ``touched`` comes from
    ``touched_activity_months`` and is read several times.
    """
    hubc = model.get("hub_customer").select("customer_hk", "customer_number")

    bounds = _month_bounds(touched)
    events = model.activity_events()
    if bounds is not None:
        lo, after = bounds
        ts = F.col("activity_timestamp")
        events = events.where((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(after).cast("timestamp_ntz")))
    daily = model.activity_daily(events).withColumn("activity_month", F.date_format("activity_date", "yyyy-MM"))
    daily = daily.join(touched, ["customer_hk", "activity_month"], "left_semi").drop("activity_month")
    fresh = model.fact_activity_monthly(model.activity_monthly(daily))

    touched_ids = touched.join(hubc, "customer_hk").select(
        F.col("customer_number").alias("customer_id"), "activity_month")
    kept = stored_fact.join(touched_ids, ["customer_id", "activity_month"], "left_anti")
    return _current_customer_keys(kept, model).select(*fresh.columns).unionByName(fresh)


def touched_entities(model: BankModel, satellite: str, link: str, hk: str, load_ts: dt.datetime) -> DataFrame:
    """Entity hashes whose fact rows a load can change: entities with a new
    satellite version or a new link row, and entities linked to customers
    new to the customer hub (their customer was unknown before)."""
    new = F.col("load_ts") == F.lit(load_ts)
    sat = model.get(satellite).select(hk, "load_ts")
    lnk = model.get(link).select(hk, "customer_hk", "load_ts")
    new_customers = model.get("hub_customer").where(new).select("customer_hk")
    return (
        sat.where(new).select(hk)
        .unionByName(lnk.where(new).select(hk))
        .unionByName(lnk.join(new_customers, "customer_hk", "left_semi").select(hk))
        .distinct()
    )


def _current_customer_keys(kept: DataFrame, model: BankModel) -> DataFrame:
    """Kept fact rows with their customer's current ``customer_sk``."""
    customers = model.customers().select("customer_id", "customer_sk")
    return kept.drop("customer_sk").join(customers, "customer_id", "left")


def grown_lookup_keys(sat: DataFrame, code: str, attribute: str, load_ts: dt.datetime) -> DataFrame:
    """``_sk`` of lookup codes that gained a row in their dimension with this load.

    A lookup dimension has one row per (code, attribute) spelling group, so a
    code gaining a second attribute spelling gains a dimension row, and every
    fact row joined to that code is repeated once more.
    """
    def groups(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(code).isNotNull()).select(
            string_key(code).alias("_sk"), F.upper(F.col(attribute)).alias("_attr")).distinct()

    before = groups(sat.where(F.col("load_ts") < F.lit(load_ts)))
    after = groups(sat)
    same = (after["_sk"] == before["_sk"]) & after["_attr"].eqNullSafe(before["_attr"])
    return after.join(before, same, "left_anti").select("_sk").distinct()


@dataclass(frozen=True)
class EntityFact:
    """How one entity-grain fact is refreshed: its satellite, link, hub,
    hash key and id column, and the lookup dimensions whose extra rows
    multiply its rows, as (satellites the lookup reads, code, attribute)."""

    satellite: str
    link: str
    hub: str
    hk: str
    key: str
    lookups: tuple = ()
    vault: tuple = ()


_BRANCHES = (("sat_card_details", "sat_loan_details"), "branch_code", "branch_name")
_CUSTOMER_VAULT = ("hub_customer", "sat_customer_details")

ENTITY_FACTS = {
    "fact_transactions": EntityFact(
        "sat_transaction_details", "lnk_customer_transaction", "hub_transaction", "transaction_hk", "txn_id",
        ((("sat_transaction_details",), "fin_inst_id", "fin_inst_name"),),
        (*_CUSTOMER_VAULT, "hub_transaction", "lnk_customer_transaction", "sat_transaction_details")),
    "fact_account_snapshot": EntityFact(
        "sat_account_details", "lnk_customer_account", "hub_account", "account_hk", "account_id", (),
        (*_CUSTOMER_VAULT, "hub_account", "lnk_customer_account", "sat_account_details")),
    "fact_card_snapshot": EntityFact(
        "sat_card_details", "lnk_customer_card", "hub_card", "card_hk", "card_id", (_BRANCHES,),
        (*_CUSTOMER_VAULT, "hub_card", "lnk_customer_card", "sat_card_details", "sat_loan_details")),
    "fact_loan_snapshot": EntityFact(
        "sat_loan_details", "lnk_customer_loan", "hub_loan", "loan_hk", "loan_id", (_BRANCHES,),
        (*_CUSTOMER_VAULT, "hub_loan", "lnk_customer_loan", "sat_loan_details", "sat_card_details")),
}

TRANSACTION_VAULT = ENTITY_FACTS["fact_transactions"].vault


def touched_for_fact(model: BankModel, fact: str, load_ts: dt.datetime) -> DataFrame:
    """Entity hashes whose rows of ``fact`` a load can change: ``touched_entities``
    plus the entities of lookup codes whose dimension gained a row."""
    spec = ENTITY_FACTS[fact]
    touched = touched_entities(model, spec.satellite, spec.link, spec.hk, load_ts)
    own = model.get(spec.satellite)
    for satellites, code, attribute in spec.lookups:
        rows = None
        for name in satellites:
            part = model.get(name).select(code, attribute, "load_ts")
            rows = part if rows is None else rows.unionByName(part)
        grown = grown_lookup_keys(rows, code, attribute, load_ts)
        of_grown = own.join(grown, string_key(code) == F.col("_sk"), "left_semi").select(spec.hk)
        touched = touched.unionByName(of_grown)
    return touched.distinct()


def refresh_entity_fact(model: BankModel, fact: str, stored_fact: DataFrame, touched: DataFrame) -> DataFrame:
    """An entity-grain fact after a load, recomputing only touched entities (from ``touched_for_fact``).

    Every stored row of a touched entity is replaced by its recomputed rows
    (matched on the entity id, which the fact carries); every kept row gets
    its customer's current ``customer_sk``.
    """
    spec = ENTITY_FACTS[fact]
    fresh = getattr(model, fact)(only=touched)
    ids = touched.join(model.get(spec.hub).select(spec.hk, spec.key), spec.hk).select(spec.key)
    kept = stored_fact.join(ids, spec.key, "left_anti")
    return _current_customer_keys(kept, model).select(*fresh.columns).unionByName(fresh)


def refresh_transactions(model: BankModel, stored_fact: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The transaction fact after a load, recomputing only touched transactions."""
    touched = touched_for_fact(model, "fact_transactions", load_ts)
    return refresh_entity_fact(model, "fact_transactions", stored_fact, touched)


def refresh_published_fact(spark: SparkSession, wh: Warehouse, fact: str, load_ts: dt.datetime,
                           as_of: dt.date = B.AS_OF) -> tuple[DataFrame, int]:
    """Refresh ``mart.<fact>`` in ``wh`` after the vault load of ``load_ts``;
    the republished fact and its row count."""
    model = stored_vault_model(spark, wh, load_ts, as_of, ENTITY_FACTS[fact].vault)
    with wh.staged(touched_for_fact(model, fact, load_ts), f"touched-{fact}") as touched:
        return wh.replace(refresh_entity_fact(model, fact, wh.read("mart", fact), touched), "mart", fact)


def refresh_published_transactions(spark: SparkSession, wh: Warehouse, load_ts: dt.datetime,
                                   as_of: dt.date = B.AS_OF) -> tuple[DataFrame, int]:
    """Refresh ``mart.fact_transactions`` in ``wh`` after the vault load of ``load_ts``."""
    return refresh_published_fact(spark, wh, "fact_transactions", load_ts, as_of)


# Vault tables the monthly activity fact reads.
ACTIVITY_VAULT = ("hub_customer", "sat_customer_details", "hub_activity", "lnk_customer_activity",
                  "sat_activity_details")


def stored_vault_model(spark: SparkSession, wh: Warehouse, load_ts: dt.datetime, as_of: dt.date = B.AS_OF,
                       tables: tuple[str, ...] = ACTIVITY_VAULT) -> BankModel:
    """A model whose vault tables are the ones stored in ``wh`` (after the load of ``load_ts``)."""
    model = BankModel(spark, {}, load_ts, as_of, history=True)
    for name in tables:
        model.set(name, wh.read("curated", name))
    return model


def refresh_published_activity_monthly(spark: SparkSession, wh: Warehouse, load_ts: dt.datetime,
                                       as_of: dt.date = B.AS_OF) -> tuple[DataFrame, int]:
    """Refresh ``mart.fact_activity_monthly`` in ``wh`` after the vault load of ``load_ts``.

    Returns the republished fact and its row count.
    """
    model = stored_vault_model(spark, wh, load_ts, as_of)
    with wh.staged(touched_activity_months(model, load_ts), "touched-months") as touched, joins_in_place(spark):
        fresh = refresh_activity_monthly(model, wh.read("mart", "fact_activity_monthly"), touched)
        return wh.replace(fresh, "mart", "fact_activity_monthly")
