"""The retail-bank warehouse: 6 staging views, 17 vault tables, 11 mart tables.

``BankModel`` turns six raw tables into every model of the warehouse. Each
model is a method returning a lazy DataFrame built from the generic
operators; results are memoised, so a model used by several others is one
subplan (and one exchange reused by Spark), and ``publish`` swaps a model
for its published table so later models read it instead of recomputing it.

Lineage::

    base_customer    → hub_customer,                              sat_customer_details    → dim_customer
    base_deposit     → hub_account,     lnk_customer_account,     sat_account_details     → fact_account_snapshot
    base_card        → hub_card,        lnk_customer_card,        sat_card_details        → dim_card_subtype, dim_branch, fact_card_snapshot
    base_lending     → hub_loan,        lnk_customer_loan,        sat_loan_details        → dim_branch, fact_loan_snapshot
    base_transaction → hub_transaction, lnk_customer_transaction, sat_transaction_details → dim_currency, dim_fin_inst, fact_transactions
    base_activity    → hub_activity,    lnk_customer_activity,    sat_activity_details    → fact_activity_monthly
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions.hashing import hash_key, hash_key_of, string_key
from ..operators import dimensions as D
from ..operators import facts as FX
from ..operators import vault as V
from ..operators.staging import STAGING, stage_source

LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
AS_OF = dt.date(2025, 6, 30)

# Hub: staged view, business key, hash column.
HUBS = {
    "hub_customer": ("base_customer", "customer_number", "customer_hk"),
    "hub_account": ("base_deposit", "account_id", "account_hk"),
    "hub_card": ("base_card", "card_id", "card_hk"),
    "hub_loan": ("base_lending", "loan_id", "loan_hk"),
    "hub_transaction": ("base_transaction", "txn_id", "transaction_hk"),
    "hub_activity": ("base_activity", "event_id", "activity_hk"),
}

# Link: staged view, entity key, entity hash column (the customer comes first).
LINKS = {
    "lnk_customer_account": ("base_deposit", "account_id", "account_hk"),
    "lnk_customer_card": ("base_card", "card_id", "card_hk"),
    "lnk_customer_loan": ("base_lending", "loan_id", "loan_hk"),
    "lnk_customer_transaction": ("base_transaction", "txn_id", "transaction_hk"),
    "lnk_customer_activity": ("base_activity", "event_id", "activity_hk"),
}

SATELLITES = {
    "sat_customer_details": ("base_customer", "customer_hk"),
    "sat_account_details": ("base_deposit", "account_hk"),
    "sat_card_details": ("base_card", "card_hk"),
    "sat_loan_details": ("base_lending", "loan_hk"),
    "sat_transaction_details": ("base_transaction", "transaction_hk"),
    "sat_activity_details": ("base_activity", "activity_hk"),
}

# Column each vault table is bucketed by when stored: the entity hash key,
# so a satellite, its hub and its link join without a shuffle.
VAULT_BUCKET = {
    **{name: hk for name, (_, _, hk) in HUBS.items()},
    **{name: hk for name, (_, _, hk) in LINKS.items()},
    **{name: hk for name, (_, hk) in SATELLITES.items()},
}

DIMENSIONS = ("dim_customer", "dim_date", "dim_branch", "dim_card_subtype", "dim_currency", "dim_fin_inst")
FACTS = ("fact_transactions", "fact_account_snapshot", "fact_card_snapshot", "fact_loan_snapshot",
         "fact_activity_monthly")

# Change-hash columns of each satellite, in hashing order.
SAT_DIFF = {
    "sat_customer_details": ("client_sex", "date_of_birth", "legal_id", "client_create_date",
                             "ib_register_date", "eb_register_channel", "sms", "verify_method", "staff_vib"),
    "sat_account_details": ("account_type", "balance", "open_date", "close_date", "snapshot_month"),
    "sat_card_details": ("card_type", "card_subtype", "branch_code", "issue_date", "status"),
    "sat_loan_details": ("loan_type", "branch_code", "loan_amount", "disbursement_date", "payoff_date"),
    "sat_transaction_details": ("trans_lv1", "trans_lv2", "trans_amount", "trans_timestamp", "currency",
                                "fin_inst_id"),
    "sat_activity_details": ("activity_name", "activity_timestamp"),
}

# Payload of each satellite, in output order.
SAT_PAYLOAD = {
    "sat_customer_details": SAT_DIFF["sat_customer_details"],
    "sat_account_details": ("account_type", "balance", "open_date", "close_date", "snapshot_month",
                            "is_balance_suspect", "is_open"),
    "sat_card_details": ("card_type", "card_subtype", "branch_code", "branch_name", "issue_date", "status"),
    "sat_loan_details": ("loan_type", "branch_code", "branch_name", "loan_amount", "loan_amount_flag",
                         "disbursement_date", "is_disbursement_date_suspect", "payoff_date"),
    "sat_transaction_details": ("trans_lv1", "trans_lv2", "trans_amount", "trans_timestamp", "currency",
                                "fin_inst_id", "fin_inst_name", "is_amount_suspect", "is_timestamp_null",
                                "is_lv_mismatch"),
    "sat_activity_details": ("activity_name", "activity_timestamp", "is_activity_name_null",
                             "is_timestamp_null", "is_timestamp_unparseable"),
}

# Vault table → the staged view it is loaded from.
VAULT_VIEW = {name: view for name, (view, *_) in {**HUBS, **LINKS, **SATELLITES}.items()}

SAT_KEY = {
    "sat_customer_details": "customer_number",
    "sat_account_details": "account_id",
    "sat_card_details": "card_id",
    "sat_loan_details": "loan_id",
    "sat_transaction_details": "txn_id",
    "sat_activity_details": "event_id",
}

# Staged view → the key whose hash its vault tables are bucketed by.
VIEW_KEY = {VAULT_VIEW[name]: key for name, key in SAT_KEY.items()}


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def cleanse(name: str, staged: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Satellite input: cleansed values and quality flags, all from the staged
    values in one projection (so a flag never sees an already cleansed value)."""
    c = F.col
    if name == "sat_customer_details":
        return staged.select(
            "customer_number",
            P.client_sex("client_sex").alias("client_sex"),
            P.mixed_date("date_of_birth").alias("date_of_birth"),
            "legal_id", "client_create_date", "ib_register_date", "eb_register_channel", "sms",
            "verify_method", "staff_vib", "record_source", "load_ts",
        )
    if name == "sat_account_details":
        return staged.select(
            "account_id", "account_type", "balance", "open_date", "close_date", "snapshot_month",
            _flag(c("balance") <= 0).alias("is_balance_suspect"),
            _flag(c("close_date").isNull()).alias("is_open"),
            "record_source", "load_ts",
        )
    if name == "sat_card_details":
        return staged.select(
            "card_id", "card_type", "card_subtype", "branch_code", "branch_name", "issue_date",
            F.upper("status").alias("status"), "record_source", "load_ts",
        )
    if name == "sat_loan_details":
        amt = c("loan_amount")
        disb = c("disbursement_date")
        future = disb > F.lit(as_of)
        return staged.select(
            "loan_id", "loan_type", "branch_code", "branch_name",
            F.when(amt < 0, F.lit(None)).otherwise(amt).cast("decimal(18,2)").alias("loan_amount"),
            F.when(amt.isNull(), "NULL_SOURCE").when(amt < 0, "NEGATIVE").otherwise("VALID").alias("loan_amount_flag"),
            F.when(future, F.lit(None)).otherwise(disb).cast("date").alias("disbursement_date"),
            _flag(future).alias("is_disbursement_date_suspect"),
            "payoff_date", "record_source", "load_ts",
        )
    if name == "sat_transaction_details":
        amt = c("trans_amount")
        lv1 = F.upper("trans_lv1")
        lv2 = F.upper("trans_lv2")
        return staged.select(
            "txn_id", lv1.alias("trans_lv1"), lv2.alias("trans_lv2"),
            F.when(amt <= 0, F.lit(None)).otherwise(amt).cast("decimal(18,2)").alias("trans_amount"),
            P.event_timestamp("trans_timestamp").alias("trans_timestamp"),
            "currency", "fin_inst_id", "fin_inst_name",
            _flag(amt <= 0).alias("is_amount_suspect"),
            _flag(c("trans_timestamp").isNull()).alias("is_timestamp_null"),
            P.category_mismatch(lv1, lv2).alias("is_lv_mismatch"),
            "record_source", "load_ts",
        )
    if name == "sat_activity_details":
        ts = P.event_timestamp("activity_timestamp")
        return staged.select(
            "event_id", "activity_name", ts.alias("activity_timestamp"),
            _flag(c("activity_name").isNull()).alias("is_activity_name_null"),
            _flag(c("activity_timestamp").isNull()).alias("is_timestamp_null"),
            _flag(c("activity_timestamp").isNotNull() & ts.isNull()).alias("is_timestamp_unparseable"),
            "record_source", "load_ts",
        )
    raise KeyError(name)


def satellite(name: str, staged: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Satellite rows of one staged batch (no comparison with stored history)."""
    hk = SATELLITES[name][1]
    rows = V.satellite_rows(cleanse(name, staged, as_of), SAT_KEY[name], hk, SAT_DIFF[name], SAT_PAYLOAD[name])
    if name == "sat_customer_details":
        # One version per customer and load: earliest load, then smallest change hash.
        rows = V.first_per_key(rows, [hk], [F.col("load_ts").asc(), F.col("hash_diff").asc()])
    return rows


def hub(name: str, staged: DataFrame, existing: DataFrame | None = None, high_water: bool = True,
        dealt: bool = False) -> DataFrame:
    _, key, hk = HUBS[name]
    return V.load_hub(staged, key, hk, existing, high_water, dealt)


def link(name: str, staged: DataFrame, existing: DataFrame | None = None, high_water: bool = True,
         dealt: bool = False) -> DataFrame:
    _, key, hk = LINKS[name]
    return V.load_link(staged, ["customer_number", key], f"{name}_hk", ["customer_hk", hk], existing, high_water, dealt)


class BankModel:
    """All warehouse models over one set of raw tables (a single load).

    ``history`` says whether the vault tables may hold several loads (a
    model over stored, incrementally loaded tables). Only then do facts
    restrict satellites to each grain's newest load and check events against
    their hub; over a single load both are no-ops that would cost a shuffle
    of the largest tables.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], load_ts: dt.datetime = LOAD_TS,
                 as_of: dt.date = AS_OF, history: bool = False):
        self.spark = spark
        self.raw = raw
        self.load_ts = load_ts
        self.as_of = as_of
        self.history = history
        self._memo: dict[str, DataFrame] = {}
        self._dealt: set[str] = set()

    # -- plumbing -------------------------------------------------------
    def get(self, name: str) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self._build(name)
        return self._memo[name]

    def set(self, name: str, df: DataFrame) -> None:
        self._memo[name] = df

    def deal(self, name: str, buckets: int) -> bool:
        """Build a hub or link dealt for a table with so many buckets; False if it is another model or built already."""
        if name in self._memo or name not in (*HUBS, *LINKS):
            return False
        view = VAULT_VIEW[name]
        load = hub if name in HUBS else link
        self._memo[name] = load(name, V.deal(self.get(view), VIEW_KEY[view], buckets), dealt=True)
        return True

    @contextmanager
    def dealt_views(self, names: Iterable[str], buckets: int) -> Iterator[None]:
        """Deal the staged views of vault tables into their buckets once, and keep the rows that several tables need.

        Inside, the tables not built yet are built from the dealt rows. Spark
        moves what doesn't fit in memory to disk; leaving frees both.
        """
        uses = Counter(VAULT_VIEW[name] for name in names if name not in self._memo)
        staged = {view: self.get(view) for view in uses}
        dealt = {view: V.deal(df, VIEW_KEY[view], buckets) for view, df in staged.items()}
        kept = [dealt[view].persist(StorageLevel.MEMORY_AND_DISK) for view, tables in uses.items() if tables > 1]
        try:
            # Plans know where kept rows lie only once these are there.
            with ThreadPoolExecutor(max_workers=max(1, len(kept))) as pool:
                list(pool.map(lambda df: df.count(), kept))
            self._memo.update(dealt)
            self._dealt.update(dealt)
            yield
        finally:
            self._memo.update(staged)
            self._dealt.difference_update(dealt)
            for df in kept:
                df.unpersist()

    def is_dealt(self, name: str) -> bool:
        """Whether a vault table's staged view is dealt into buckets now."""
        return VAULT_VIEW.get(name) in self._dealt

    def current(self, name: str, grain: list[str]) -> DataFrame:
        """Satellite rows of each grain's newest load (all rows when there is one load)."""
        sat = self.get(name)
        return V.newest_load(sat, grain) if self.history else sat

    def _build(self, name: str) -> DataFrame:
        if name in STAGING:
            return stage_source(name, self.raw[STAGING[name][0]], self.load_ts)
        if name in HUBS:
            return hub(name, self.get(HUBS[name][0]), dealt=self.is_dealt(name))
        if name in LINKS:
            return link(name, self.get(LINKS[name][0]), dealt=self.is_dealt(name))
        if name in SATELLITES:
            return satellite(name, self.get(SATELLITES[name][0]), self.as_of)
        return getattr(self, name)()

    # -- dimensions -----------------------------------------------------
    def dim_customer(self) -> DataFrame:
        hubc = self.get("hub_customer").select("customer_hk", "customer_number")
        sat = self.get("sat_customer_details")
        joined = hubc.join(sat, "customer_hk", "inner")
        hist = D.scd2(joined, "customer_hk")
        return hist.select(
            hash_key(hist, "customer_number", "load_ts").alias("dim_customer_sk"),
            F.col("customer_number").alias("customer_id"),
            "client_sex", "date_of_birth",
            (F.lit(self.as_of.year) - F.year("date_of_birth")).cast("int").alias("age"),
            "legal_id", "client_create_date", "ib_register_date", "eb_register_channel", "sms",
            "verify_method", "staff_vib", "valid_from", "valid_to", "current_flag",
        )

    def dim_date(self) -> DataFrame:
        return D.calendar(self.spark)

    def dim_branch(self) -> DataFrame:
        both = self.get("sat_card_details").select("branch_code", "branch_name").unionByName(
            self.get("sat_loan_details").select("branch_code", "branch_name")
        )
        return D.lookup_dimension(both, "branch_code", ["branch_name"], "branch_sk")

    def dim_card_subtype(self) -> DataFrame:
        return D.lookup_dimension(self.get("sat_card_details").select("card_subtype"), "card_subtype", [],
                                  "card_subtype_sk")

    def dim_currency(self) -> DataFrame:
        codes = self.get("sat_transaction_details").select(
            F.coalesce(F.col("currency"), F.lit("VND")).alias("currency_code")
        )
        dim = D.lookup_dimension(codes, "currency_code", [], "currency_sk")
        u = F.upper("currency_code")
        names = (
            F.when(u == "VND", "Vietnamese Dong").when(u == "USD", "US Dollar").when(u == "EUR", "Euro")
            .when(u == "GBP", "British Pound").otherwise("Other")
        )
        return dim.select("currency_sk", "currency_code", names.alias("currency_name"),
                          _flag(u == "VND").alias("is_domestic"))

    def dim_fin_inst(self) -> DataFrame:
        return D.lookup_dimension(self.get("sat_transaction_details").select("fin_inst_id", "fin_inst_name"),
                                  "fin_inst_id", ["fin_inst_name"], "fin_inst_sk")

    # -- facts ----------------------------------------------------------
    def customers(self) -> DataFrame:
        return FX.current_customers(self.get("hub_customer"), self.get("dim_customer"))

    def fact_transactions(self, only: DataFrame | None = None) -> DataFrame:
        """Transaction-grain fact; ``only`` (a ``transaction_hk`` column) limits it to those transactions."""
        sat = self._only(self.current("sat_transaction_details", ["transaction_hk"]), "transaction_hk", only)
        hubt = self.get("hub_transaction").select("transaction_hk", "txn_id")
        df = sat.join(hubt, "transaction_hk", "inner")
        df = FX.resolve_customer(df, "transaction_hk", self.get("lnk_customer_transaction"), self.customers())
        df = df.withColumn("_cur_sk", string_key(F.coalesce(F.col("currency"), F.lit("VND"))))
        df = df.withColumn("_fi_sk", string_key("fin_inst_id"))
        cur = self.get("dim_currency").select(F.col("currency_sk").alias("_cur_sk"), "currency_sk")
        fin = self.get("dim_fin_inst").select(F.col("fin_inst_sk").alias("_fi_sk"), "fin_inst_sk")
        df = FX.join_lookup(df, cur, "_cur_sk")
        df = FX.join_lookup(df, fin, "_fi_sk")
        df = df.where((F.col("trans_amount") > 0) | F.col("trans_amount").isNull())
        return df.select(
            hash_key(df, "txn_id").alias("fact_txn_sk"), "txn_id", "customer_id", "customer_sk",
            F.date_format("trans_timestamp", "yyyyMMdd").cast("int").alias("date_id"),
            "currency_sk", "fin_inst_sk", "trans_amount",
            F.col("trans_lv1").alias("transaction_category"), F.col("trans_lv2").alias("transaction_subcategory"),
            "trans_timestamp", F.hour("trans_timestamp").alias("trans_hour"),
            "is_amount_suspect", "is_lv_mismatch", "is_timestamp_null",
        )

    def _only(self, sat: DataFrame, hk: str, only: DataFrame | None) -> DataFrame:
        return sat if only is None else sat.join(only.select(hk), hk, "left_semi")

    def fact_account_snapshot(self, only: DataFrame | None = None) -> DataFrame:
        """Account-month snapshot fact; ``only`` (an ``account_hk`` column) limits it to those accounts."""
        sat = self._only(self.current("sat_account_details", ["account_hk", "snapshot_month"]), "account_hk", only)
        huba = self.get("hub_account").select("account_hk", "account_id")
        df = sat.join(huba, "account_hk", "inner")
        df = FX.resolve_customer(df, "account_hk", self.get("lnk_customer_account"), self.customers())
        t = F.upper("account_type")
        return df.select(
            hash_key(df, "account_id", "snapshot_month").alias("fact_account_snapshot_sk"),
            "account_id", "customer_id", "customer_sk",
            F.date_format("snapshot_month", "yyyyMMdd").cast("int").alias("date_id"),
            "snapshot_month", "account_type", "open_date", "close_date", "is_open", "balance",
            "is_balance_suspect",
            F.when(t == "CURRENT", F.col("balance")).alias("current_account_balance"),
            F.when(t == "TERM_DEPOSIT", F.col("balance")).alias("term_deposit_balance"),
        )

    def fact_card_snapshot(self, only: DataFrame | None = None) -> DataFrame:
        """Latest state per card; ``only`` (a ``card_hk`` column) limits it to those cards."""
        sat = self._only(self.get("sat_card_details"), "card_hk", only)
        latest = V.latest_version(sat, "card_hk", ["branch_name"])
        hubc = self.get("hub_card").select("card_hk", "card_id")
        df = latest.join(hubc, "card_hk", "inner")
        df = FX.resolve_customer(df, "card_hk", self.get("lnk_customer_card"), self.customers())
        df = df.withColumn("_br", string_key("branch_code")).withColumn("_st", string_key("card_subtype"))
        br = self.get("dim_branch").select(F.col("branch_sk").alias("_br"), "branch_sk")
        st = self.get("dim_card_subtype").select(F.col("card_subtype_sk").alias("_st"), "card_subtype_sk")
        df = FX.join_lookup(df, br, "_br")
        df = FX.join_lookup(df, st, "_st")
        s = F.col("status")
        return df.select(
            hash_key(df, "card_id").alias("fact_card_sk"), "card_id", "customer_id", "customer_sk",
            "branch_sk", "card_subtype_sk", "card_type", "issue_date", "status",
            _flag(s == "ACTIVE").alias("is_active"), _flag(s == "BLOCKED").alias("is_blocked"),
            _flag(s == "EXPIRED").alias("is_expired"),
            F.datediff(F.lit(self.as_of), F.col("issue_date")).alias("days_since_issue"),
        )

    def fact_loan_snapshot(self, only: DataFrame | None = None) -> DataFrame:
        """Latest state per loan; ``only`` (a ``loan_hk`` column) limits it to those loans."""
        sat = self._only(self.get("sat_loan_details"), "loan_hk", only)
        latest = V.latest_version(sat, "loan_hk", ["branch_name"])
        latest = latest.where(F.col("loan_amount_flag") != "NEGATIVE")
        hubl = self.get("hub_loan").select("loan_hk", "loan_id")
        df = latest.join(hubl, "loan_hk", "inner")
        df = FX.resolve_customer(df, "loan_hk", self.get("lnk_customer_loan"), self.customers())
        df = df.withColumn("_br", string_key("branch_code"))
        br = self.get("dim_branch").select(F.col("branch_sk").alias("_br"), "branch_sk")
        df = FX.join_lookup(df, br, "_br")
        paid = F.col("payoff_date").isNotNull()
        return df.select(
            hash_key(df, "loan_id").alias("fact_loan_sk"), "loan_id", "customer_id", "customer_sk",
            "branch_sk", "loan_type", "loan_amount", "loan_amount_flag", "disbursement_date",
            "is_disbursement_date_suspect", "payoff_date",
            _flag(~paid).alias("is_outstanding"),
            F.when(paid, F.datediff("payoff_date", "disbursement_date")).alias("days_to_payoff"),
            F.when(~paid, F.datediff(F.lit(self.as_of), F.col("disbursement_date"))).alias("days_outstanding"),
        )

    def activity_events(self) -> DataFrame:
        """Valid events (time and name present) with their customer hash.

        One row per (satellite row of the newest load, link row); events of
        unknown customers drop out at the customer hub join, which happens
        after aggregation. Within one load every satellite key is in its hub
        by construction, so the hub is consulted only over stored history.
        """
        sat = self.current("sat_activity_details", ["activity_hk"]).where(
            F.col("activity_timestamp").isNotNull() & F.col("activity_name").isNotNull()
        ).select("activity_hk", "activity_timestamp", "activity_name")
        if self.history:
            sat = sat.join(self.get("hub_activity").select("activity_hk"), "activity_hk", "left_semi")
        lnk = self.get("lnk_customer_activity").select("activity_hk", "customer_hk")
        return sat.join(lnk, "activity_hk", "inner")

    def activity_daily(self, events: DataFrame | None = None) -> DataFrame:
        """Events per (customer_hk, day), the grain every monthly measure derives from.

        A customer's days are brought together, so months and joins with
        customers find them in place. Rows move with the hash as bytes, half
        the size of its text.
        """
        events = self.activity_events() if events is None else events
        events = events.withColumn("customer_hk", F.unhex("customer_hk"))
        daily = FX.daily_activity(events, "customer_hk", "activity_timestamp", "activity_name")
        return daily.repartition(F.hex("customer_hk")).withColumn("customer_hk", F.hex("customer_hk"))

    def activity_monthly(self, daily: DataFrame | None = None) -> DataFrame:
        """Monthly measures per known customer, before the mart's keys are added."""
        daily = self.activity_daily() if daily is None else daily
        monthly = FX.monthly_activity(daily, "customer_hk")
        hubc = self.get("hub_customer").select("customer_hk", "customer_number")
        return monthly.join(hubc, "customer_hk", "inner")

    def fact_activity_monthly(self, monthly: DataFrame | None = None) -> DataFrame:
        """The mart's monthly activity fact, from ``activity_monthly`` (all of it by default)."""
        m = self.activity_monthly() if monthly is None else monthly
        m = m.join(self.customers().select("customer_hk", "customer_sk"), "customer_hk", "left")
        return m.select(
            hash_key(m, "customer_number", "activity_month").alias("fact_activity_monthly_sk"),
            F.col("customer_number").alias("customer_id"), "customer_sk",
            FX.month_first_date_id("activity_month").alias("date_id"),
            "activity_month", "total_events", "active_days", "first_activity_date", "last_activity_date",
            "transfer_vib_count", "peak_weekday", "peak_weekday_count",
            (F.col("total_events") / F.col("active_days")).cast("double").alias("avg_events_per_active_day"),
        )

    def peak_weekday_monthly(self) -> DataFrame:
        m = self.activity_monthly()
        return m.select(
            "customer_number", "activity_month", "peak_weekday_num", "peak_weekday", "peak_weekday_count"
        )


STAGED_VIEWS = tuple(STAGING)
VAULT_TABLES = (*HUBS, *LINKS, *SATELLITES)
MART_TABLES = (*DIMENSIONS, *FACTS)


def model_zone(name: str) -> str:
    if name in STAGING:
        return "raw"
    if name in HUBS or name in LINKS or name in SATELLITES:
        return "curated"
    return "mart"


__all__ = ["BankModel", "hash_key_of"]
