"""The whole preparation of row-level source tables, once per system.

Summaries are expanded into rows, faults are planted in them at known rates,
and missing attributes are drawn by weight. Each rule marks the rows that it
hit, changed or not, and the marks are counted while the table is written, so
the report costs no further scan. All draws are keyed by the row, so a rerun
gives the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import perturb as R
from ..sources.landing import raw_from_tables
from ..sources.warehouse import Warehouse, read_source
from . import perturb_jobs as P
from . import prep_jobs as X
from .bank import AS_OF

ONLINE_NAME = "Online channel"
HIT = "_hit_"

# Share of rows that each rule hits.
REPEATED, SEX, BIRTH_DATE, REGISTER_DATE, LEGAL_ID = 0.02, 0.30, 0.20, 0.01, 0.007
ZERO, NEGATED = 0.015, 0.005
BLOCKED, EXPIRED_OF_OTHERS, STATUS_CASE, ORPHAN = 0.005, 0.02, 0.25, 0.005
NULL_AMOUNT, FUTURE = 0.01, 0.005
NULL_NAME, LATE = 0.02, 0.01
NON_POSITIVE, WRONG_LV2, NULL_TIME = 0.03, 0.01, 0.005


def hit(df: DataFrame, **rules: Column) -> DataFrame:
    """Mark the rows that each rule hits."""
    return df.withColumns({f"{HIT}{name}": rule for name, rule in rules.items()})


def where_hit(rule: str, value: Column, column: str) -> Column:
    return F.when(F.col(f"{HIT}{rule}"), value).otherwise(F.col(column))


def _nothing(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def customers(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Customer master with an exact share of customers repeated under a new legal id, and other spellings."""
    raw = next(iter(raw_from_tables(spark, folder, tables=["customer_profile"]).values()))
    rows = R.numbered_copies(raw, "_equal")
    # Values with their lengths, so that different rows never give the same text.
    values = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in raw.columns]
    rows = rows.withColumn("_digest", F.md5(F.concat(F.lit(f"{seed}|"), F.col("_equal"), *values)))
    last, _ = R.smallest_share(rows, "_digest", REPEATED)
    copies = F.sequence(F.lit(1), F.when(F.col("_digest") <= last, 2).otherwise(1))
    rows = rows.withColumn("_copy", F.explode(copies))
    u = R.keyed_uniforms(seed, "customer", F.col("_digest"), F.col("_copy"), count=7)
    rows = hit(rows, repeated=F.col("_copy") == 2, sex=u[0] < SEX, birth_date=u[1] < BIRTH_DATE,
               register_date=u[2] < REGISTER_DATE, legal_id=u[3] < LEGAL_ID)
    legal = F.when(F.col(f"{HIT}legal_id"), _nothing()).otherwise(where_hit("repeated", R.assign_digits(u[4], 12), "LEGAL_ID"))
    return rows.withColumns({
        "LEGAL_ID": legal,
        "CLIENT_SEX": where_hit("sex", P.respelled_sex(F.col("CLIENT_SEX"), u[5]), "CLIENT_SEX"),
        "DATE_OF_BIRTH": where_hit("birth_date", P.reshaped_date(F.col("DATE_OF_BIRTH"), u[6]), "DATE_OF_BIRTH"),
        "IB_REGISTER_DATE": where_hit("register_date", _nothing(), "IB_REGISTER_DATE"),
    }).drop("_equal", "_digest", "_copy")


def deposits(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Deposit account rows per month, some with a zero or negated balance."""
    rows = X.deposits_from_monthly(read_source(spark, folder, "deposit_monthly"))
    u = R.keyed_uniforms(seed, "deposit", F.col("ACCOUNT_ID"), F.col("MONTH"), count=2)
    rows = hit(rows, zero=u[0] < ZERO, negated=u[1] < NEGATED)
    rows = rows.withColumn("BALANCE", where_hit("zero", F.lit(0).cast("decimal(18,2)"), "BALANCE"))
    return rows.withColumn("BALANCE", where_hit("negated", -F.col("BALANCE"), "BALANCE").cast("decimal(18,2)"))


def cards(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Card records with subtypes and branches, some blocked, expired, respelled or of unknown customers."""
    rows = X.cards_from_monthly(read_source(spark, folder, "card_monthly"), "MONTH")
    u = R.keyed_uniforms(seed, "card", F.col("CARD_ID"), F.col("MONTH"), count=6)
    rows = hit(rows, blocked=u[0] < BLOCKED, expired=(u[0] >= BLOCKED) & (u[1] < EXPIRED_OF_OTHERS),
               status_case=u[2] < STATUS_CASE, orphan=u[3] < ORPHAN)
    credit = F.col("CARD_TYPE") == "CREDIT"
    status = F.when(F.col(f"{HIT}blocked"), "BLOCKED").when(F.col(f"{HIT}expired"), "EXPIRED").otherwise(F.col("STATUS"))
    rows = rows.withColumns({
        "STATUS": F.when(F.col(f"{HIT}status_case"), P.respelled_status(status, u[4])).otherwise(status),
        "CUSTOMER_NUMBER": where_hit("orphan", P.orphan_customer(u[5]), "CUSTOMER_NUMBER"),
        "CARD_SUBTYPE": F.when(credit, P.card_subtype(F.col("CARD_ID"))),
    })
    share = F.when(credit, F.lit(P.ONLINE_SHARE_CARDS))
    return P.with_branch(rows, "CARD_ID", share, read_source(spark, folder, "branch_list"), ONLINE_NAME).drop("MONTH")


def loans(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Loan records with types and branches, some without an amount, negated or disbursed in the future."""
    rows = X.loans_from_monthly(read_source(spark, folder, "loan_monthly"), "MONTH")
    u = R.keyed_uniforms(seed, "loan", F.col("LOAN_ID"), F.col("MONTH"), count=4)
    rows = hit(rows, null_amount=u[0] < NULL_AMOUNT, future=u[1] < FUTURE, negated=u[2] < NEGATED)
    amount = F.when(F.col(f"{HIT}negated"), -F.col("LOAN_AMOUNT")).otherwise(F.col("LOAN_AMOUNT"))
    later = F.date_add(F.lit(AS_OF), (F.lit(366) + F.floor(u[3] * 364)).cast("int"))
    rows = rows.withColumns({
        "LOAN_AMOUNT": F.when(~F.col(f"{HIT}null_amount"), amount).cast("decimal(18,2)"),
        "DISBURSEMENT_DATE": where_hit("future", later, "DISBURSEMENT_DATE"),
        "LOAN_TYPE": P.loan_type(F.col("LOAN_ID")),
    })
    return P.with_branch(rows, "LOAN_ID", F.lit(P.ONLINE_SHARE_LOANS), read_source(spark, folder, "branch_list"),
                         ONLINE_NAME).drop("MONTH")


def events(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """App events, some without a name or one to four days late."""
    rows = X.events_from_hourly(read_source(spark, folder, "activity_hourly"))
    u = R.keyed_uniforms(seed, "event", F.col("EVENT_ID"), F.col("ACTIVITY_NAME"), count=3)
    rows = hit(rows, null_name=u[0] < NULL_NAME, late=u[1] < LATE)
    back = -(F.lit(1) + F.floor(u[2] * 4)).cast("int")
    return rows.withColumns({
        "ACTIVITY_NAME": where_hit("null_name", _nothing(), "ACTIVITY_NAME"),
        "ACTIVITY_TIMESTAMP": where_hit("late", F.timestamp_add("DAY", back, F.col("ACTIVITY_TIMESTAMP")), "ACTIVITY_TIMESTAMP"),
    })


def transactions(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Transactions with currencies and banks, some with a bad amount, an unknown sub-category or no time."""
    rows = X.transactions_from_hourly(read_source(spark, folder, "txn_hourly"))
    u = R.keyed_uniforms(seed, "transaction", *map(F.col, ("TXN_ID", "TRANS_LV1", "TRANS_LV2")), count=7)
    rows = hit(rows, non_positive=u[0] < NON_POSITIVE, wrong_lv2=u[1] < WRONG_LV2, null_time=u[2] < NULL_TIME,
               foreign=u[3] < P.FOREIGN_SHARE)
    currency = F.when(F.col(f"{HIT}foreign"), R.assign_weighted(u[4], P.FOREIGN_WEIGHTS)).otherwise("VND")
    rows = rows.withColumns({
        "TRANS_AMOUNT": where_hit("non_positive", R.pick(u[5], P.BAD_AMOUNTS).cast("decimal(18,2)"), "TRANS_AMOUNT"),
        "TRANS_TIMESTAMP": where_hit("null_time", _nothing("timestamp_ntz"), "TRANS_TIMESTAMP"),
        "CURRENCY": currency,
        "_bank": u[6],
    }).withColumn("TRANS_LV2", where_hit("wrong_lv2", F.lit(P.UNMAPPED_LV2), "TRANS_LV2"))
    rows = rows.withColumn("TRANS_AMOUNT", R.convert_amount(F.col("TRANS_AMOUNT"), F.col("CURRENCY")))
    return P.with_bank(rows, F.col("_bank"), read_source(spark, folder, "bank_list")).drop("_bank")


TABLES: dict[str, Callable[..., DataFrame]] = {
    "Data_customer": customers,
    "Data_deposit": deposits,
    "Data_card": cards,
    "Data_lending": loans,
    "Data_MyVIB_Activity": events,
    "Data_MyVIB_Transaction": transactions,
}


def write_counted(df: DataFrame, wh: Warehouse, table: str) -> list[tuple[str, str, int, int]]:
    """Publish a table without its marks; per rule: table, rule, rows written, rows hit."""
    marks = [c for c in df.columns if c.startswith(HIT)]
    hits = Observation(f"hits_{table}_{uuid.uuid4().hex[:8]}")
    counted = df.observe(hits, *[F.count_if(c).alias(c) for c in marks]).drop(*marks)
    _, rows = wh.publish(counted, "prepared", table)
    return [(table, c.removeprefix(HIT), rows, int(hits.get[c] or 0)) for c in marks]


def prepare_source_tables(spark: SparkSession, folder: str, seed: int = P.FAULT_SEED) -> DataFrame:
    """Expand, corrupt, enrich and write the six source tables to the ``prepared`` zone.

    Returns per table and rule the rows written and the rows that the rule hit.
    """
    wh = Warehouse(spark)
    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        reports = list(pool.map(lambda t: write_counted(TABLES[t](spark, folder, seed), wh, t), TABLES))
    return spark.createDataFrame([row for report in reports for row in report],
                                 "table_name string, rule string, rows_written bigint, drawn bigint")
