"""Staging: raw text tables → typed, snake_case views with lineage columns.

One generic ``stage`` projection serves every source: text columns are cut
to their declared width, dates and amounts are read by the guarded parsers,
and every row gets the constant ``record_source`` and ``load_ts`` of its
load. No row is filtered or de-duplicated here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P


@dataclass(frozen=True)
class Col:
    source: str
    name: str
    kind: str  # "text", "date" or "amount"
    width: int = 0


def stage(raw: DataFrame, columns: list[Col], record_source: str, load_ts: dt.datetime) -> DataFrame:
    """Typed projection of ``raw`` with ``record_source`` and ``load_ts``."""
    exprs = []
    for c in columns:
        src = F.col(c.source)
        if c.kind == "text":
            e = P.cut(src, c.width)
        elif c.kind == "date":
            e = P.staging_date(src)
        elif c.kind == "amount":
            e = P.amount(src)
        else:
            raise ValueError(f"unknown column kind {c.kind}")
        exprs.append(e.alias(c.name))
    exprs.append(F.lit(record_source).alias("record_source"))
    exprs.append(P.zoneless(load_ts).alias("load_ts"))
    return raw.select(*exprs)


# Declared layout of each staged source: raw column, staged name, kind, width.
CUSTOMER = [
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("LEGAL_ID", "legal_id", "text", 50),
    Col("CLIENT_SEX", "client_sex", "text", 10),
    Col("CLIENT_CREATE_DATE", "client_create_date", "date"),
    Col("DATE_OF_BIRTH", "date_of_birth", "text", 20),
    Col("IB_REGISTER_DATE", "ib_register_date", "date"),
    Col("EB_REGISTER_CHANNEL", "eb_register_channel", "text", 50),
    Col("SMS", "sms", "text", 10),
    Col("VERIFY_METHOD", "verify_method", "text", 50),
    Col("STAFF_VIB", "staff_vib", "text", 10),
]

DEPOSIT = [
    Col("ACCOUNT_ID", "account_id", "text", 50),
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("MONTH", "snapshot_month", "date"),
    # Wide enough for TERM_DEPOSIT, so the type survives staging whole.
    Col("ACCOUNT_TYPE", "account_type", "text", 20),
    Col("BALANCE", "balance", "amount"),
    Col("OPEN_DATE", "open_date", "date"),
    Col("CLOSE_DATE", "close_date", "date"),
]

CARD = [
    Col("CARD_ID", "card_id", "text", 50),
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("CARD_TYPE", "card_type", "text", 20),
    Col("ISSUE_DATE", "issue_date", "date"),
    Col("STATUS", "status", "text", 20),
    Col("CARD_SUBTYPE", "card_subtype", "text", 50),
    Col("BRANCH_CODE", "branch_code", "text", 20),
    Col("BRANCH_NAME", "branch_name", "text", 200),
]

LENDING = [
    Col("LOAN_ID", "loan_id", "text", 50),
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("LOAN_AMOUNT", "loan_amount", "amount"),
    Col("DISBURSEMENT_DATE", "disbursement_date", "date"),
    Col("PAYOFF_DATE", "payoff_date", "date"),
    Col("LOAN_TYPE", "loan_type", "text", 50),
    Col("BRANCH_CODE", "branch_code", "text", 20),
    Col("BRANCH_NAME", "branch_name", "text", 200),
]

TRANSACTION = [
    Col("TXN_ID", "txn_id", "text", 50),
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("TRANS_LV1", "trans_lv1", "text", 100),
    Col("TRANS_LV2", "trans_lv2", "text", 100),
    Col("TRANS_AMOUNT", "trans_amount", "amount"),
    Col("TRANS_TIMESTAMP", "trans_timestamp", "text", 30),
    Col("CURRENCY", "currency", "text", 10),
    Col("FIN_INST_ID", "fin_inst_id", "text", 50),
    Col("FIN_INST_NAME", "fin_inst_name", "text", 200),
]

ACTIVITY = [
    Col("EVENT_ID", "event_id", "text", 50),
    Col("CUSTOMER_NUMBER", "customer_number", "text", 50),
    Col("ACTIVITY_NAME", "activity_name", "text", 100),
    Col("ACTIVITY_TIMESTAMP", "activity_timestamp", "text", 30),
]

# Staged view name → (raw table, layout, record source).
STAGING = {
    "base_customer": ("base_customer", CUSTOMER, "CUSTOMERPROFILE"),
    "base_deposit": ("base_deposit", DEPOSIT, "PRODUCTS"),
    "base_card": ("base_card", CARD, "PRODUCTS"),
    "base_lending": ("base_lending", LENDING, "PRODUCTS"),
    "base_transaction": ("base_transaction", TRANSACTION, "ONLINEBANKING"),
    "base_activity": ("base_activity", ACTIVITY, "ONLINEBANKING"),
}


def stage_source(name: str, raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stage one raw table by its declared layout."""
    _, layout, record_source = STAGING[name]
    return stage(raw, layout, record_source, load_ts)
