"""Outflow alerts against a plain loop, whatever the order and repetition of deliveries."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from ledgerhouse.streaming import outflow as O

SCHEMA = ("TXN_ID string, CUSTOMER_NUMBER string, TRANS_LV1 string, TRANS_LV2 string, TRANS_AMOUNT string, "
          "TRANS_TIMESTAMP string, CURRENCY string, FIN_INST_ID string, FIN_INST_NAME string")
RATES = {None: 1, "VND": 1, "usd": 25450, "EUR": 27600}


def test_alerts_equal_a_plain_loop(spark, tmp_path):
    draw = random.Random(11)
    # Made-up transactions; some are delivered twice, some share an id.
    rows = [(f"t{draw.randint(0, 150)}", draw.choice(["c1", "C1", "c2", "c3", None]),
             draw.choice(["TRANSFER", "payment", "DEPOSIT"]), "X",
             draw.choice(["3000000.00", "400.50", "-5.00", None]),
             draw.choice(["2024-03-01 08:00:00", "2024-03-01 09:30:00", "2024-03-02 00:00:00", None]),
             draw.choice([None, "VND", "usd", "EUR", "JPY"]), None, None) for _ in range(200)]
    deliveries = rows + rows[:50]
    draw.shuffle(deliveries)
    source, checkpoint, state = (str(tmp_path / n) for n in ("txn", "checkpoint", "totals"))
    for start in (0, 130):
        part = deliveries[start:130 if start == 0 else None]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        O.stream_outflow(spark, source, checkpoint, state)
    days = defaultdict(list)
    for _, customer, kind, _, amount, time, currency, *_ in set(rows):
        if customer and kind != "DEPOSIT" and amount and amount[0] != "-" and time and currency in RATES:
            moment = datetime.fromisoformat(time)
            days[customer.upper(), moment.date()].append((moment, Decimal(amount) * RATES[currency]))
    want = set()
    for (customer, day), sent in days.items():
        total = sum(v for _, v in sent)
        if total > O.DAILY_LIMIT_VND:
            passed = min(t for t, _ in sent if sum(v for u, v in sent if u <= t) > O.DAILY_LIMIT_VND)
            want.add((customer, day, len(sent), total, passed))
    got = [tuple(r) for r in O.outflow_alerts(O.read_totals(spark, state)).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_no_outflow_gives_no_alert(spark, tmp_path):
    source, checkpoint, state = (str(tmp_path / n) for n in ("txn", "checkpoint", "totals"))
    row = ("t", "c", "DEPOSIT", "X", "1.00", "2024-03-01 08:00:00", None, None, None)
    spark.createDataFrame([row], SCHEMA).write.parquet(source)
    O.stream_outflow(spark, source, checkpoint, state)
    assert O.outflow_alerts(O.read_totals(spark, state)).count() == 0


def test_waiting_files_make_one_batch(spark, tmp_path):
    """Each batch touches every partition of the state, so a batch per file would cost files times partitions."""
    source, checkpoint, state = (str(tmp_path / n) for n in ("txn", "checkpoint", "totals"))
    rows = [(f"t{i}", "c", "PAYMENT", "X", "1.00", "2024-03-01 08:00:00", None, None, None) for i in range(6)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(source)
    O.stream_outflow(spark, source, checkpoint, state)
    totals = O.read_totals(spark, state)
    assert totals.select("batch_id").distinct().count() == 1
    assert totals.agg({"transactions": "sum"}).first()[0] == 6
