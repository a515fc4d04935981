"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.functions import parsing as P
from ledgerhouse.functions.hashing import hash_diff, hash_key
from ledgerhouse.operators import deaggregate as X
from ledgerhouse.operators import dimensions as D
from ledgerhouse.operators import facts as FX
from ledgerhouse.operators import quality as Q
from ledgerhouse.operators import vault as V
from ledgerhouse.plans import bank as B
from ledgerhouse.plans.prep_jobs import deposits_from_monthly, events_from_hourly, transactions_from_hourly


def test_hash_key_and_diff(spark):
    df = spark.createDataFrame([("a", None, dt.datetime(2025, 1, 1), Decimal("0.50"), dt.date(2019, 11, 15), "c1")],
                               "s string, n string, t timestamp_ntz, a decimal(18,2), d date, c string")
    r = df.select(
        hash_key(df, "s", "n").alias("h1"), hash_diff(df, "s", "n").alias("h2"), hash_key(df, "n").alias("hn"),
        hash_key(df, "c", "t").alias("ht"), hash_diff(df, "a", "d").alias("ha"),
    ).first()
    assert r.h1 == "042BE48EA9B5961AE776233A16391BF9"
    assert r.h2 == "6E1D401B5D7839FFF0930EF4749690A3"
    assert r.hn == "EA01662A5BCBE94A3236D555BBCB3DA3"
    assert r.ht == "4396D7A9CE453CA1A7FCD677D0087230"
    assert r.ha == "FBE0050CB44CC4931D52E3EC2A5878CE"


def test_birth_date_shapes(spark):
    cases = {
        "1996-01-01 00:00:00": dt.date(1996, 1, 1), "19831125": dt.date(1983, 11, 25),
        "11/01/2001": dt.date(2001, 11, 1), "27/08/1991": None, "27-08-1991": dt.date(1991, 8, 27),
        "07-06-1984": dt.date(1984, 7, 6), "09-25-1997": dt.date(1997, 9, 25), "31-02-1990": None,
        "1996-01-01": None, "junk": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", P.mixed_date("t").alias("d")).collect()}
    assert got == cases


def test_staging_readers(spark):
    df = spark.createDataFrame([
        ("2024-01-05", "12.345", "2019-11-15 15:00:00.000"),
        ("2024-01-05 10:30:00", "-5", "2019-11-15 25:00:00"),
        ("20240105", "1,000", "2019-11-15"),
        ("2024-02-30", "abc", "2019-11-15 15:00"),
        ("2019", None, None),
    ], "d string, a string, t string")
    rows = df.select(P.staging_date("d").alias("d"), P.amount("a").alias("a"), P.event_timestamp("t").alias("t")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]
    assert [r.a for r in rows] == [Decimal("12.35"), Decimal("-5.00"), None, None, None]
    assert [r.t for r in rows] == [dt.datetime(2019, 11, 15, 15), None, dt.datetime(2019, 11, 15),
                                   dt.datetime(2019, 11, 15, 15), None]


def test_raw_text_tokens_and_trim(spark):
    # Made-up landing values: NA tokens, padded text, white space alone.
    df = spark.createDataFrame([("NA",), (" NA ",), ("\tx y \t",), ("   ",), (None,), ("null",), ("Null",)], "v string")
    got = [r.v for r in df.select(P.raw_text("v").alias("v")).collect()]
    assert got == [None, "NA", "x y", "", None, None, "Null"]


def test_sex_and_mismatch(spark):
    df = spark.createDataFrame([("male", "PAYMENT", "TRANSFER_X"), ("1", "TRANSFER", "LOAN REPAYMENT"),
                                ("2", "WITHDRAWAL", "DEPOSIT_ATM"), ("x", None, None), (None, "TRANSFER", "PAYMENT")],
                               "s string, a string, b string")
    rows = df.select(P.client_sex("s").alias("s"), P.category_mismatch("a", "b").alias("m")).collect()
    assert [r.s for r in rows] == ["M", "M", "F", "U", "U"]
    assert [r.m for r in rows] == [1, 0, 1, 0, 1]


def _card_batch(spark, rows, load_ts):
    df = spark.createDataFrame(rows, "CARD_ID string, CUSTOMER_NUMBER string, CARD_TYPE string, ISSUE_DATE string, "
                                     "STATUS string, CARD_SUBTYPE string, BRANCH_CODE string, BRANCH_NAME string")
    return B.BankModel(spark, {"base_card": df}, load_ts)


def test_satellite_history_and_branch_name(spark):
    a = ("CR_1", "C1", "CREDIT", "2024-01-01", "ACTIVE", "Gold", "B1", "Name A")
    b = ("CR_1", "C1", "CREDIT", "2024-01-01", "BLOCKED", "Gold", "B1", "Name A")
    renamed = ("CR_1", "C1", "CREDIT", "2024-01-01", "ACTIVE", "Gold", "B1", "Name B")
    stored = None
    for i, row in enumerate([a, b, a, renamed]):
        m = _card_batch(spark, [row], dt.datetime(2025, 1 + i, 1))
        delta = V.append_satellite(m.get("sat_card_details"), "card_hk", stored)
        rows = delta.collect()
        stored = spark.createDataFrame(rows, delta.schema) if stored is None else stored.unionByName(
            spark.createDataFrame(rows, delta.schema))
    assert stored.count() == 2


def test_hub_incremental_is_idempotent(spark):
    m1 = _card_batch(spark, [("CR_1", "C1", "CREDIT", None, "A", None, None, None)], dt.datetime(2025, 1, 1))
    hub1 = spark.createDataFrame(m1.get("hub_card").collect(), m1.get("hub_card").schema)
    rows2 = [("cr_1", "C1", "CREDIT", None, "A", None, None, None), ("CR_2", "C2", "DEBIT", None, "A", None, None, None)]
    m2 = _card_batch(spark, rows2, dt.datetime(2025, 2, 1))
    delta = B.hub("hub_card", m2.get("base_card"), hub1).collect()
    assert [r.card_id for r in delta] == ["CR_2"]
    both = hub1.unionByName(spark.createDataFrame(delta, hub1.schema))
    assert B.hub("hub_card", m2.get("base_card"), both).count() == 0
    assert B.hub("hub_card", m2.get("base_card"), both, high_water=False).count() == 0


def test_scd2_tiles(spark):
    df = spark.createDataFrame([("k", dt.datetime(2025, 1, 1)), ("k", dt.datetime(2025, 2, 1))],
                               "k string, load_ts timestamp_ntz")
    rows = D.scd2(df, "k").orderBy("valid_from").collect()
    assert rows[0].valid_to == rows[1].valid_from and rows[0].current_flag == 0
    assert rows[1].valid_to == dt.datetime(9999, 12, 31) and rows[1].current_flag == 1


def test_calendar(spark):
    cal = D.calendar(spark)
    assert cal.count() == 5844
    got = {r.calendar_date: (r.week_of_year, r.day_of_week) for r in cal.where(
        F.col("calendar_date").isin(dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2028, 12, 31))).collect()}
    assert got[dt.date(2021, 1, 1)][0] == 1
    assert got[dt.date(2021, 1, 3)] == (2, 1)
    assert got[dt.date(2028, 12, 31)][0] == 54


def test_peak_weekday_tie_goes_to_sunday(spark):
    ev = spark.createDataFrame([("c", dt.datetime(2024, 1, 7, 9), "LOGIN"), ("c", dt.datetime(2024, 1, 7, 10), "LOGIN"),
                                ("c", dt.datetime(2024, 1, 8, 9), "LOGIN"), ("c", dt.datetime(2024, 1, 8, 9), "x")],
                               "c string, ts timestamp_ntz, n string")
    m = FX.monthly_activity(FX.daily_activity(ev, "c", "ts", "n"), "c").first()
    assert (m.peak_weekday, m.peak_weekday_count, m.active_days, m.total_events) == ("Sunday", 2, 2, 4)


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    u = Q.unique_failures(df, "t", "v").collect()
    assert [(r.value, r.occurrences) for r in u] == [("a", 3)]
    acc = Q.accepted_values_failures(df, "t", "v", ["b"]).collect()
    assert [(r.value, r.occurrences) for r in acc] == [("a", 3)]
    assert Q.accepted_values_failures(df, "t", "v", ["A"]).count() == 0


def test_spread_and_fifo(spark):
    monthly = spark.createDataFrame(
        [("c", dt.date(2024, 1, 1), 2, Decimal("100.00"), 0, None), ("c", dt.date(2024, 2, 1), 1, Decimal("100.00"), 0, None),
         ("c", dt.date(2024, 3, 1), 2, Decimal("100.00"), 0, None)],
        "CUSTOMER_NUMBER string, MONTH date, COUNT_CA_ACCT int, AVG_CA_BALANCE decimal(18,2), COUNT_TD_ACCT int, "
        "AVG_TD_BALANCE decimal(18,2)")
    rows = deposits_from_monthly(monthly).collect()
    assert len(rows) == 5
    by_id = {}
    for r in rows:
        by_id.setdefault(r.ACCOUNT_ID, []).append(r)
    assert len(by_id) == 2
    first = next(v for v in by_id.values() if len(v) == 3)
    second = next(v for v in by_id.values() if len(v) == 2)
    assert {(r.OPEN_DATE, r.CLOSE_DATE) for r in first} == {(dt.date(2024, 1, 1), dt.date(2024, 2, 1))}
    assert {r.MONTH for r in second} == {dt.date(2024, 1, 1), dt.date(2024, 3, 1)}
    assert {(r.OPEN_DATE, r.CLOSE_DATE) for r in second} == {(dt.date(2024, 1, 2), None)}
    three = spark.createDataFrame([(Decimal("100.00"), s, 3) for s in (1, 2, 3)] + [(Decimal("100.00"), 1, 1)],
                                  "a decimal(18,2), s long, n long")
    got = [r.v for r in three.select(X.spread_amount(F.col("a"), F.col("s"), F.col("n")).alias("v")).collect()]
    assert got == [Decimal("90.00"), Decimal("100.00"), Decimal("110.00"), Decimal("100.00")]


def test_hourly_expansion(spark):
    act = spark.createDataFrame([("c", dt.date(2024, 1, 1), "Monday", 9, "LOGIN", 61), ("c", dt.date(2024, 1, 1), "Monday", 25, "X", 1),
                                 ("c", dt.date(2024, 1, 2), "Tuesday", 1, "Y", 0), ("c", dt.date(2024, 1, 2), "Tuesday", 1, "Z", None)],
                                "CUSTOMER_NUMBER string, ACTIVITY_DATE date, DAY_OF_WEEK string, ACTIVITY_HOUR int, "
                                "ACTIVITY_NAME string, ACTIVITY_NO int")
    ev = events_from_hourly(act).collect()
    assert len(ev) == 62
    times = sorted(r.ACTIVITY_TIMESTAMP for r in ev if r.ACTIVITY_NAME == "LOGIN")
    assert times[0] == dt.datetime(2024, 1, 1, 9, 0) and times[-1] == dt.datetime(2024, 1, 1, 9, 59)
    assert times.count(dt.datetime(2024, 1, 1, 9, 0)) == 2
    assert [r.ACTIVITY_TIMESTAMP for r in ev if r.ACTIVITY_NAME == "X"] == [dt.datetime(2024, 1, 2, 1, 0)]
    txn = spark.createDataFrame([("c", dt.date(2024, 1, 1), "Monday", 9, "A", "B", 3, Decimal("100.00"))],
                                "CUSTOMER_NUMBER string, TRANS_DATE date, DAY_OF_WEEK string, TRANS_HOUR int, "
                                "TRANS_LV1 string, TRANS_LV2 string, TRANS_NO int, TRANS_AMOUNT decimal(18,2)")
    assert [r.TRANS_AMOUNT for r in transactions_from_hourly(txn).collect()] == [Decimal("33.33")] * 3


def test_expand_by_count_large_counts_split(spark):
    df = spark.createDataFrame([("a", 120_001), ("b", 3), ("c", -1)], "k string, n int")
    out = X.expand_by_count(df, "n", key=["k"], chunk=50_000)
    agg = {r.k: (r.c, r.lo, r.hi, r.d) for r in out.groupBy("k").agg(
        F.count("*").alias("c"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.count_distinct("seq").alias("d")).collect()}
    assert agg == {"a": (120_001, 1, 120_001, 120_001), "b": (3, 1, 3, 3)}


def test_run_suite_against_brute_force(spark):
    rows = [
        ("k1", "ACTIVE", 1, "p1"), ("k1", "active", 0, "p2"), ("k2", "Blocked", 2, None),
        ("k3", None, None, "p9"), (None, "weird", 1, "p9"), ("k4", "WEIRD", 5, "p1"), ("k5", "other", 0, "p3"),
    ]
    child = spark.createDataFrame(rows, "k string, status string, flag int, parent string")
    parent = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p3",)], "pk string")
    suite = [
        Q.Check("child", "k", "not_null"),
        Q.Check("child", "status", "not_null", severity="warn"),
        Q.Check("child", "k", "unique"),
        Q.Check("child", "status", "accepted_values", values=("ACTIVE", "BLOCKED")),
        Q.Check("child", "flag", "accepted_values", values=(0, 1)),
        Q.Check("child", "parent", "relationships", parent="parent", field="pk", severity="warn"),
        Q.Check("parent", "pk", "unique"),
    ]
    report = {r.test_name: r for r in Q.run_suite(spark, {"child": child, "parent": parent}, suite).collect()}

    def upper(v):
        return None if v is None else str(v).upper()

    want = {
        "not_null_child_k": sum(r[0] is None for r in rows),
        "not_null_child_status": sum(r[1] is None for r in rows),
        "unique_child_k": len({r[0] for r in rows if r[0] is not None and [x[0] for x in rows].count(r[0]) > 1}),
        "accepted_values_child_status": len({upper(r[1]) for r in rows
                                             if r[1] is not None and upper(r[1]) not in ("ACTIVE", "BLOCKED")}),
        "accepted_values_child_flag": len({r[2] for r in rows if r[2] is not None and r[2] not in (0, 1)}),
        "relationships_child_parent__parent_pk": sum(r[3] is not None and r[3] not in ("p1", "p2", "p3")
                                                     for r in rows),
        "unique_parent_pk": 1,
    }
    assert set(report) == set(want)
    for name, n in want.items():
        r = report[name]
        assert r.failures == n, name
        assert r.should_warn == (n > 0)
        assert r.should_error == (n > 0 and r.severity == "error")


def test_hash_key_matches_python_md5(spark):
    import hashlib

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Letters, digits, padding, separators and Vietnamese letters with diacritics; long values test the cut.
    alphabet = st.sampled_from(list("abcXYZ019 _-|^\t") + list("ăâđêôơưàáảãạĂÂĐÊÔƠƯ"))
    value = st.one_of(st.none(), st.text(alphabet, max_size=300))

    def expected(parts, upper):
        text = "||".join("^^" if p is None else p[:255] for p in parts)
        return hashlib.md5((text.upper() if upper else text).encode("utf-8")).hexdigest().upper()

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(value, value), min_size=1, max_size=25))
    def check(rows):
        df = spark.createDataFrame(rows, "a string, b string")
        got = df.select("a", "b", hash_key(df, "a", "b").alias("k"), hash_diff(df, "a", "b").alias("d")).collect()
        for r in got:
            assert r.k == expected((r.a, r.b), True)
            assert r.d == expected((r.a, r.b), False)

    check()
