"""Hash keys move and are stored at half the size of their text, with the same results."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerhouse.operators import facts as FX
from ledgerhouse.operators import quality as Q
from ledgerhouse.plans import bank as B
from ledgerhouse.sources.warehouse import Warehouse

# Made-up keys: hex text, text that only looks like it, and other text.
KEYS = ["0AFF", "0aff", "AFF", "", "0", "00", "Đ", "x", "0AFF00", "31"]


def test_values_move_as_bytes(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "v string")
    data = df.select("v", Q.packed(F.col("v")).alias("p"))
    assert data.select("p").distinct().count() == len(KEYS)
    assert data.where(Q.unpacked(F.col("p")) != F.col("v")).isEmpty()
    assert data.where("length(p) = 3").count() == 2
    twice = df.union(df.where("v in ('0AFF', 'AFF', '')"))
    for together in (False, True):
        failures = Q.unique_failures(twice, "t", "v", together)
        assert sorted((r.value, r.occurrences) for r in failures.collect()) == [("", 2), ("0AFF", 2), ("AFF", 2)]


def test_hash_keys_are_stored_in_half_their_text(spark, tmp_path):
    keys = spark.range(100_000, numPartitions=1).select(F.upper(F.md5(F.col("id").cast("string"))).alias("hk"))
    Warehouse(spark, root=str(tmp_path), register=False).publish(keys, "curated", "keys")
    size = sum(f.stat().st_size for f in (tmp_path / "curated" / "keys").glob("*.parquet"))
    assert size / 100_000 < 17


def test_days_of_a_customer_move_once(spark):
    hour = dt.datetime(2024, 1, 7, 9)
    model = B.BankModel(spark, {})
    model.set("sat_activity_details", spark.createDataFrame(
        [("E1", hour, "LOGIN"), ("E2", hour + dt.timedelta(days=1), "LOGIN")],
        "activity_hk string, activity_timestamp timestamp_ntz, activity_name string"))
    model.set("lnk_customer_activity", spark.createDataFrame([("E1", "0A"), ("E2", "0A")], "activity_hk string, customer_hk string"))
    model.set("hub_customer", spark.createDataFrame([("0A", "c1")], "customer_hk string, customer_number string"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        monthly = model.activity_monthly()
        # Events and links, their days, the days of a customer, and customers.
        assert monthly._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 5
        assert [(r.customer_hk, r.customer_number, r.total_events, r.active_days) for r in monthly.collect()] == [("0A", "c1", 2, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keys_without_a_parent_are_found_as_bytes_and_as_text(spark):
    child = spark.createDataFrame([(k,) for k in (*KEYS, *KEYS, None)], "c string")
    parent = spark.createDataFrame([(k,) for k in (*KEYS[1:], None)], "p string")
    for together in (False, True):
        assert Q.relationship_count(child, "t", "c", parent, "p", together).first().failures == 2
    moved = Q.orphan_key_rows(child, "c", parent, "p")
    assert dict(moved.dtypes)["_key"] == "binary"


def test_facts_meet_their_customers_as_bytes(spark):
    entities = spark.createDataFrame([("E1",), ("E2",), ("E3",)], "e_hk string")
    link = spark.createDataFrame([("E1", "0A"), ("E1", "0B"), ("E2", "0C")], "e_hk string, customer_hk string")
    customers = spark.createDataFrame([("0A", "c1", "s1"), ("0B", "c2", "s2")], "customer_hk string, customer_id string, customer_sk string")
    rows = FX.resolve_customer(entities, "e_hk", link, customers)
    assert "unhex(customer_hk" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("E1", "c1", "s1"), ("E1", "c2", "s2"), ("E2", None, None), ("E3", None, None)]
