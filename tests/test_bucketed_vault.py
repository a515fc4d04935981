"""Hubs and links stored in buckets: the same rows, moved once."""

import pytest

from ledgerhouse.plans import bank as B
from ledgerhouse.plans.build import append_vault, joins_in_place, publish_level, vault_delta
from ledgerhouse.sources.landing import to_raw
from ledgerhouse.sources.warehouse import Warehouse

# Made-up cards: repeated, in other spellings, and without a customer.
CARDS = [("k1", "c1"), ("K1", "C1"), ("k1", "c2"), ("k2", None), ("k3", "c1"), ("k3", "c1")]


def model(spark):
    columns = "CARD_ID string, CUSTOMER_NUMBER string"
    raw = spark.createDataFrame(CARDS, columns).selectExpr("*", *[
        f"CAST(NULL AS string) AS {c.source}" for c in B.STAGING["base_card"][1] if c.source not in columns])
    return B.BankModel(spark, {"base_card": to_raw(raw)})


@pytest.mark.parametrize("name", ["hub_card", "lnk_customer_card"])
def test_rows_move_once(spark, tmp_path, name):
    dealt, plain = model(spark), model(spark).get(name)
    assert dealt.deal(name, 3) and not dealt.deal(name, 3)
    plan = dealt.get(name)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    stored = publish_level(model(spark), Warehouse(spark, root=str(tmp_path), prefix=f"{name}_"), "curated", (name,))[name]
    assert sorted(stored.collect()) == sorted(plain.collect()) == sorted(dealt.get(name).collect())


def test_append_writes_each_delta_once(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), register=False)
    for rows in (3, 0):
        assert append_vault(spark, model(spark), wh, tables=("hub_card",), high_water=False) == [("hub_card", rows)]
    assert wh.read("curated", "hub_card").count() == 3
    assert not (tmp_path / "_staging").exists()


def test_tables_of_one_view_share_its_shuffle(spark):
    names = ("hub_card", "lnk_customer_card", "sat_card_details")
    shared, plain = model(spark), model(spark)
    with shared.dealt_views(names, 3):
        for name in names:
            plan = shared.get(name)._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan.split("InMemoryRelation")[0], name
            assert sorted(shared.get(name).collect(), key=str) == sorted(plain.get(name).collect(), key=str)
    assert not shared.is_dealt("hub_card") and not shared.get("base_card").is_cached


def test_new_rows_are_compared_in_their_buckets(spark, tmp_path):
    names = ("hub_card", "lnk_customer_card", "sat_card_details")
    wh = Warehouse(spark, root=str(tmp_path), prefix="compared_")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        publish_level(model(spark), wh, "curated", names)
        again = model(spark)
        with again.dealt_views(names, wh.buckets()), joins_in_place(spark):
            for name in names:
                delta = vault_delta(again, name, wh.read("curated", name), high_water=False)
                assert "ENSURE_REQUIREMENTS" not in delta._jdf.queryExecution().executedPlan().toString(), name
                assert delta.isEmpty() and delta.columns == wh.read("curated", name).columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_append_to_a_table_without_buckets(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), prefix="plain_")
    hub = model(spark).get("hub_card")
    wh.publish(hub, "curated", "hub_card")
    stored, rows = wh.publish(hub, "curated", "hub_card", mode="append", bucket_by="card_hk")
    assert (rows, stored.count()) == (3, 6)
