"""Landing/raw round trip, warehouse publishing, and reproducible perturbation."""

import math
import tempfile

from pyspark.sql import functions as F

from rowcompare import canon_rows
from ledgerhouse.plans import perturb_jobs
from ledgerhouse.sources import landing as L
from ledgerhouse.sources.warehouse import Warehouse


def test_landing_round_trip(spark):
    # Made-up extract rows with quotes, commas, backslashes, NA tokens and padding.
    rows = [("1", 'say "hi", ok', "a\\b"), ("2", None, "  padded\t"), ("3", "", "NA"), ("4", "   ", "Kênh trực tuyến")]
    df = spark.createDataFrame(rows, "ID string, TEXT string, OTHER string")
    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="landing-"), register=False)
    systems = {"SYS": {"things": "Data_things"}}

    def reader(session, src):
        return df

    report = L.extract_to_landing(spark, reader, wh, systems).collect()
    assert [(r.source_system, r.folder, r.rows) for r in report] == [("SYS", "Data_things", 4)]
    raw = L.landing_to_raw(spark, wh, {wh.path("landing", "SYS/Data_things"): "base_things"}).collect()
    assert [(r.table_name, r.rows) for r in raw] == [("base_things", 4)]
    got = wh.read("raw", "base_things")
    assert canon_rows(got.collect()) == canon_rows(L.to_raw(df).collect())
    assert got.where("ID = '2'").first().OTHER == "padded"
    assert got.where("ID = '4'").first().TEXT == ""


def test_landing_skips_folder_without_csv(spark):
    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="landing-"), register=False)
    out = L.landing_to_raw(spark, wh, {wh.path("landing", "SYS/empty"): "base_empty"})
    assert out.count() == 0


def test_publish_replaces_and_appends(spark):
    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), register=True)
    _, n = wh.publish(spark.range(5), "curated", "t")
    assert n == 5
    _, n = wh.publish(spark.range(3), "curated", "t")
    assert wh.read("curated", "t").count() == 3
    wh.publish(spark.range(2), "curated", "t", mode="append")
    assert spark.table("curated.t").count() == 5


def test_bucketed_tables_append_and_join_without_shuffle(spark):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), register=True)
    keys = spark.range(40).select(F.md5(F.col("id").cast("string")).alias("hk"), "id")
    wh.publish(keys.where("id < 30"), "bkt", "left_t", bucket_by="hk")
    wh.publish(keys.where("id >= 30"), "bkt", "left_t", mode="append", bucket_by="hk")
    wh.publish(keys.select("hk", (F.col("id") * 2).alias("twice")), "bkt", "right_t", bucket_by="hk")
    left, right = wh.read("bkt", "left_t"), wh.read("bkt", "right_t")
    assert left.count() == 40 and wh.buckets("bkt", "left_t") == wh.buckets("bkt", "right_t")
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        joined = left.join(right, "hk")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.id, r.twice) for r in joined.collect())
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows == [(i, 2 * i) for i in range(40)]


def test_replace_merges_appended_files_and_keeps_buckets(spark):
    import glob

    from pyspark.sql import functions as F

    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="wh-"), register=True)
    keys = spark.range(100).select(F.md5(F.col("id").cast("string")).alias("hk"), "id")
    wh.publish(keys.where("id < 50"), "bkt", "merged", bucket_by="hk")
    for lo in (50, 60, 70):
        wh.publish(keys.where(f"id >= {lo} AND id < {lo + 10}"), "bkt", "merged", mode="append", bucket_by="hk")
    buckets = wh.buckets("bkt", "merged")
    assert len(glob.glob(wh.path("bkt", "merged") + "/*.parquet")) > buckets
    df, n = wh.replace(wh.read("bkt", "merged"), "bkt", "merged", bucket_by="hk")
    assert n == 80 and sorted(r.id for r in df.collect()) == list(range(80))
    assert len(glob.glob(wh.path("bkt", "merged") + "/*.parquet")) <= buckets
    assert wh.buckets("bkt", "merged") == buckets


def test_deposit_faults_rates_and_reproducible(spark, sf):
    a = perturb_jobs.inject_deposit_faults(spark, sf)
    base = perturb_jobs.BankModel(spark, perturb_jobs.raw_from_tables(spark, sf, tables=["deposit_account"])).get(
        "base_deposit")
    n = base.count()
    joined = a.withColumn("_i", F.monotonically_increasing_id())
    changed = a.join(base.select("account_id", "snapshot_month", F.col("balance").alias("orig")),
                     ["account_id", "snapshot_month"]).where(~F.col("balance").eqNullSafe(F.col("orig")))
    zero = changed.where(F.col("balance") == 0).select("account_id", "snapshot_month").distinct().count()
    share = zero / n
    se = math.sqrt(0.015 * 0.985 / n)
    assert abs(share - 0.015) <= 3 * se + 0.003
    again = perturb_jobs.inject_deposit_faults(spark, sf)
    assert a.exceptAll(again).count() == 0
    assert joined.count() == n


def test_enrichment_weights(spark, sf):
    out = perturb_jobs.enrich_loans_and_cards(spark, sf)
    loans = out.where("entity_type = 'LOAN'")
    n = loans.count()
    shares = {r.assigned_type: r["count"] / n for r in loans.groupBy("assigned_type").count().collect()}
    for value, w in perturb_jobs.LOAN_TYPE_WEIGHTS:
        se = math.sqrt(w * (1 - w) / n)
        assert abs(shares.get(value, 0) - w) <= 3 * se + 1e-9
    credit = out.where("entity_type = 'CREDIT_CARD'")
    n = credit.count()
    subtypes = {r.assigned_type: r["count"] / n for r in credit.groupBy("assigned_type").count().collect()}
    for value, w in (("Titan Rewards", 0.07), ("Lotus Lady", 0.25), ("Step Starter", 0.68)):
        assert abs(subtypes.get(value, 0) - w) <= 3 * math.sqrt(w * (1 - w) / n)
    debit = out.where("entity_type = 'DEBIT_CARD'")
    assert debit.where("assigned_type IS NOT NULL OR branch_code IS NOT NULL").count() == 0
    assert out.groupBy("entity_id").count().where("count > 1").count() == 0
