"""Loads keep every row, leave other people's tables alone, and don't depend on the session's time zone."""

import datetime as dt
import uuid
from contextlib import contextmanager

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerhouse.functions.hashing import hash_diff
from ledgerhouse.operators.deaggregate import spread_amount
from ledgerhouse.operators.dimensions import scd2
from ledgerhouse.operators.vault import high_water_filter
from ledgerhouse.sources import landing
from ledgerhouse.sources.warehouse import Warehouse

ZONES = ("UTC", "Asia/Ho_Chi_Minh", "America/New_York")


@contextmanager
def time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_two_warehouses_and_a_foreign_table(spark, tmp_path):
    zone = f"z{uuid.uuid4().hex[:8]}"
    one, two = (Warehouse(spark, root=str(tmp_path / n)) for n in ("one", "two"))
    one.publish(spark.range(3).toDF("k"), zone, "t", bucket_by="k")
    table, rows = two.publish(spark.range(7).toDF("k"), zone, "t", bucket_by="k")
    assert rows == table.count() == two.read(zone, "t").count() == 7
    assert one.read(zone, "t").count() == 3
    spark.sql(f"CREATE TABLE {zone}.foreign_table USING parquet AS SELECT 1 AS x")
    two.unregister(zone)
    assert spark.table(f"{zone}.t").count() == 3
    one.unregister(zone)
    assert [t.name for t in spark.catalog.listTables(zone) if not t.isTemporary] == ["foreign_table"]
    assert spark.table(f"{zone}.foreign_table").count() == 1
    assert one.read(zone, "t").count() == 3
    spark.sql(f"DROP DATABASE {zone} CASCADE")


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), register=False)
    assert not wh.exists("raw", "nothing") and landing.read_landing(spark, str(tmp_path / "none")) is None
    (tmp_path / "raw" / "broken").mkdir(parents=True)
    (tmp_path / "raw" / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception) as error:
        wh.exists("raw", "broken")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_landing_keeps_line_breaks(spark, tmp_path):
    rows = [(str(i), "two\nlines" if i % 3 == 0 else 'say "x", \\ y' if i % 3 == 1 else "plain") for i in range(6)]
    wh = Warehouse(spark, root=str(tmp_path), register=False)
    assert landing.write_landing(spark.createDataFrame(rows, "a string, b string"), wh, "S", "T") == 6
    assert sorted(map(tuple, landing.read_landing(spark, wh.path("landing", "S/T")).collect())) == rows


def test_high_water_mark_in_every_time_zone(spark):
    for zone in ZONES:
        with time_zone(spark, zone):
            at = lambda h: spark.sql(f"SELECT TIMESTAMP_NTZ '2025-01-01 00:00:00' + INTERVAL {h} HOURS AS load_ts")
            batch = at(-1).union(at(0)).union(at(1)).union(at(3)).union(at(8))
            assert high_water_filter(batch, at(0)).count() == 3


def test_times_hash_and_end_alike_in_every_time_zone(spark):
    found = set()
    for zone in ZONES:
        with time_zone(spark, zone):
            df = spark.sql("SELECT 'k' AS k, TIMESTAMP_NTZ '2024-03-10 02:30:00.25' AS t")
            row = scd2(df, "k", "t").select(hash_diff(df, "t").alias("h"), F.col("valid_to").cast("string")).first()
            found.add(tuple(row))
    assert found == {(spark.sql("SELECT upper(md5('2024-03-10 02:30:00.2500000'))").first()[0], "9999-12-31 00:00:00")}


def test_spread_amount_rounds_once(spark):
    row = spark.sql("SELECT 1002.23BD AS a, 2500 AS n, 36 AS i").select(
        spread_amount(F.col("a"), F.col("i"), F.col("n")), spread_amount(-F.col("a"), F.col("i"), F.col("n"))).first()
    assert [str(x) for x in row] == ["856.16", "-856.16"]


def test_landing_tells_null_from_empty_text(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), register=False)
    # Made-up values with every character that CSV treats specially.
    rows = [("1", None, ""), ("2", 'say "hi"', "a,b"), ("3", "back\\slash\\", '\\"'), ("4", " padded ", None)]
    df = spark.createDataFrame(rows, 'id string, `b "x"` string, c string').coalesce(1)
    assert landing.write_landing(df, wh, "S", "T", file_rows=3) == 4
    files = sorted((tmp_path / "landing/S/T").glob("*.csv"))
    texts = [f.read_text() for f in files]
    header = '"id","b \\"x\\"","c"\n'
    assert texts[0].startswith(header + '"1",,""\n') and texts[1] == header + '"4"," padded ",\n'
    got = landing.read_landing(spark, wh.path("landing", "S/T"))
    assert got.columns == df.columns
    assert sorted(tuple(v or "" for v in r) for r in got.collect()) == [tuple(v or "" for v in r) for r in rows]
    assert landing.write_landing(df.limit(0), wh, "S", "T") == 0
    assert landing.read_landing(spark, wh.path("landing", "S/T")).columns == df.columns
    assert landing.write_landing(df.select("c"), wh, "S", "T") == 4
    assert landing.read_landing(spark, wh.path("landing", "S/T")).count() == 4
