"""Warehouse builds: full refresh from raw to mart, and incremental vault loads.

A full build publishes the 17 vault tables to ``curated`` and the 11 mart
tables to ``mart`` in lineage order, each table written once and read back
by the models that depend on it (so no model is recomputed), then runs the
declared data tests. Incremental loads append to the stored vault tables
only the rows each loader's rule admits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..operators import vault as V
from ..sources.landing import raw_from_tables
from ..sources.warehouse import PARQUET, Warehouse
from . import bank as B
from .bank import BankModel


class QualityGateError(RuntimeError):
    """Raised when an error-severity data test fails after a build."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__(f"{len(failed)} error-severity data tests failed: {', '.join(failed[:10])}")
        self.failed = failed
        self.report = report


@dataclass
class BuildResult:
    models: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    report: DataFrame | None = None


# Models of one lineage level depend only on earlier levels, so each level
# is published as concurrent Spark jobs sharing the cluster.
VAULT_LEVEL = B.VAULT_TABLES
MART_LEVELS = (B.DIMENSIONS, B.FACTS)
PARALLEL_WRITES = 8


def publish_level(model: BankModel, wh: Warehouse, zone: str, names: tuple[str, ...],
                  counts: list | None = None, workers: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    """Publish models of one lineage level concurrently; later levels read them back."""
    with model.dealt_views([name for name in names if name in B.VAULT_VIEW], wh.buckets()):
        plans = {name: model.get(name) for name in names}
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(names)))) as pool:
            futures = {name: pool.submit(wh.publish, df, zone, name, "overwrite", B.VAULT_BUCKET.get(name),
                                         model.is_dealt(name))
                       for name, df in plans.items()}
            results = {name: f.result() for name, f in futures.items()}
    tables = {}
    for name in names:
        df, n = results[name]
        model.set(name, df)
        tables[name] = df
        if counts is not None:
            counts.append((zone, name, n))
    return tables


def build_vault(spark: SparkSession, model: BankModel, wh: Warehouse,
                counts: list | None = None) -> dict[str, DataFrame]:
    """Publish the six hubs, five links and six satellites to ``curated``."""
    return publish_level(model, wh, "curated", VAULT_LEVEL, counts)


def build_mart(spark: SparkSession, model: BankModel, wh: Warehouse,
               counts: list | None = None) -> dict[str, DataFrame]:
    """Publish the six dimensions, then the five facts, to ``mart``."""
    tables = {}
    for level in MART_LEVELS:
        tables.update(publish_level(model, wh, "mart", level, counts))
    return tables


def build_models(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, load_ts: dt.datetime = B.LOAD_TS,
                 as_of: dt.date = B.AS_OF) -> tuple[dict[str, DataFrame], list[tuple[str, str, int]]]:
    """Register the staging views over stored raw tables and publish every vault and mart table.

    Returns the raw and published tables by name, and (zone, model, rows) per model.
    """
    model = BankModel(spark, raw, load_ts, as_of)
    staged = {name: wh.publish_view(model.get(name), "raw", name) for name in B.STAGED_VIEWS}
    with ThreadPoolExecutor(max_workers=len(staged)) as pool:
        counts = list(zip(["raw"] * len(staged), staged, pool.map(lambda df: df.count(), staged.values())))
    tables = {name: raw[name] for name in B.STAGED_VIEWS}
    tables.update(build_vault(spark, model, wh, counts))
    tables.update(build_mart(spark, model, wh, counts))
    return tables, counts


def build_warehouse(spark: SparkSession, folder: str, *, run_checks: bool = True,
                    fail_on_error: bool = True, load_ts: dt.datetime = B.LOAD_TS,
                    as_of: dt.date = B.AS_OF, wh: Warehouse | None = None) -> BuildResult:
    """Full refresh of the warehouse from the source extracts in ``folder``.

    The six staging views are registered (and counted), every vault and mart
    table is replaced, and, with ``run_checks``, the 149 declared tests run
    over the result. With ``fail_on_error`` an error-severity failure raises
    ``QualityGateError`` (carrying the report); otherwise the report is
    returned for the caller to act on.
    """
    from .checks import warehouse_suite

    wh = wh or Warehouse(spark)
    for zone in ("curated", "mart"):
        wh.unregister(zone)
    raw = raw_from_tables(spark, folder, wh)
    tables, counts = build_models(spark, raw, wh, load_ts, as_of)
    models = spark.createDataFrame(counts, "zone string, model string, rows bigint")
    result = BuildResult(models, tables)
    if run_checks:
        report = Q.run_suite(spark, tables, warehouse_suite())
        report, _ = wh.publish(report, "tests", "quality_report")
        result.report = report
        if fail_on_error:
            failed = [r["test_name"] for r in report.where("should_error").select("test_name").collect()]
            if failed:
                raise QualityGateError(failed, report)
    return result


# -- incremental loads ------------------------------------------------------


def vault_delta(model: BankModel, name: str, existing: DataFrame | None, high_water: bool = True,
                satellite_compare: str = "history") -> DataFrame:
    """Rows of one vault table that a new load appends to ``existing``.

    ``satellite_compare`` chooses what a satellite row is compared with:
    every stored version (``history``, so a return to an earlier value adds
    nothing) or only each key's newest version (``latest``, so it does).
    """
    if name in B.HUBS:
        return B.hub(name, model.get(B.HUBS[name][0]), existing, high_water, model.is_dealt(name))
    if name in B.LINKS:
        return B.link(name, model.get(B.LINKS[name][0]), existing, high_water, model.is_dealt(name))
    rows = model.get(name)
    return V.append_satellite(rows, B.SATELLITES[name][1], existing, high_water, satellite_compare)


def append_table(spark: SparkSession, wh: Warehouse, zone: str, name: str, delta: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``delta`` in a folder of its own, then append it to ``<zone>/<name>``.

    Staging first means the delta is fully computed from the table as it was
    before the append (a plan never reads the folder it writes), and the
    returned DataFrame is the staged delta, unaffected by the append.
    """
    staged_path = wh.scratch(f"{zone}-{name}")
    delta.write.mode("errorifexists").options(**PARQUET).parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    _, n = wh.publish(staged, zone, name, mode="append", bucket_by=B.VAULT_BUCKET.get(name))
    return staged, n


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins on several columns use tables that are dealt by one of them.

    New links and satellite rows are compared with the stored ones by entity
    and a second hash, but both are bucketed by the entity. An entity has few
    links and versions, so this is even enough; by default Spark would move
    both sides. The same holds for a customer's days and months.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def append_vault(spark: SparkSession, model: BankModel, wh: Warehouse, zone: str = "curated",
                 tables: tuple[str, ...] = B.VAULT_TABLES, high_water: bool = True,
                 satellite_compare: str = "history") -> list[tuple[str, int]]:
    """Append one load to the stored vault tables; rows appended per table.

    A table not yet stored receives the full load. With ``high_water=False``
    only the anti joins on stored hashes decide, which makes a rerun of an
    interrupted load complete it without duplicates.
    """
    out = []
    with model.dealt_views(tables, wh.buckets(zone, tables[0])), joins_in_place(spark):
        for name in tables:
            existing = wh.read(zone, name) if wh.exists(zone, name) else None
            delta = vault_delta(model, name, existing, high_water, satellite_compare)
            # An append adds files beside those that the delta was computed from, so it needs no copy first.
            _, n = wh.publish(delta, zone, name, mode="append", bucket_by=B.VAULT_BUCKET.get(name),
                              dealt=model.is_dealt(name))
            out.append((name, n))
    return out


def load_raw(spark: SparkSession, raw: dict[str, DataFrame], load_ts: dt.datetime, as_of: dt.date = B.AS_OF) -> BankModel:
    """A model over one load's raw tables, staged with that load's time."""
    return BankModel(spark, raw, load_ts, as_of)
