"""Runnable ingestion and build jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import landing as L
from ..sources.warehouse import Warehouse
from .build import build_warehouse


def source_extract_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Full copy of every table of the three source systems into the landing
    zone as quoted CSV, one folder per table; rows written per table."""
    return L.extract_to_landing(spark, L.parquet_reader(folder), Warehouse(spark))


def landing_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the source tables to landing, then convert each landing folder
    into one raw Parquet table; rows per raw table."""
    wh = Warehouse(spark)
    L.extract_to_landing(spark, L.parquet_reader(folder), wh)
    return L.landing_to_raw(spark, wh)


def warehouse_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from raw to vault and mart; one row per model with its rows.

    The declared data tests run afterwards and their report is published as
    ``tests.quality_report``. This job reports rather than raises on
    error-severity failures: the source extracts carry planted faults (orphan
    customers, reused transaction ids) that the suite is meant to catch.
    ``build_warehouse(..., fail_on_error=True)`` is the gating form.
    """
    return build_warehouse(spark, folder, run_checks=True, fail_on_error=False).models
