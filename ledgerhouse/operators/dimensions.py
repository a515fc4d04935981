"""Star-schema dimensions: type 2 history, lookups and the calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import string_key
from ..functions.parsing import zoneless

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def scd2(versions: DataFrame, key: str, start: str = "load_ts") -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``current_flag`` to entity versions.

    Each version is valid from its own start until the next version of the
    same key starts, the last one until 9999-12-31; exactly that last one is
    current. One window partitioned by the key: the versions of one entity
    are few, whatever the table size.
    """
    w = Window.partitionBy(key).orderBy(F.col(start))
    nxt = F.lead(F.col(start)).over(w)
    return (
        versions.withColumn("_next", nxt)
        .withColumn("valid_from", F.col(start))
        .withColumn("valid_to", F.coalesce(F.col("_next"), zoneless(OPEN_END)))
        .withColumn("current_flag", F.when(F.col("_next").isNull(), 1).otherwise(0).cast("int"))
        .drop("_next")
    )


def lookup_dimension(df: DataFrame, code: str, attributes: Sequence[str], sk: str,
                     drop_null_code: bool = True) -> DataFrame:
    """Distinct code (and attribute) combinations compared ignoring case.

    Each group shows its smallest spelling by code point; the surrogate is
    the hash key of the code, so a code carrying two spellings of an
    attribute yields two rows with one surrogate (left for the unique check
    to report). Small output, built by a partial aggregation.
    """
    src = df.where(F.col(code).isNotNull()) if drop_null_code else df
    cols = [code, *attributes]
    grouped = src.groupBy(*[F.upper(c).alias(f"_u_{c}") for c in cols]).agg(
        *[F.min(c).alias(c) for c in cols]
    )
    return grouped.select(string_key(code).alias(sk), *cols)


def week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January."""
    return (
        F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    ).cast("int")


# Fixed public holidays of the calendar dimension, as MM-dd.
PUBLIC_HOLIDAYS = ("01-01", "04-30", "05-01", "09-02")


def calendar(spark: SparkSession, start: dt.date = dt.date(2015, 1, 1),
             end: dt.date = dt.date(2030, 12, 31), holidays: Sequence[str] = PUBLIC_HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end``; Sunday is day 1 of the week."""
    days = (end - start).days + 1
    d = F.col("calendar_date")
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))
    return base.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        week_of_year(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when(F.date_format(d, "MM-dd").isin(*holidays), 1).otherwise(0).cast("int").alias("is_public_holiday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
    )
