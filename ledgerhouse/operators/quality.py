"""Declarative data tests and profiling, as Spark aggregations.

Each test returns its violations as a DataFrame; ``run_suite`` evaluates a
whole list of declared tests and returns one report row per test with its
failure count and warn/error state. Row-level tests of one table (not-null,
accepted values) are fused into a single aggregation over that table, so a
suite of many tests costs one scan per table plus one aggregation per
unique test and one anti join per relationship test.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _text(col: Column) -> Column:
    return col.cast("string")


def packed(text: Column) -> Column:
    """Text as bytes, to be moved and compared: hex text, such as hash keys, takes half its size.

    The last byte tells hex text from other text, so different texts stay different.
    """
    as_hex = F.concat(F.unhex(text), F.unhex(F.lit("00")))
    return F.when(F.hex(F.unhex(text)) == text, as_hex).otherwise(F.concat(text.cast("binary"), F.unhex(F.lit("01"))))


def unpacked(data: Column) -> Column:
    """The text that was ``packed``."""
    text = F.substring(data, F.lit(1), F.length(data) - 1)
    return F.when(F.substring(data, -1, 1) == F.unhex(F.lit("00")), F.hex(text)).otherwise(text.cast("string"))


def not_null_failures(df: DataFrame, table: str, column: str, row_key: Column) -> DataFrame:
    """One row per NULL in ``column``: (table_name, column_name, row_key)."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _text(row_key).alias("row_key")
    )


def unique_failures(df: DataFrame, table: str, column: str, together: bool = False) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its occurrences.

    ``together`` says that equal values are stored together; others are
    packed, since they have to move.
    """
    value = _text(F.col(column))
    shown = F.col("_value") if together else unpacked(F.col("_value"))
    return (
        df.where(F.col(column).isNotNull())
        .groupBy((value if together else packed(value)).alias("_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), shown.alias("value"), "occurrences")
    )


def accepted_values_failures(df: DataFrame, table: str, column: str, values: Sequence,
                             ignore_case: bool = True) -> DataFrame:
    """One row per distinct offending value (grouped ignoring case and shown
    in its smallest spelling when ``ignore_case``); NULL passes."""
    v = _text(F.col(column))
    allowed = [str(x) for x in values]
    if ignore_case:
        test = F.upper(v).isin(*[a.upper() for a in allowed])
        group = F.upper(v)
    else:
        test = v.isin(*allowed)
        group = v
    bad = df.where(F.col(column).isNotNull() & ~test)
    return (
        bad.groupBy(group.alias("_g"))
        .agg(F.min(v).alias("value"), F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` in the parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def orphan_key_rows(child: DataFrame, column: str, parent: DataFrame, field: str,
                    together: bool = False) -> DataFrame:
    """``(key, rows)`` for child keys missing from the parent.

    Child rows are first counted per key, a partial aggregation that
    collapses a key repeated by millions of rows before the anti join
    shuffles it, so a hot key never lands whole on one task. ``together``
    says that both tables are stored by their keys; other text is packed,
    since it has to move.
    """
    text = child.schema[column].dataType == parent.schema[field].dataType == StringType()
    key = packed if text and not together else lambda value: value
    per_key = child.where(F.col(column).isNotNull()).groupBy(key(F.col(column)).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"))
    keys = parent.where(F.col(field).isNotNull()).select(key(F.col(field)).alias("_key"))
    return per_key.join(keys, "_key", "left_anti")


def relationship_count(child: DataFrame, child_table: str, column: str, parent: DataFrame, field: str,
                       together: bool = False) -> DataFrame:
    """One row: (child_table, column_name, failures)."""
    return orphan_key_rows(child, column, parent, field, together).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures")
    ).select(F.lit(child_table).alias("child_table"), F.lit(column).alias("column_name"), "failures")


@dataclass(frozen=True)
class Check:
    """One declared data test."""

    table: str
    column: str
    kind: str  # not_null, unique, accepted_values, relationships
    values: tuple = ()
    parent: str = ""
    field: str = ""
    severity: str = "error"
    together: bool = False  # equal values are stored together: the table is bucketed by the column

    @property
    def name(self) -> str:
        if self.kind == "relationships":
            return f"relationships_{self.table}_{self.column}__{self.parent}_{self.field}"
        return f"{self.kind}_{self.table}_{self.column}"


REPORT_SCHEMA = (
    "test_name string, table_name string, column_name string, test_type string, severity string, "
    "failures bigint, should_warn boolean, should_error boolean"
)


def _report_row(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.name).alias("test_name"),
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("test_type"),
        F.lit(check.severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    ]


def _fused_row_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """not_null and accepted_values tests of one table in two aggregations.

    Not-null failures count rows, all tests of the table in one pass.
    Accepted-values failures count distinct offending values, compared
    ignoring case: each row emits only its offending (test, value) pairs,
    which are de-duplicated and counted per test. Several distinct counts in
    one aggregation would instead be planned as an expansion of every row
    once per test before the shuffle.
    """
    spark = df.sparkSession
    not_null = [(i, c) for i, c in enumerate(checks) if c.kind == "not_null"]
    accepted = [(i, c) for i, c in enumerate(checks) if c.kind == "accepted_values"]
    parts = []
    if not_null:
        one = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_f{i}") for i, c in not_null])
        rows = [F.struct(*_report_row(c, F.col(f"_f{i}"))) for i, c in not_null]
        parts.append(one.select(F.inline(F.array(*rows))))
    if accepted:
        pairs = []
        for i, c in accepted:
            u = F.upper(_text(F.col(c.column)))
            bad = F.col(c.column).isNotNull() & ~u.isin(*[str(v).upper() for v in c.values])
            pairs.append(F.when(bad, F.struct(F.lit(i).alias("check"), u.alias("value"))))
        offending = df.select(F.explode(F.array_compact(F.array(*pairs))).alias("_p")).select("_p.*")
        counts = offending.distinct().groupBy("check").agg(F.count(F.lit(1)).alias("n"))
        declared = spark.createDataFrame(
            [(i, c.name, c.table, c.column, c.kind, c.severity) for i, c in accepted],
            "check int, test_name string, table_name string, column_name string, test_type string, severity string",
        )
        # ``counts`` has at most one row per declared test, so broadcasting it is bounded.
        report = declared.join(F.broadcast(counts), "check", "left")
        parts.append(report.select(
            "test_name", "table_name", "column_name", "test_type", "severity",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suite_parts(tables: dict[str, DataFrame], suite: Sequence[Check]) -> list[DataFrame]:
    """One small DataFrame of report rows per unit of work: a fused row-check
    aggregation per table, an aggregation per unique test, an anti join per
    relationship test."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in suite:
        if c.kind in ("not_null", "accepted_values"):
            by_table.setdefault(c.table, []).append(c)
        elif c.kind == "unique":
            n = unique_failures(tables[c.table], c.table, c.column, c.together).agg(F.count(F.lit(1)).alias("n"))
            parts.append(n.select(*_report_row(c, F.col("n"))))
        elif c.kind == "relationships":
            n = orphan_key_rows(tables[c.table], c.column, tables[c.parent], c.field, c.together).agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")
            )
            parts.append(n.select(*_report_row(c, F.col("n"))))
        else:
            raise ValueError(f"unknown check kind {c.kind}")
    for table, checks in by_table.items():
        parts.append(_fused_row_checks(tables[table], checks))
    return parts


@dataclass(frozen=True)
class Threshold:
    """How many failures a test may have before it warns and before it errs; None for never."""

    warn_above: int | None = 0
    error_above: int | None = None


def run_suite(spark: SparkSession, tables: dict[str, DataFrame], suite: Sequence[Check],
              workers: int = 8, thresholds: Callable[[Check], Threshold] | None = None) -> DataFrame:
    """Evaluate every check against ``tables``; one report row per check.

    Without ``thresholds`` any failure warns, and errs if the check is of
    error severity.

    The units of work are independent small jobs, run concurrently; each
    returns at most a handful of report rows, so the report (one row per
    check) is assembled from them directly.
    """
    parts = suite_parts(tables, suite)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        rows = [r for part in pool.map(lambda p: p.collect(), parts) for r in part]
    if thresholds is None:
        limits = {c.name: Threshold(0, 0 if c.severity == "error" else None) for c in suite}
    else:
        limits = {c.name: thresholds(c) for c in suite}

    def judged(row) -> tuple:
        limit, failures = limits[row["test_name"]], row["failures"]
        above = [at is not None and failures > at for at in (limit.warn_above, limit.error_above)]
        return (*row, *above)

    return spark.createDataFrame([judged(r) for r in rows], REPORT_SCHEMA)


def summarize_report(report: DataFrame) -> DataFrame:
    """Per table and severity: tests declared, tests failing, failures, and whether
    the table warns or fails the build. This is the gate's view of a run."""
    return (
        report.groupBy("table_name", "severity")
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.count_if(F.col("failures") > 0).alias("failing_tests"),
            F.sum("failures").cast("bigint").alias("failures"),
            F.max(F.col("should_warn").cast("int")).cast("boolean").alias("should_warn"),
            F.max(F.col("should_error").cast("int")).cast("boolean").alias("should_error"),
        )
    )


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Frequency of each exact value (NULL included) of each listed column,
    from one scan: the columns are unpivoted and counted together."""
    items = [F.struct(F.lit(c).alias("column_name"), _text(F.col(c)).alias("value")) for c in columns]
    return (
        df.select(F.inline(F.array(*items)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
    )


def audit_counts(df: DataFrame, table: str, measures: dict[str, Column]) -> DataFrame:
    """Row count and the count of rows meeting each predicate, in one aggregation.

    ``measures`` maps a measure name to a boolean column; ``rows`` is added.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(p).alias(n) for n, p in measures.items()]
    one = df.agg(*aggs)
    names = ["rows", *measures]
    items = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names]
    return one.select(F.lit(table).alias("table_name"), F.inline(F.array(*items)))
