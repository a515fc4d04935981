"""Ingestion: source systems → landing CSV → raw Parquet.

Three source systems (customer profile, products, online banking) each own
some tables. A full extract copies every table into the landing zone as
quoted CSV, one folder per table; the raw step reads each folder back as
text, turns NA tokens into NULL, trims white space, and publishes one Parquet
table per folder. Both steps are shuffle-free scans executed on the
executors; nothing passes through the driver but row counts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import NA_TOKENS, raw_text
from .warehouse import Warehouse, nothing_there

# The source systems, their tables, and the landing folder of each table.
SOURCE_SYSTEMS = {
    "CUSTOMERPROFILE": {"customer_profile": "Data_customer"},
    "PRODUCTS": {
        "deposit_account": "Data_deposit",
        "card_account": "Data_card",
        "loan_account": "Data_lending",
    },
    "ONLINEBANKING": {
        "online_txn": "Data_MyVIB_Transaction",
        "online_activity": "Data_MyVIB_Activity",
    },
}

# Landing folder → raw table name, in extract order.
RAW_TABLES = {
    "Data_customer": "base_customer",
    "Data_deposit": "base_deposit",
    "Data_card": "base_card",
    "Data_lending": "base_lending",
    "Data_MyVIB_Transaction": "base_transaction",
    "Data_MyVIB_Activity": "base_activity",
}

# The same mapping keyed by the source table name.
SOURCE_TO_RAW = {
    table: RAW_TABLES[folder]
    for tables in SOURCE_SYSTEMS.values()
    for table, folder in tables.items()
}

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": "\\", "quote": '"'}

# Rows per landing file, each of which one task reads back.
MAX_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class SourceTable:
    system: str
    table: str
    folder: str


def discover_tables(systems: dict[str, dict[str, str]] = SOURCE_SYSTEMS) -> list[SourceTable]:
    """List the tables of every source system, in system order."""
    return [
        SourceTable(system, table, folder)
        for system, tables in systems.items()
        for table, folder in tables.items()
    ]


def find_tables(spark: SparkSession, databases: dict[str, str]) -> list[SourceTable]:
    """List the tables that each source system has now.

    ``databases`` maps a system to its catalog database: one of this session,
    or a schema of a JDBC catalog (``catalog.schema``). A table lands in a
    folder of its own name, known ones in their usual spelling.
    """
    usual = {folder.lower(): folder for folder in RAW_TABLES}
    return [
        SourceTable(system, row["tableName"], usual.get(row["tableName"].lower(), row["tableName"]))
        for system, database in databases.items()
        for row in spark.sql(f"SHOW TABLES IN {database}").orderBy("tableName").collect()
        if not row["isTemporary"]
    ]


def jdbc_reader(url: str, properties: dict[str, str] | None = None, *,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, partitions: int = 1) -> Callable[[SparkSession, SourceTable], DataFrame]:
    """Reader of source tables over JDBC; a numeric column splits the read."""

    def read(spark: SparkSession, src: SourceTable) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", src.table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", partitions)
            )
        return reader.load()

    return read


def parquet_reader(folder: str) -> Callable[[SparkSession, SourceTable], DataFrame]:
    """Reader of source tables kept as ``<folder>/<table>.parquet``."""

    def read(spark: SparkSession, src: SourceTable) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{src.table}.parquet")

    return read


def to_landing_text(df: DataFrame) -> DataFrame:
    """Every column as text, as a CSV extract holds it."""
    return df.select([df[c].cast("string").alias(c) for c in df.columns])


def csv_line(df: DataFrame) -> Column:
    """A row of text columns as a CSV line: values quoted, NULL an empty field without quotes.

    A lone column's NULL is quoted too, since readers skip empty lines.
    """
    def field(name: str) -> Column:
        escaped = F.regexp_replace(df[name], r'(["\\])', r"\\$1")
        return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit("" if len(df.columns) > 1 else '""'))

    return F.concat_ws(",", *map(field, df.columns))


def _with_headers(header: str, every: int):
    """Put the header before each run of ``every`` lines, so that each file starts with it."""
    def add(batches):
        room = 0
        for batch in batches:
            while batch.num_rows:
                if not room:
                    yield pa.RecordBatch.from_pydict({"value": [header]}, schema=batch.schema)
                    room = every
                yield batch.slice(0, room)
                taken = min(room, batch.num_rows)
                room, batch = room - taken, batch.slice(taken)
    return add


def write_landing(df: DataFrame, wh: Warehouse, system: str, folder: str, file_rows: int = MAX_FILE_ROWS) -> int:
    """Replace ``landing/<system>/<folder>`` with quoted CSV; return rows written.

    Spark's CSV writer quotes either every field, NULL included, or only those
    that need it, so the lines are written as text. The files get their
    ``.csv`` names once all are written: readers never see half an extract.
    """
    obs = Observation(f"landing_{folder}")
    path = wh.path("landing", f"{system}/{folder}")
    text = to_landing_text(df)
    names = df.sparkSession.range(1).select([F.lit(c).alias(f"c{i}") for i, c in enumerate(df.columns)])
    header = names.select(csv_line(names)).first()[0]
    (
        text.select(csv_line(text).alias("value"))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .mapInArrow(_with_headers(header, file_rows), "value string")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", file_rows + 1)
        .text(path)
    )
    rows = int(obs.get["rows"])
    if rows:
        wh.change_extension(path, ".txt", ".csv")
    else:
        text.limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return rows


def extract_to_landing(spark: SparkSession, reader, wh: Warehouse, systems=SOURCE_SYSTEMS) -> DataFrame:
    """Full copy of every declared source table into landing; one report row per table."""
    return land_tables(spark, reader, wh, discover_tables(systems))


def land_tables(spark: SparkSession, reader, wh: Warehouse, sources: list[SourceTable]) -> DataFrame:
    """Copy tables into landing as concurrent jobs; rows written per table."""
    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        counts = list(pool.map(lambda src: write_landing(reader(spark, src), wh, src.system, src.folder), sources))
    rows = [(src.system, src.folder, n) for src, n in zip(sources, counts)]
    return spark.createDataFrame(rows, "source_system string, folder string, rows bigint")


def read_landing(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame | None:
    """All ``*.csv`` files under ``path`` as one all-text table; None if there are none.

    Quoted values may hold line breaks, so each file is read by one task; the
    landing writer keeps files small enough for that. Extracts known to hold
    no line breaks can be split further with ``multiline=False``.
    """
    try:
        df = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true" if multiline else "false")
            .option("inferSchema", "false")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
        if not df.columns:
            return None
        return df
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise


def to_raw(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Landed text to raw text, every column in one projection.

    A value that is NULL or exactly an NA token (before trimming) becomes
    NULL; anything else loses leading and trailing white space, so white
    space alone becomes empty text.
    """
    return df.select([raw_text(df[c].cast("string"), tokens).alias(c) for c in df.columns])


def landing_to_raw(spark: SparkSession, wh: Warehouse, folders: dict[str, str] | None = None) -> DataFrame:
    """Convert each landing folder into ``raw/<table>``; one report row per table.

    ``folders`` maps a landing path to its raw table name; by default every
    source folder of this warehouse's landing zone, in extract order. A
    folder without CSV files is skipped. Each table is overwritten, so a
    retry after a stop rewrites the same tables.
    """
    if folders is None:
        folders = {
            wh.path("landing", f"{src.system}/{src.folder}"): RAW_TABLES[src.folder]
            for src in discover_tables()
        }
    landed = {table: read_landing(spark, path) for path, table in folders.items()}
    todo = [(table, df) for table, df in landed.items() if df is not None]
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        counts = list(pool.map(lambda item: wh.publish(to_raw(item[1]), "raw", item[0])[1], todo))
    rows = [(table, n) for (table, _), n in zip(todo, counts)]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def raw_from_tables(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                    tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Raw tables straight from source tables already landed as Parquet.

    The same conversion as ``landing_to_raw`` without the CSV round trip.
    With ``wh`` each raw table is published to the raw zone and read back.
    """
    out = {}
    for source, raw_name in SOURCE_TO_RAW.items():
        if tables is not None and source not in tables:
            continue
        df = to_raw(spark.read.parquet(f"{folder.rstrip('/')}/{source}.parquet"))
        if wh is not None:
            df, _ = wh.publish(df, "raw", raw_name)
        out[raw_name] = df
    return out
