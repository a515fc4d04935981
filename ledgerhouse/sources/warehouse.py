"""Where published tables live, and how they are published.

A warehouse is a folder of zones (``landing``, ``raw``, ``curated``, ``mart``,
``prepared``), each holding one Parquet directory per table. The folder must
be shared by the whole cluster. It is taken, in this order, from the
``root`` argument, the session setting ``spark.ledgerhouse.warehouse.dir``,
or a ``ledgerhouse`` folder under the session's ``spark.checkpoint.dir``.
A local-mode session with neither setting gets a fresh checkpoint folder of
its own, as a test session would; a cluster session without one is refused,
since a machine-local folder would not be visible to the executors.

Tables are also registered in the session catalog as ``<zone>.<name>``
(an external Parquet table), so SQL users can query them by name. A name that
the catalog already has for a table stored elsewhere is left alone: the new
table is then plain Parquet, read by its path.

A table may be published bucketed by one column (the vault tables are, by
their entity hash key). Tables bucketed alike on a join key are joined
without a shuffle of either side, and an incremental load's anti join on
stored hashes shuffles only the new rows. A new table gets the session
setting ``spark.ledgerhouse.buckets`` buckets, or as many as the session's
shuffle partitions, which a cluster sizes to its data; an append keeps the
stored table's count. Bucketing needs the catalog, so an unregistered
warehouse writes plain Parquet.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Hash keys are hex text, which Zstandard halves and Spark's default for Parquet stores as it is. Its lowest level
# packs such text best, and the second format keeps the lengths of values apart from them.
PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1", "parquet.writer.version": "v2"}

WAREHOUSE_SETTING = "spark.ledgerhouse.warehouse.dir"
BUCKETS_SETTING = "spark.ledgerhouse.buckets"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster needs a shared folder for "
            "checkpoints and published tables"
        )
    value = tempfile.mkdtemp(prefix="ledgerhouse-checkpoint-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because the path is missing or holds no data files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Warehouse:
    """Zones of published Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True, prefix: str = ""):
        self.spark = spark
        if root is None:
            root = spark.conf.get(WAREHOUSE_SETTING, None)
        if not root:
            root = f"{checkpoint_dir(spark)}/ledgerhouse"
        self.root = root.rstrip("/")
        self.register = register
        self.prefix = prefix

    def database(self, zone: str) -> str:
        """The catalog database of a zone; a prefix keeps several builds apart."""
        return f"{self.prefix}{zone}"

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def scratch(self, label: str) -> str:
        """A fresh folder under the warehouse for one run's staged data."""
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"

    def table_name(self, zone: str, name: str) -> str:
        return f"`{self.database(zone)}`.`{name}`"

    def buckets(self, zone: str | None = None, name: str | None = None) -> int:
        """Bucket count of a stored table, else of a new one."""
        if zone and name and self._registered(zone, name) and (stored := self._stored_buckets(zone, name)):
            return stored
        value = self.spark.conf.get(BUCKETS_SETTING, None) or self.spark.conf.get("spark.sql.shuffle.partitions")
        return int(value)

    def _stored_buckets(self, zone: str, name: str) -> int | None:
        """Bucket count of a registered table; None if it has no buckets."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(zone, name)}").where(
            "col_name = 'Num Buckets'").collect()
        return int(rows[0]["data_type"]) if rows else None

    def _location(self, zone: str, name: str) -> str | None:
        """Where the catalog's table of this name is stored; None without one."""
        if not self.spark.catalog.tableExists(f"{self.database(zone)}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(zone, name)}").where(
            "col_name = 'Location'").collect()
        return self._qualified(rows[0]["data_type"]) if rows else ""

    def _qualified(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.makeQualified(hpath).toString()

    def _registered(self, zone: str, name: str) -> bool:
        return self.register and self._location(zone, name) == self._qualified(self.path(zone, name))

    def _free(self, zone: str, name: str) -> bool:
        """Whether the catalog name may be used: it isn't taken by a table stored elsewhere."""
        return self.register and self._location(zone, name) in (None, self._qualified(self.path(zone, name)))

    def unregister(self, zone: str) -> None:
        """Drop the catalog entries of this warehouse's tables in a zone; files and other tables stay."""
        if self.register and self.spark.catalog.databaseExists(self.database(zone)):
            for table in self.spark.catalog.listTables(self.database(zone)):
                if not table.isTemporary and self._registered(zone, table.name):
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(zone, table.name)}")

    def read(self, zone: str, name: str) -> DataFrame:
        """The table as stored; through the catalog when registered, so a
        bucketed table keeps its bucketing for the plans that read it."""
        if self._registered(zone, name):
            return self.spark.table(self.table_name(zone, name))
        return self.spark.read.parquet(self.path(zone, name))

    def exists(self, zone: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(zone, name)).schema
            return True
        except AnalysisException as error:
            if nothing_there(error):
                return False
            raise

    def _catalog(self, zone: str, name: str, path: str, bucket_by: str | None = None) -> None:
        if not self._free(zone, name):
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(zone)}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(zone, name)}")
        clustered = f" CLUSTERED BY (`{bucket_by}`) INTO {self.buckets()} BUCKETS" if bucket_by else ""
        self.spark.sql(
            f"CREATE TABLE {self.table_name(zone, name)} USING parquet{clustered} LOCATION '{path}'"
        )

    def publish(self, df: DataFrame, zone: str, name: str, mode: str = "overwrite",
                bucket_by: str | None = None, dealt: bool = False) -> tuple[DataFrame, int]:
        """Write ``df`` as ``<zone>/<name>`` and return the table and its row count.

        ``overwrite`` replaces exactly this table; ``append`` adds files to it.
        The row count is observed while writing, so the data is scanned once.
        With ``bucket_by`` (and a registered warehouse) the table is bucketed
        by that column; rows are first hash-partitioned into exactly one task
        per bucket, so each write adds one file per bucket; ``dealt`` says
        that they are already.
        """
        path = self.path(zone, name)
        obs = Observation(f"{zone}_{name}_{uuid.uuid4().hex[:8]}")
        rows_written = F.count(F.lit(1)).alias("rows")
        if bucket_by and mode == "append" and self._registered(zone, name) and not self._stored_buckets(zone, name):
            bucket_by = None  # a table stored without buckets stays so
        if bucket_by and self._free(zone, name):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(zone)}`")
            if mode == "append" and not self._registered(zone, name) and self.exists(zone, name):
                self._catalog(zone, name, path, bucket_by)
            n = self.buckets(zone, name) if mode == "append" else self.buckets()
            rows_by_bucket = df if dealt else df.repartition(n, bucket_by)
            (
                rows_by_bucket.observe(obs, rows_written).write.mode(mode).format("parquet")
                .options(**PARQUET).bucketBy(n, bucket_by)
                .option("path", path).saveAsTable(self.table_name(zone, name))
            )
            rows = int(obs.get["rows"])
            return self.read(zone, name), rows
        df.observe(obs, rows_written).write.mode(mode).options(**PARQUET).parquet(path)
        rows = int(obs.get["rows"])
        self._catalog(zone, name, path)
        return self.read(zone, name), rows

    def replace(self, df: DataFrame, zone: str, name: str, bucket_by: str | None = None) -> tuple[DataFrame, int]:
        """Overwrite ``<zone>/<name>`` with a result computed from the table itself.

        A plan cannot overwrite the folder it reads, so the result is first
        written to a staging folder of this run, then published from there;
        the staging folder is removed afterwards.
        """
        with self.staged(df, f"{zone}-{name}") as result:
            return self.publish(result, zone, name, bucket_by=bucket_by)

    @contextmanager
    def staged(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        """``df`` computed once into a staging folder of this run, for plans that read it several times.

        The folder is removed on leaving, so results must be written by then.
        """
        path = self.scratch(label)
        df.write.mode("errorifexists").options(**PARQUET).parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._remove_own(path)

    def complete(self, path: str) -> bool:
        """Whether a write to a folder has finished."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def _remove_own(self, path: str) -> None:
        """Delete a staging folder this object created in this run."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def change_extension(self, path: str, old: str, new: str) -> None:
        """Rename the data files just written to a folder."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("part-") and name.endswith(old):
                target = jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(old) + new)
                if not fs.rename(status.getPath(), target):
                    raise OSError(f"could not rename {status.getPath()} to {target}")

    def publish_view(self, df: DataFrame, zone: str, name: str) -> DataFrame:
        """Register ``df`` as a session view ``<zone>_<name>``; nothing is written."""
        df.createOrReplaceTempView(f"{zone}_{name}")
        return df


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
