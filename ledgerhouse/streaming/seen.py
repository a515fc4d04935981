"""What event streams have seen, kept in Spark's state store.

What a stream has brought so far is remembered by event key, so a micro-batch looks up only its own events and reads no
stored table. The state is part of the stream's checkpoint: a restart resumes it as the last finished batch left it.
Aggregations and joins of Structured Streaming keep it, so no event costs a call into Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which may outgrow memory."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def new_members(stream: DataFrame, key: str, members: dict[str, str | None], values: dict[str, Column],
                known: DataFrame) -> DataFrame:
    """One row per key and member value that no earlier batch of a stream had: key, kind, member and ``values``.

    ``members`` maps each kind of member to its text column; None stands for the key itself, and a row whose column is
    NULL has no such member. ``values`` are aggregates over the rows of the group, which may use ``kind``; as the group
    is new, these are all rows of the batch. ``known`` is a stream of keys and members from before the first batch. It
    must end with that batch. The result needs the output mode ``update``.
    """
    long_ago = F.timestamp_seconds(F.lit(0))
    rows = stream.withColumn("_arrived", F.current_timestamp()).unionByName(
        known.withColumn("_arrived", long_ago), allowMissingColumns=True)
    kinds = [F.struct(F.lit(kind).alias("kind"), (F.col(column) if column else F.lit("")).alias("member"))
             for kind, column in members.items()]
    groups = rows.select("*", F.inline(F.array(*kinds))).where(F.col("member").isNotNull()).groupBy(key, "kind", "member")
    totals = groups.agg(F.min("_arrived").alias("_first"), *[value.alias(name) for name, value in values.items()])
    # Spark gives all rows of a batch the same current time, also when the batch is run again.
    return totals.where(F.col("_first") == F.current_timestamp()).drop("_first")


def linked_deliveries(stream: DataFrame) -> DataFrame:
    """Every counted delivery of an event once for each customer the event is linked to, whichever arrived first.

    ``stream`` has activity_hk, customer_hk, activity_date (NULL: the delivery doesn't count) and is_named.
    """
    links = stream.select("activity_hk", "customer_hk").dropDuplicates()
    counted = stream.where(F.col("activity_date").isNotNull()).select("activity_hk", "activity_date", "is_named")
    return counted.join(links, "activity_hk")
