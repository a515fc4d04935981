"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its source's repetition rate: the
source's target share of the output divided by its share of the input. The draw inverts the distribution at a uniform
number hashed from the document and a seed, so it needs no random state and comes out the same when a task is
repeated. All copies are then put into a global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import stage

#: More sources than this are joined by shuffling instead of broadcasting.
BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     size: float = 1.0) -> DataFrame:
    """source and rate: how often each source's documents should appear, on average.

    Shares are of text bytes. Given weights are relative and sources without one get none of the output; without
    weights a source's target is its size to the power of temperature. size is the output's size as a multiple of the
    input's.
    """
    total = docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("bytes"))
    total = total.withColumn("bytes", F.greatest(F.coalesce("bytes", F.lit(0)), F.lit(1)).cast("double"))
    if weights is None:
        target = F.pow("bytes", F.lit(float(temperature)))
    else:
        listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map()
        target = F.coalesce(F.try_element_at(listed, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    total = stage(total.withColumn("target", target), "source-sizes")
    sums = total.agg(F.sum("bytes").alias("all_bytes"), F.sum("target").alias("all_targets"))
    rate = F.col("target") / F.col("all_targets") * F.col("all_bytes") / F.col("bytes") * F.lit(float(size))
    return total.join(F.broadcast(sums)).select("source", F.when(F.col("target") > 0, rate).otherwise(0.0).alias("rate"))


def cumulative(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... up to where it is 1 to double precision.

    Terms are built from their logarithms, so a high rate doesn't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state, k):
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0,
                seed: int = 42) -> DataFrame:
    """The input's columns and _copy (1, 2, ...), one row per copy, in a global random order.

    A null source is a source of its own (weights list it as the empty string). Documents with equal ids and texts
    draw the same count. Null and empty texts take part, at their source's rate. An empty table gives an empty result.
    Only the columns doc_id, text and source are looked at; a column named _copy in the input is replaced.
    """
    rates = stage(repetition_rates(docs, weights, temperature, size)
                  .select(F.col("source").alias("_source"), cumulative(F.col("rate")).alias("_steps")), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The input's columns travel as one, so that none can clash with those added here.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "_copy"]).alias("row"))
    key = (F.col("row.doc_id"), F.col("row.text"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / F.lit(float(2**53))
    drawn = rows.withColumn("uniform", uniform).join(rates, F.col("row.source").eqNullSafe(F.col("_source")))
    count = F.size(F.filter("_steps", lambda step: step < F.col("uniform")))
    copies = drawn.withColumn("count", count).where(F.col("count") > 0)
    copies = copies.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    return copies.orderBy(F.xxhash64(F.lit(seed + 1), *key, "copy")).select("row.*", F.col("copy").alias("_copy"))
