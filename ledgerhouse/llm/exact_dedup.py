"""Exact duplicates by minimal perfect hashing over known digests.

The history of a corpus is kept as an index over its distinct text digests. Digests are dealt into small buckets, and
each bucket has a seed under which its n digests hash to the n slots 0..n-1 without a collision, so the slots of all
buckets together form a minimal perfect hash: no empty slots, no chains. A slot holds the full digest, how many rows
had it, and the locator (document id and row number) of the row that stays. A perfect hash gives a slot to digests
that it was never built for as well, so a lookup counts only if the slot's digest equals the one looked up, byte by
byte. New documents are looked up: members join the group of their slot, and only the others are grouped among themselves.
"""

from __future__ import annotations

import struct

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PER_BUCKET = 2
SLOTS = "array<struct<digest: binary, winner: struct<doc_id: bigint, row: bigint>, rows: bigint>>"


def digests(docs: DataFrame, history: Column | None = None) -> DataFrame:
    """doc_id, row, digest and history: SHA-256 of each text in UTF-8 after lower-casing A-Z; null counts as empty.

    The row number tells rows with the same document id apart; history says whether the given condition holds.
    """
    history = F.lit(False) if history is None else F.coalesce(history, F.lit(False))
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), history.alias("history"))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("rows"))


def _seed(digests: list[bytes]) -> int:
    """The first seed that sends n digests to n different slots, hashed as Spark's xxhash64(seed, digest)."""
    n, seed = len(digests), 0
    while True:
        start = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
        taken = {_signed(xxhash.xxh64_intdigest(d, start)) % n for d in digests}
        if len(taken) == n:
            return seed
        seed += 1


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def build_index(known: DataFrame, buckets: int) -> DataFrame:
    """bucket, seed and slots of the perfect hash over distinct digests (digest, winner, rows)."""
    def place(batches):
        for batch in batches:
            found = [_seed(list(x)) for x in batch["digests"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["bucket"], pa.array(found, pa.int64())], ["bucket", "seed"])

    dealt = known.groupBy(_bucket("digest", buckets).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("digest", "winner", "rows"))).alias("slots"))
    dealt = stage(dealt, "digest-buckets")
    seeds = dealt.select("bucket", F.col("slots.digest").alias("digests")).mapInArrow(place, "bucket long, seed long")
    slots = F.transform(F.sequence(F.lit(0), F.size("slots") - 1), lambda i: F.filter(
        "slots", lambda x: _slot(F.col("seed"), x["digest"], F.size("slots")) == i)[0])
    return dealt.join(seeds, "bucket").select("bucket", "seed", slots.alias("slots"))


def _bucket(digest: str, buckets: int):
    return F.pmod(F.xxhash64(digest), F.lit(buckets))


def _slot(seed, digest, size):
    return F.pmod(F.xxhash64(seed, digest), size.cast("long")).cast("int")


def look_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """The rows with their slot in the index as column known, null where the digest isn't a member."""
    at = rows.withColumn("bucket", _bucket("digest", buckets)).join(index, "bucket", "left")
    slot = F.when(F.col("slots").isNotNull(), F.get("slots", _slot(F.col("seed"), F.col("digest"), F.size("slots"))))
    at = at.withColumn("slot", slot)
    return at.select(*rows.columns, F.when(F.col("slot.digest") == F.col("digest"), F.col("slot")).alias("known"))


def add_copies(index: DataFrame, copies: DataFrame, buckets: int) -> DataFrame:
    """The index after further copies (digest, winner, rows) of its members; every digest keeps its slot."""
    more = copies.groupBy(_bucket("digest", buckets).alias("bucket")).agg(
        F.collect_list(F.struct("digest", "winner", "rows")).alias("more"))

    def merged(slot: Column, copy: Column) -> Column:
        both = F.struct(slot["digest"].alias("digest"), F.greatest(slot["winner"], copy["winner"]).alias("winner"),
                        (slot["rows"] + copy["rows"]).alias("rows"))
        return F.when(slot["digest"] == copy["digest"], both).otherwise(slot)

    slots = F.transform("slots", lambda slot: F.aggregate("more", slot, merged))
    return index.join(more, "bucket", "left").select(
        "bucket", "seed", F.when(F.col("more").isNull(), F.col("slots")).otherwise(slots).alias("slots"))


def older_half(docs: DataFrame) -> Column:
    """Whether a document's id lies in the lower half of the range of ids."""
    first, last = docs.agg(F.min(F.col("doc_id").cast("long")), F.max(F.col("doc_id").cast("long"))).first()
    return F.col("doc_id") <= F.lit(None if first is None else (first + last) // 2)


def exact_duplicates(docs: DataFrame, history: Column | None = None) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z only; null counts as empty. Of equal texts the row
    with the largest document id stays; null ids come last, and of rows with the same id exactly one stays. An empty
    table gives an empty result. Extra columns are ignored.

    ``history`` is a condition on ``docs`` that holds for the documents of earlier batches, by default the lower half of
    the ids. It decides which way a document takes, never the result: the index covers every distinct digest of the
    history, the other documents are looked up in it, and those it doesn't hold are grouped separately. Large groups are
    summed before they are shuffled, and the lookup is a plain join whose skewed partitions Spark splits.
    """
    rows = stage(digests(docs, older_half(docs) if history is None else history), "digests")
    old, new = rows.where("history").drop("history"), rows.where("not history").drop("history")
    known = stage(_grouped(old), "known-digests")
    buckets = known.count() // PER_BUCKET + 1
    index = stage(build_index(known, buckets), "digest-index")
    found = stage(look_up(new, index, buckets).select(*new.columns, F.col("known").isNotNull().alias("member")), "digest-lookups")
    repeats, others = found.where("member").drop("member"), found.where("not member").drop("member")
    index = stage(add_copies(index, _grouped(repeats), buckets), "digest-index")
    members = look_up(old.unionByName(repeats), index, buckets).select("doc_id", "row", "digest", "known.winner", "known.rows")
    others = others.join(_grouped(others), "digest").select("doc_id", "row", "digest", "winner", "rows")
    return members.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("winner.row") == F.col("row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
