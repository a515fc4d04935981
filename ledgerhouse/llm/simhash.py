"""Near-duplicates by SimHash, with fingerprints matched through their per-segment bit counts.

A 64-bit fingerprint is cut into 32 segments of 2 bits and mapped to the vector of their bit counts. Flipping one bit
moves the vector by one step, so the Manhattan distance of two vectors is a lower bound of the fingerprints' bit
distance. Two vectors at most two steps apart both lie within one step of a common grid point: each fingerprint enters
its own point and the 64 next to it, and only those that meet another at some point can have a partner. (Longer
segments have fewer neighbours, but then unrelated fingerprints meet as well, and ever more often as a corpus grows.)

The survivors are verified exactly, and without listing pairs: two fingerprints differ in at most two bits if and
only if some value is at most one bit away from both. All fingerprints around such a value are linked to the smallest
of them, which keeps a group of thousands of near copies linear in its size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.common import stage
from ledgerhouse.llm.components import connected_components

SEGMENTS = 32
SPLIT = str.maketrans("\t\n\v\f\r", "     ")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Shingles whose hashes are counted at a time, so that a long text needs no more memory than a short one.
STEP = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """Bit i is 1 if it is set in over half of the XXH64 hashes of the text's word shingles; no words: 0."""
    if not text:
        return 0
    text = text.lower() if text.isascii() else text.translate(UPPER)
    found = [w for w in text.translate(SPLIT).split(" ") if w]
    if not found:
        return 0
    if len(found) < words:
        found, words = [" ".join(found)], 1
    count, ones = len(found) - words + 1, np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, map(" ".join, zip(*(found[i:] for i in range(words)))), repeat(42))
    for start in range(0, count, STEP):
        part = np.fromiter(hashes, "<u8", min(STEP, count - start))
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(values.view(np.int64))],
                                             ["doc_id", "text_hash", "value"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, value long")


def grid_point(value: str = "value"):
    """The bit counts of a fingerprint's 32 segments, 2 bits for each."""
    odd = F.lit(0x5555555555555555)
    even, high = F.col(value).bitwiseAND(odd), F.shiftrightunsigned(value, 1).bitwiseAND(odd)
    return even.bitwiseXOR(high).bitwiseOR(F.shiftleft(even.bitwiseAND(high), 1))


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def _each(numbers: list[int]):
    return F.explode(F.array(*(F.lit(n).cast("long") for n in numbers)))


def links(values: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all fingerprints at most two bits apart into the same components; values are distinct."""
    # Modulo 4, a count c has the neighbours c ^ 1 and c ^ 3.
    steps = [0, *(_signed(x << 2 * i) for i in range(SEGMENTS) for x in (1, 3))]
    entries = values.select("value", grid_point().alias("own"), _each(steps).alias("step"))
    entries = entries.select("value", F.col("own").bitwiseXOR(F.col("step")).alias("point"))
    # A window sends the entries through one shuffle; counting them and joining the counts back would take two.
    entries = entries.withColumn("met", F.count("*").over(Window.partitionBy("point")))
    close = stage(entries.where("met > 1").select("value").distinct(), "simhash-candidates")
    around = close.select("value", _each([0, *(_signed(1 << i) for i in range(64))]).alias("flip"))
    around = around.select("value", F.col("value").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("value").alias("a"), F.max("value").alias("most")).where("a <> most")
    return around.join(least, "middle").where("value <> a").select("a", F.col("value").alias("b")).distinct()


def _components(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """doc_id, text_hash, value and root (a fingerprint that stands for the component) of every row."""
    if bits != 2:
        raise ValueError("fingerprints are matched at two bits or fewer")
    rows = stage(fingerprints(docs, words), "fingerprints")
    values = rows.select("value").distinct()
    labels = stage(connected_components(links(values)), "simhash-labels")
    return rows.join(labels, rows["value"] == labels["node"], "left").select(
        "doc_id", "text_hash", "value", F.coalesce("root", "value").alias("root"))


def simhash_components(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in two bits or fewer; component_id is the smallest document id
    that can be reached over links, the document's own included. Texts are lower-cased (A-Z only) and split at blanks
    and the control characters tab to carriage return; repeated shingles count each time. Texts without words, null
    ones included, have fingerprint zero, which is linked like any other. A component's id is null only if all ids in
    it are. Extra columns are ignored; an empty table gives an empty result.
    """
    rows = _components(docs, words, bits)
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("root", "_root")
    return rows.join(least, F.col("root") == F.col("_root")).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """The input's rows without near copies: of each component, one row with the smallest document id stays.

    Null ids come after all others. Columns are those of the input.
    """
    rows = _components(docs, words, bits)
    # A null id as the first field would be the minimum, so whether it is null comes before it.
    one = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one"))
    one = one.select(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_hash")).distinct()
    # The input's columns travel as one, so that none can clash with those added here.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"),
                        F.col("doc_id").cast("long").alias("id"))
    kept = keyed.join(one, (F.col("text_hash") == F.col("_hash")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return kept.dropDuplicates(["text_hash", "id"]).select("row.*")
