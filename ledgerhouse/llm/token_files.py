"""Token ids as Parquet files, and selective reads of them.

A row holds one document: its id, the file's part number, where its ids begin within the part, their number, and the
ids as a list column. Rows are in ascending order of document id. The ids are dictionary-encoded (at most 50,257
different values fit one dictionary page) and fall back to delta encoding in format version 2; row groups are kept to
a set size, and page indexes let a reader that asks for a few documents, or for the counts only, skip the rest.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.common import block_count
from ledgerhouse.llm.pretokens import id_encoder
from ledgerhouse.sources.warehouse import checkpoint_dir

END_ID = 2
PART_BYTES = 16_000_000
BATCH_IDS = 4_000_000
SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      in_order: bool = True) -> None:
    """Encode every whole text and write the ids, each document's followed by end_id, in order of document id.

    With in_order=False the rows stay as they lie, which suits a corpus that was shuffled on purpose.

    A null text gives the end id alone; null ids come first; rows with the same id are ordered by their text. An
    empty table gives files without rows. Texts are sorted before they are encoded, as ids take more room.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        from pyspark import TaskContext

        part, offset = TaskContext.get().partitionId(), 0
        ids_of, end = id_encoder(data.value), np.array([end_id], np.int32)
        for batch in batches:
            done, encoded, size = 0, [], 0
            for text in batch["text"].to_pylist():
                encoded += (ids_of(text), end)
                size += len(encoded[-2]) + 1
                if size >= BATCH_IDS or done + len(encoded) // 2 == batch.num_rows:
                    counts = np.array([len(x) + 1 for x in encoded[::2]], np.int64)
                    ends = np.cumsum(counts)
                    ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                   pa.array(np.concatenate(encoded), pa.int32()))
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].slice(done, len(counts)), pa.array(np.full(len(counts), part), pa.int32()),
                        pa.array(offset + ends - counts), pa.array(counts), ids],
                        ["doc_id", "part", "offset", "n_tokens", "ids"])
                    offset += int(ends[-1])
                    done, encoded, size = done + len(counts), [], 0

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if in_order:
        rows = rows.repartitionByRange(block_count(docs, PART_BYTES), "doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored rows, or those of document ids first to last; row groups and pages outside the range are skipped."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """part and base: the number of ids in all parts before it. One row per file; reads counts only."""
    totals = read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))


def token_layout(docs: DataFrame, tokenizer_path: str, path: str | None = None, in_order: bool = True) -> DataFrame:
    """Write the corpus as token files and describe them as read back.

    One row per document: doc_id, start (ids of all documents before it in the files), n_tokens (with the end id), and ids_crc32,
    the CRC-32 of its ids as little-endian unsigned 32-bit integers. Without a path the files go to a new folder
    under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or f"{checkpoint_dir(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_path, in_order=in_order)

    def checksum(batches):
        for batch in batches:
            lists = batch["ids"]
            at, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "part", "offset", "n_tokens")),
                                              pa.array(sums, pa.int64())],
                                             ["doc_id", "part", "offset", "n_tokens", "ids_crc32"])

    read = read_tokens(spark, path).mapInArrow(
        checksum, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")
    return read.join(part_starts(spark, path), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
