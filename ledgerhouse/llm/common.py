"""Helpers shared by the corpus operators: staged tables, document blocks and packed messages.

Several operators ask one question about very many small pieces of text ("does another document hold this?").
Sending every piece through a shuffle as a row of its own would cost many times the size of the corpus. Instead the
documents are dealt into blocks of bounded size, each block sends the distinct pieces it holds as packed arrays, one
message per range of keys, and gets its answers back the same way. A piece that a third of all documents share then
costs one entry per block, not one row per document.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.sources.warehouse import checkpoint_dir

MESSAGE = "part long, block long, data binary"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor depend on executors that held its parts.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Number of blocks that hold about block_bytes of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // block_bytes) + 1


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id, text and the block of each document; a document's block depends on its content alone."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )


def block_rows(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Document ids and texts of a block in ascending order; a null id sorts first, as the smallest long."""
    ids = table["doc_id"].to_pylist()
    texts = table["text"].to_pylist()
    ids = [-(2**63) if i is None else i for i in ids]
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return np.array([ids[i] for i in order], np.int64), [texts[i] for i in order]


def nullable_ids(ids: np.ndarray) -> pa.Array:
    """The ids as Spark gets them back, with the stand-in for null undone."""
    return pa.array(ids, pa.int64(), mask=ids == -(2**63))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed message."""
    arrays = [np.ascontiguousarray(a) for a in arrays]
    head = np.array([a.nbytes for a in arrays], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(b"".join([head.tobytes(), *(a.tobytes() for a in arrays)]))


def unpack(data: bytes, *types: type) -> list[np.ndarray]:
    """The arrays of a message, whose element types the reader knows."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    sizes = np.frombuffer(raw, np.int64, len(types))
    at = np.concatenate([[0], np.cumsum(sizes)]) + 8 * len(types)
    return [np.frombuffer(raw[at[i]:at[i + 1]], t) for i, t in enumerate(types)]


def messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    part, block, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int64()), "block": pa.array(block, pa.int64()),
                     "data": pa.array(data, pa.binary())})


def split(parts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal parts together (stable), and where each of count parts begins in it."""
    parts = parts.astype(np.int64)
    order = np.argsort(parts, kind="stable")
    return order, np.searchsorted(parts[order], np.arange(count + 1))


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    if not len(sorted_keys):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
