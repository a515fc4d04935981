"""Token counts of documents without token ids.

Documents are split into pre-tokens, and blocks of documents keep how often each document has each of them. The
tokenizer then counts the pieces of every distinct pre-token once for the whole corpus. Blocks ask for their pre-tokens
in packed messages, one per range of pre-tokens, and join the answers to their documents' frequencies.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import MESSAGE, block_count, messages, pack, split, stage, unpack
from ledgerhouse.llm.pretokens import BEYOND_LATIN, WORD_PIECES, load_tokenizer, split_special

SPECIAL = re.compile(r"<\|startoftext\|>|<\|endoftext\|>")
BLOCK_BYTES = 8_000_000
#: So many tasks at least measure pre-tokens.
LEAST_PARTS = 32
#: Blocks whose pre-tokens fit one task, once equal ones are counted as one.
BLOCKS_A_PART = 32


def pre_tokens(text: str) -> tuple[int, list[str]]:
    """Special strings in the text, which are one token each, and its pre-tokens.

    A word with characters beyond Latin is kept as one pre-token; the tokenizer splits it further.
    """
    if "<|" in text and SPECIAL.search(text):
        parts = list(split_special(text, SPECIAL))
        found = [pre_tokens(part)[1] for part, special in parts if not special]
        return sum(special for _, special in parts), [piece for pieces in found for piece in pieces]
    if not BEYOND_LATIN.search(text):
        return 0, WORD_PIECES.findall(text.lower())
    words = re.split("[ \t\r\n]+", text)
    far = [word for word in words if not word.isascii() and BEYOND_LATIN.search(word)]
    near = " ".join(word for word in words if word.isascii() or not BEYOND_LATIN.search(word))
    return 0, far + WORD_PIECES.findall(near.lower())


def _count_block(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    numbers = defaultdict(lambda: len(numbers))
    special, found = [], []
    for text in batch["text"].to_pylist():
        known, pieces = pre_tokens(text)
        special.append(known)
        found.append(np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)))
    places = np.repeat(np.arange(len(found)), [len(f) for f in found])
    keys, counts = np.unique(places * max(1, len(numbers)) + np.concatenate(found), return_counts=True)
    place, number = np.divmod(keys, max(1, len(numbers)))
    return {"pieces": pa.array([pack(np.frombuffer("\n".join(numbers).encode(), np.uint8))]),
            "frequencies": pa.array([pack(np.array(special, np.int64), place.astype(np.int32), number.astype(np.int32),
                                          counts.astype(np.int32))])}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than limit tokens).

    Counts are those of the tokenizer file at tokenizer_path (lower-casing, white space dropped) without begin or end
    tokens, truncation or padding. Its special strings count as one token each where a text holds them. A null text
    counts as empty; null and repeated ids are kept as they are; extra columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        from pyspark import TaskContext

        # A block's number is unique in the table that is written once.
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            rows = max(1, int(whole.num_rows * BLOCK_BYTES / max(1, whole["text"].nbytes)))
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()), "ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "bytes": pa.array([batch["n_bytes"].to_pylist()], pa.list_(pa.int64())), **_count_block(batch)})
                block += 1

    def ask(batches):
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["pieces"].to_pylist()):
                pieces, order, starts = _dealt(data, parts)
                yield from messages([
                    (int(part), block, pack(np.frombuffer(b"\n".join(pieces[i] for i in order[starts[part]:starts[part + 1]]), np.uint8)))
                    for part in np.flatnonzero(np.diff(starts))]).to_batches()

    def measure(table: pa.Table) -> pa.Table:
        asked = [unpack(data, np.uint8)[0].tobytes().decode().split("\n") for data in table["data"].to_pylist()]
        distinct = list({piece for pieces in asked for piece in pieces})
        tokenizer, sizes = load_tokenizer(data.value), {}
        for start in range(0, len(distinct), 10_000):
            some = distinct[start:start + 10_000]
            sizes.update(zip(some, (len(e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        return messages([(part, block, pack(np.array([sizes[piece] for piece in pieces], np.int32)))
                         for part, block, pieces in zip(table["part"].to_pylist(), table["block"].to_pylist(), asked)])

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        totals, place, number, times = unpack(row["frequencies"], np.int64, np.int32, np.int32, np.int32)
        pieces, order, starts = _dealt(row["pieces"], parts)
        sizes = np.zeros(max(1, len(pieces)), np.int64)
        for part, data in zip(answers["part"].to_pylist(), answers["data"].to_pylist()):
            sizes[order[starts[part]:starts[part + 1]]] = unpack(data, np.int32)[0]
        totals = totals + np.bincount(place, times * sizes[number], len(totals)).astype(np.int64)
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array(row["bytes"], pa.int64()), pa.array(totals)],
                        ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    parts = max(LEAST_PARTS, block_count(docs, BLOCK_BYTES * BLOCKS_A_PART))
    blocks = stage(rows.mapInArrow(count, "block long, ids array<long>, bytes array<long>, pieces binary, frequencies binary"),
                   "pre-tokens")
    answers = blocks.select("block", "pieces").mapInArrow(ask, MESSAGE).groupBy("part").applyInArrow(measure, MESSAGE)
    counted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _dealt(data: bytes, parts: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A block's pre-tokens, and their order and first places by the part that measures them."""
    text = unpack(data, np.uint8)[0].tobytes()
    pieces = text.split(b"\n") if text else []
    return pieces, *split(np.fromiter((zlib.crc32(piece) % parts for piece in pieces), np.int64, len(pieces)), parts)
