"""Byte-level BPE encoding as a tree reduction, and decoding back to bytes.

A text is halved until its parts are short, the parts are encoded on their own, and neighbours are joined on the way
up. A part that ends inside a word may have other ids near the cut than the whole text has there. A join therefore
encodes a window around the cut again and widens it until both of its ends lie at firm places: places where every
text that holds these characters is split, whatever stands before or after. Ids outside the window can't change.

Joining is associative, so the tree may span tasks: long documents are cut into segments that different tasks encode,
and only the segments of such documents are shuffled.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging, as the published rank files of this vocabulary expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A firm place follows each match: white space after anything else, or a letter after a closing mark.
FIRM = re.compile("\\S(?=[ \t\r\n])|[.,;:!?。、，！？](?=[A-Za-zぁ-ゖァ-ヺ一-龥])")
LEAF_CHARS = 2048
SEGMENT_CHARS = 65_536
WINDOW_CHARS = 32
SLICE_BYTES = 8_000_000


@lru_cache(maxsize=2)
def load_encoder(ranks: bytes):
    """The encoder of a rank file's content, kept for the life of the Python worker."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_text(text: str, encode, leaf: int = LEAF_CHARS) -> list[int]:
    """The ids of a text; encode gives those of a short one."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join(left, encode_text(left, encode, leaf), right, encode_text(right, encode, leaf), encode)


def join(left: str, left_ids: list[int], right: str, right_ids: list[int], encode) -> list[int]:
    """The ids of left + right from the ids of both."""
    width = WINDOW_CHARS
    while True:
        before, after = left[-width:], right[:width]
        start = max((m.end() for m in FIRM.finditer(before)), default=None)
        end = FIRM.search(after)
        if (start is not None or width >= len(left)) and (end or width >= len(right)):
            break
        width *= 2
    before, after = before[start or 0:], after[:end.end()] if end else after
    kept = len(left_ids) - len(encode(before))
    return left_ids[:kept] + encode(before + after) + right_ids[len(encode(after)):]


def join_all(parts: list[tuple[str, list[int]]], encode) -> tuple[str, list[int]]:
    """One text and its ids from neighbouring parts, joined pair by pair up a tree."""
    while len(parts) > 1:
        pairs = [(a + b, join(a, x, b, y, encode)) for (a, x), (b, y) in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(parts) - len(parts) % 2:]
    return parts[0]


def decode_ids(ids: list[int], decode, leaf: int = LEAF_CHARS) -> bytes:
    """The bytes of a list of ids: those of its halves, one after the other."""
    if len(ids) <= leaf:
        return decode(ids)
    middle = len(ids) // 2
    return decode_ids(ids[:middle], decode, leaf) + decode_ids(ids[middle:], decode, leaf)


def slices(batches, column: str, size: int = SLICE_BYTES):
    """The batches cut so that a slice holds about size bytes of the column, or one row if that is larger."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(1, batch[column].nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode_documents(docs: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """doc_id and ids (array<int>) of every row's whole text, without special tokens.

    A null text has no ids, like an empty one. Null and repeated doc_ids and repeated rows are kept as they are; an
    empty table gives an empty result; other columns are ignored. Texts of more than segment_chars characters are
    encoded in segments by several tasks, which gives the same ids.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoding(*kept: str):
        def encode(batches):
            encoder = load_encoder(ranks.value).encode_ordinary
            for batch in slices(batches, "text"):
                ids = [np.array(encode_text(text, encoder), np.int32) for text in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), id_lists(ids)], [*kept, "ids"])
        return encode

    def join_segments(rows: pa.Table) -> pa.Table:
        # Repeated rows send each segment several times.
        segments = {part: (text, ids) for part, text, ids in
                    zip(*(rows[c].to_pylist() for c in ("part", "text", "ids")))}
        copies = rows.num_rows // len(segments)
        ids = join_all([segments[part] for part in sorted(segments)], load_encoder(ranks.value).encode_ordinary)[1]
        return pa.table({"doc_id": rows["doc_id"].slice(0, copies), "ids": id_lists([np.array(ids, np.int32)] * copies)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > segment_chars
    short = rows.where(~long).mapInArrow(encoding("doc_id"), "doc_id long, ids array<int>")
    parts = F.sequence(F.lit(0), ((F.length("text") - 1) / segment_chars).cast("int"))
    segments = rows.where(long).select(
        "doc_id", F.sha2("text", 256).alias("digest"), "text", F.explode(parts).alias("part")).select(
        "doc_id", "digest", "part",
        F.substring("text", F.col("part") * segment_chars + 1, F.lit(segment_chars)).alias("text"))
    encoded = segments.repartition("doc_id", "digest", "part").mapInArrow(
        encoding("doc_id", "digest", "part", "text"), "doc_id long, digest string, part int, text string, ids array<int>")
    joined = encoded.groupBy("doc_id", "digest").applyInArrow(join_segments, "doc_id long, ids array<int>")
    return short.unionByName(joined)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of encode_documents with the column decoded (binary): the bytes that the ids stand for."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        decoder = load_encoder(ranks.value).decode_bytes
        for batch in slices(batches, "ids"):
            at, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy()
            texts = [decode_ids(ids[a:b].tolist(), decoder) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by blanks) and of the decoded bytes."""
    return decode_documents(encode_documents(docs, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
