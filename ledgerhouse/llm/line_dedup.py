"""Repeated passages of lines, found by their windows of two lines.

A passage of two lines or more occurs earlier exactly where each two neighbouring lines of it do. So every window of two
lines is looked up in the whole corpus, and neighbouring windows that an earlier document has join up to
the passage, from its first line to its last, whatever stands around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm import common
from ledgerhouse.llm.common import pack, unpack

BLOCK_BYTES = 8_000_000
#: Shorter passages repeat in good text: blank lines, closing brackets, headings, the first lines of a function.
MIN_WORDS = 50
SCHEMA = "doc_id long, n_lines long, n_removed long, n_chunks_removed long, text string"


def windows(lines: list[bytes]) -> list[bytes]:
    """Each line with the one after it."""
    return [a + b"\n" + b for a, b in zip(lines, lines[1:])]


def repeated_lines(digests: list[bytes], earlier: set[bytes]) -> list[tuple[int, int]]:
    """First line and end of each passage whose windows earlier documents have, or the same one before the passage."""
    found, first = [], {}
    for i, digest in enumerate(digests):
        # A window that shares a line with its first occurrence is part of that one and stays.
        if digest in earlier or first.setdefault(digest, i) < i - 1:
            if found and found[-1][1] >= i:
                found[-1] = (found[-1][0], i + 2)
            else:
                found.append((i, i + 2))
    return found


def remove_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per input row: doc_id, n_lines, n_removed, n_chunks_removed, and the text that is left.

    Every passage of two lines or more, and of min_words words or more between white space, that also stands in a document
    with a smaller id, or earlier in the same one, is removed in full; a null id comes before all others. n_chunks_removed counts the stretches of lines taken out. Single
    lines are never removed by themselves. A null text counts as empty (one empty line). Extra columns are ignored; an
    empty table gives an empty result.
    """
    count = common.block_count(docs, BLOCK_BYTES)
    blocks = common.in_blocks(docs, count)

    def ask(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        first = {}
        for doc, text in zip(*common.block_rows(table)):
            for piece in windows(text.split(b"\n")):
                first.setdefault(xxhash.xxh3_128_digest(piece), (piece, doc))
        keys = sorted(first)
        parts = np.array([int.from_bytes(k[:8], "little") % count for k in keys], np.int64)
        order, starts = common.split(parts, count)
        rows = []
        for part in np.unique(parts):
            own = [keys[i] for i in order[starts[part]:starts[part + 1]]]
            texts = [first[k][0] for k in own]
            rows.append((int(part), block, pack(
                np.frombuffer(b"".join(own), np.uint8), np.array([first[k][1] for k in own], np.int64),
                np.array([len(t) for t in texts], np.int64), np.frombuffer(b"".join(texts), np.uint8))))
        return common.messages(rows)

    def answer(table: pa.Table) -> pa.Table:
        """To each block, which of its windows stand in a document with a smaller id elsewhere."""
        asked = sorted(zip(table["block"].to_pylist(), table["data"].to_pylist()))
        first: dict[bytes, tuple[int, int]] = {}
        known = []
        for block, data in asked:
            digests, ids, sizes, text = unpack(data, np.uint8, np.int64, np.int64, np.uint8)
            text, ends = text.tobytes(), np.cumsum(sizes)
            pieces = [text[e - s:e] for e, s in zip(ends, sizes)]
            known.append((block, digests, pieces))
            for piece, doc in zip(pieces, ids.tolist()):
                first[piece] = min(first.get(piece, (doc, block)), (doc, block))
        rows = []
        for block, digests, pieces in known:
            drop = np.array([first[p][1] != block for p in pieces])
            if drop.any():
                rows.append((table["part"][0].as_py(), block, pack(digests.reshape(-1, 16)[drop])))
        return common.messages(rows)

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        earlier = set()
        for data in answers["data"].to_pylist():
            digests = unpack(data, np.uint8)[0].tobytes()
            earlier.update(digests[i:i + 16] for i in range(0, len(digests), 16))
        ids, texts = common.block_rows(table) if table.num_rows else (np.empty(0, np.int64), [])
        out = []
        for text in texts:
            lines = text.split(b"\n")
            digests = [xxhash.xxh3_128_digest(piece) for piece in windows(lines)]
            total = len(lines)
            gone = [(start, end) for start, end in repeated_lines(digests, earlier)
                    if sum(len(line.split()) for line in lines[start:end]) >= min_words]
            earlier.update(digests)
            for start, end in reversed(gone):
                del lines[start:end]
            out.append((total, total - len(lines), len(gone), b"\n".join(lines).decode()))
        columns = [pa.array([r[i] for r in out], pa.int64()) for i in range(3)]
        return pa.table([common.nullable_ids(ids), *columns, pa.array([r[3] for r in out], pa.string())],
                        ["doc_id", "n_lines", "n_removed", "n_chunks_removed", "text"])

    asked = blocks.groupBy("block").applyInArrow(ask, common.MESSAGE)
    answers = asked.groupBy("part").applyInArrow(answer, common.MESSAGE)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(clean, SCHEMA)
