"""Repeated passages of 50 bytes or more, found with a logarithmic family of suffix arrays.

A suffix array lists the places of a text in the order of the text that follows them, so places with a common start
of 50 bytes stand together. Here the arrays are cut by content: each range of the order belongs to one task, which
keeps a family of sorted levels. Every new batch of suffixes is sorted and added as a level; levels of about equal
size are merged, so there are only logarithmically many and each suffix is merged as often. A merge-scan of a batch
against all levels then tells for each of its suffixes the smallest document id with the same 50 bytes.

Which suffixes can match at all is settled first. Of the 32 pieces of 19 bytes within any 50 bytes, the one with the
least hash is the anchor; equal 50 bytes have equal anchors. Blocks of documents send the distinct anchors they hold,
learn which of them occur elsewhere, and then send only the text around those. Where very many different texts share
an anchor (around the ends of a passage that a large part of the corpus quotes), their suffixes are dealt out by
their own hash instead, so that no task gets them all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerhouse.llm import common
from ledgerhouse.llm.common import pack, runs, unpack

LENGTH, PIECE = 50, 19
CHOICES = LENGTH - PIECE + 1  # 32, a power of two
BLOCK_BYTES = 4_000_000
#: An anchor with more different texts around it than this has its suffixes dealt out one by one.
BUSY = 5_000
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 2**64)
HIGH = np.iinfo(np.int64).max


class Hashes:
    """Hash of any stretch of a text from running sums (a polynomial modulo 2^64)."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        powers = np.full(n, FACTOR, np.uint64)
        self.inverse = np.full(n + 1, INVERSE, np.uint64)
        if n:
            powers[0] = 1
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        powers *= text + np.uint64(1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(powers, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, length: int) -> np.ndarray:
        """The hash of every stretch of this length."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:-length])


def mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def suffix_keys(text: np.ndarray, hashes: Hashes) -> np.ndarray:
    """For each place with 50 bytes to follow, a number that sorts by the next byte and then by a 56-bit hash.

    Only places with equal 50 bytes need to stand together; the order among others is free.
    """
    count = len(text) - LENGTH + 1
    return (text[:max(count, 0)].astype(np.uint64) << np.uint64(56)) | (hashes.all(LENGTH) >> np.uint64(8))


class Levels:
    """Sorted levels of distinct suffixes with the smallest document id that has each."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, ids: np.ndarray) -> None:
        if not len(keys):
            return
        level = self._distinct(keys, ids)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            other = self.levels.pop()
            level = self._distinct(*(np.concatenate(x) for x in zip(other, level)))
        self.levels.append(level)

    @staticmethod
    def _distinct(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        first = runs(keys)
        return keys[first], np.minimum.reduceat(ids, first)

    def smallest(self, keys: np.ndarray) -> np.ndarray:
        """The smallest id with each suffix, over all levels."""
        found = np.full(len(keys), HIGH)
        for known, ids in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.where(known[at] == keys, np.minimum(found, ids[at]), found)
        return found


class Block:
    """The texts of a block in order of document id, as one array, and the stretches of places that share an anchor."""

    def __init__(self, table: pa.Table):
        self.ids, self.texts = common.block_rows(table)
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)

    def stretches(self) -> None:
        """start, end (of their places), anchor, owner (document) and text hash of each stretch, in text order."""
        self.start = self.end = self.owner = np.empty(0, np.int64)
        self.anchor = self.hash = np.empty(0, np.uint64)
        count = len(self.bytes) - LENGTH + 1
        if count <= 0:
            return
        hashes = Hashes(self.bytes)
        pieces = hashes.all(PIECE)
        least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
        step = 1
        while step < CHOICES:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        change = np.zeros(count + 1, np.int32)
        long_enough = self.ends - self.begins >= LENGTH
        np.add.at(change, self.begins[long_enough], 1)
        np.add.at(change, self.ends[long_enough] - LENGTH + 1, -1)
        inside = np.cumsum(change[:-1]) > 0
        new = np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]])
        self.start = np.flatnonzero(inside & new)
        stop = np.concatenate([new[1:] | ~inside[1:], [True]])
        self.end = np.flatnonzero(inside & stop) + 1
        self.anchor = pieces[(least[self.start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        self.owner = np.searchsorted(self.ends, self.start, "right")
        self.hash = hashes.of(self.start, self.end + LENGTH - 1) + (self.end - self.start).astype(np.uint64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First stretch of each distinct text; and for each stretch the number of its text, and whether an earlier
        document of the block has it."""
        order = np.argsort(self.hash, kind="stable")
        first = runs(self.hash[order])
        number = np.empty(len(order), np.int64)
        number[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        firsts = order[first]
        ids = self.ids[self.owner]
        return firsts, number, ids > ids[firsts[number]]


def gather(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of a text one after the other."""
    shift = start - (np.cumsum(size) - size)
    return text[np.arange(size.sum()) + np.repeat(shift, size)]


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans with overlapping and touching ones joined, in order."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.concatenate([[True], start[1:] > reach[:-1]]) if len(start) else np.empty(0, bool)
    first = np.flatnonzero(new)
    return start[first], reach[np.append(first[1:], len(start)) - 1] if len(first) else reach


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Texts are taken as UTF-8 bytes, null as empty. A byte is removed if a string of 50 bytes that covers it also
    starts in a document with a smaller id; overlaps count, and strings are judged on the input. n_spans counts the
    maximal removed runs, and kept is what is left, joined. Matches never cross documents. Rows with the same id
    don't remove each other's text; a null id comes before all others. Extra columns are ignored; an empty table gives
    an empty result.
    """
    count, busy_texts = common.block_count(docs, BLOCK_BYTES), BUSY
    blocks = common.in_blocks(docs, count)

    def ask_anchors(table: pa.Table) -> pa.Table:
        """To each part, the anchors of a block and around how many different texts each is found."""
        block = Block(table)
        block.stretches()
        firsts, _, _ = block.distinct()
        anchors, texts = np.unique(block.anchor[firsts], return_counts=True)
        order, starts = common.split(anchors % np.uint64(count), count)
        number = table["block"][0].as_py()
        return common.messages([(p, number, pack(
            (anchors[order[a:b]] >> np.uint64(32)).astype(np.uint32), np.minimum(texts[order[a:b]], 65535).astype(np.uint16)))
            for p, (a, b) in enumerate(zip(starts[:-1], starts[1:])) if b > a])

    def answer_anchors(table: pa.Table) -> pa.Table:
        """For each anchor asked about, 0: only one text has it, 1: several, 2: very many."""
        asked = [unpack(d, np.uint32, np.uint16) for d in table["data"].to_pylist()]
        anchors = np.concatenate([a for a, _ in asked])
        known, number = np.unique(anchors, return_inverse=True)
        texts = np.bincount(number, np.concatenate([t for _, t in asked]))
        kind = ((texts > 1).astype(np.uint8) + (texts > busy_texts))[number]
        ends = np.cumsum([len(a) for a, _ in asked])
        part = table["part"][0].as_py()
        return common.messages([(part, b, pack(kind[e - len(a):e].astype(np.uint8)))
                                for b, e, (a, _) in zip(table["block"].to_pylist(), ends, asked)])

    def ask_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        """To each part, the texts around shared anchors, with their document and places in the block."""
        if not table.num_rows:
            return common.messages([])
        block, number = Block(table), table["block"][0].as_py()
        block.stretches()
        firsts, text_number, covered = block.distinct()
        anchors = np.unique(block.anchor[firsts])
        order, starts = common.split(anchors % np.uint64(count), count)
        kind = np.zeros(len(anchors), np.uint8)
        for part, data in zip(answers["part"].to_pylist(), answers["data"].to_pylist()):
            kind[order[starts[part]:starts[part + 1]]] = unpack(data, np.uint8)[0]
        kind = kind[np.searchsorted(anchors, block.anchor)] if len(anchors) else kind
        # An earlier document of the block settles the whole stretch here.
        start, end = merge_spans(block.start[covered], block.end[covered] + LENGTH - 1)
        rows = [(-1 - number, number, pack(start, end))]
        # The same text may stand in the first document several times: it is sent once, with all its places.
        sent = np.flatnonzero(~covered & (kind == 1))
        part = (block.anchor[sent] % np.uint64(count)).astype(np.int64)
        sent = sent[np.lexsort((text_number[sent], part))]
        part = (block.anchor[sent] % np.uint64(count)).astype(np.int64)
        new = runs(text_number[sent])
        repeats = np.diff(np.append(new, len(sent)))
        starts = np.searchsorted(part[new], np.arange(count + 1))
        for p in np.flatnonzero(np.diff(starts)):
            own = new[starts[p]:starts[p + 1]]
            one, places = sent[own], sent[own[0]:own[-1] + repeats[starts[p + 1] - 1]]
            size = block.end[one] - block.start[one] + LENGTH - 1
            rows.append((int(p), number, pack(
                block.ids[block.owner[one]], size, repeats[starts[p]:starts[p + 1]], block.start[places],
                gather(block.bytes, block.start[one], size), np.empty(0, np.uint64))))
        # Around busy anchors each suffix goes by its own hash.
        busy = np.flatnonzero(~covered & (kind == 2))
        if len(busy):
            size = block.end[busy] - block.start[busy]
            place = np.arange(size.sum()) + np.repeat(block.start[busy] - (np.cumsum(size) - size), size)
            keys = suffix_keys(block.bytes, Hashes(block.bytes))[place]
            order, starts = common.split(mix(keys) % np.uint64(count), count)
            ids = block.ids[np.repeat(block.owner[busy], size)]
            for p in np.flatnonzero(np.diff(starts)):
                own = order[starts[p]:starts[p + 1]]
                rows.append((int(p), number, pack(ids[own], np.empty(0, np.int64), np.empty(0, np.int64), place[own],
                                                  np.empty(0, np.uint8), keys[own])))
        return common.messages(rows)

    def answer_suffixes(table: pa.Table) -> pa.Table:
        """To each block, the spans of its text that a document with a smaller id has too."""
        part = table["part"][0].as_py()
        if part < 0:  # a block's own findings pass through
            return table
        batches, levels = [], Levels()
        for block, data in zip(table["block"].to_pylist(), table["data"].to_pylist()):
            ids, size, repeats, places, text, keys = unpack(
                data, np.int64, np.int64, np.int64, np.int64, np.uint8, np.uint64)
            if len(size):
                count_of = size - LENGTH + 1
                owner = np.repeat(np.arange(len(size)), count_of)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(count_of) - count_of, count_of)
                keys = suffix_keys(text, Hashes(text))[(np.cumsum(size) - size)[owner] + nth]
            else:
                owner, nth, repeats = np.arange(len(keys)), np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
            batches.append((block, keys, ids[owner], owner, nth, repeats, places))
        pending, size = [], 0
        for n, (_, keys, ids, *_) in enumerate(batches):
            pending.append((keys, ids))
            size += len(keys)
            if size >= 500_000 or n == len(batches) - 1:
                levels.add(*(np.concatenate(x) for x in zip(*pending)))
                pending, size = [], 0
        rows = []
        for block, keys, ids, owner, nth, repeats, places in batches:
            hit = np.flatnonzero(levels.smallest(keys) < ids)
            if not len(hit):
                continue
            owner, nth = owner[hit], nth[hit]
            new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (nth[1:] != nth[:-1] + 1)])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1
            owner, start, end = owner[first], nth[first], nth[last] + LENGTH
            copies = repeats[owner]
            begin = np.cumsum(repeats) - repeats
            at = places[np.arange(copies.sum()) + np.repeat(begin[owner] - (np.cumsum(copies) - copies), copies)]
            spans = merge_spans(at + np.repeat(start, copies), at + np.repeat(end, copies))
            rows.append((part, block, pack(*spans)))
        return common.messages(rows)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table) if table.num_rows else None
        spans = [unpack(d, np.int64, np.int64) for d in answers["data"].to_pylist()]
        start, end = merge_spans(*(np.concatenate([s[i] for s in spans] or [np.empty(0, np.int64)]) for i in (0, 1)))
        out = []
        for text, begin, stop in zip(*(block.texts, block.begins, block.ends) if block else ((), (), ())):
            # Spans of two documents can touch, and were joined if they did.
            a, b = np.searchsorted(end, begin, "right"), np.searchsorted(start, stop)
            own = list(zip(np.maximum(start[a:b], begin) - begin, np.minimum(end[a:b], stop) - begin)) if text else []
            edges = [0, *(int(x) for span in own for x in span), len(text)]
            kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
            out.append((len(text), len(text) - len(kept), len(own), hashlib.sha256(kept).hexdigest(), kept))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        return pa.table([common.nullable_ids(block.ids if block else np.empty(0, np.int64)),
                         *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    dealt = blocks.groupBy("block")
    anchors = dealt.applyInArrow(ask_anchors, common.MESSAGE).groupBy("part").applyInArrow(answer_anchors, common.MESSAGE)
    suffixes = dealt.cogroup(anchors.groupBy("block")).applyInArrow(ask_suffixes, common.MESSAGE)
    spans = suffixes.groupBy("part").applyInArrow(answer_suffixes, common.MESSAGE)
    return dealt.cogroup(spans.groupBy("block")).applyInArrow(cut, SCHEMA)
