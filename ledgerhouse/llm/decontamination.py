"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over ten consecutive words that looks at six of them and ignores the rest. Texts whose
masked words agree are aligned there even if other words were replaced. The hashes of every benchmark item under all
masks are looked up at every position of every document; around each hit the two texts are compared word by word along
the same alignment, and an overlap counts if enough of its words agree. Items shorter than a seed are looked up whole.

The benchmark is a stated set of queries. It is taken in blocks of bounded size, and each block is sent to the tasks
that read the documents, so documents are never shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Any two of the ten words are ignored by one of these, so that every overlap of ten words or more in which at most a
#: fifth of the words was replaced agrees with the item under a mask somewhere.
MASKS = ("0110010111", "0111110100", "1101001110", "0001110111", "1011001101", "1100111001", "0111100011",
         "1010111010", "1110001011")
SPAN = 10
#: Ten words in a row are shared wording if more items than this have them.
SHARED_BY = 5
#: Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 16_000_000
#: Words of documents looked up at a time.
GROUP_WORDS = 1_000_000
SCHEMA = "doc_id long, item_id long, doc_word long, n_words long, n_equal long, item_words long"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without blanks between words.
UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORDS = re.compile(r"[^\W_]+")
WORDS_AND_CHARACTERS = re.compile(rf"[^\W_{UNSPACED}]+|(?!\W)[{UNSPACED}]")
MIX = np.random.default_rng(5).integers(1, 2**63, SPAN, np.int64).astype(np.uint64) | np.uint64(1)


def words_of(text: str) -> list[str]:
    """Runs of letters and digits in lower case; in scripts without blanks, each character is a word."""
    mixed = not text.isascii() and HAS_UNSPACED.search(text)
    return (WORDS_AND_CHARACTERS if mixed else WORDS).findall(text.lower())


class SeedIndex:
    """The spaced-seed hashes of a block of benchmark items, sorted, with the places they come from."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [words_of(text) for _, text in items]
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words = {w: n for n, w in enumerate(sorted({w for words in split for w in words}))}
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.array([self.words[w] for words in split for w in words], np.int64)
        self.item = item = np.repeat(np.arange(len(split)), self.lengths)
        self.own = self._own_words()
        self.own_lengths = np.bincount(item, self.own, len(split)).astype(np.int64)
        # An item shorter than a seed has a mask of its own length that looks at all words.
        short = np.unique(self.lengths[(self.lengths > 0) & (self.lengths < SPAN)])
        self.masks = [*MASKS, *("1" * n for n in short)]
        self.hashes, self.places = [], []
        for mask, hashes in zip(self.masks, masked(self.text, self.masks)):
            places = np.arange(len(hashes))
            if len(places):
                inside = item[places] == item[places + len(mask) - 1]
                looks_at_own = np.any([self.own[places + i] for i, bit in enumerate(mask) if bit == "1"], axis=0)
                places = places[inside & looks_at_own & (np.minimum(self.lengths[item[places]], SPAN) == len(mask))]
            order = np.argsort(hashes[places], kind="stable")
            self.places.append(places[order])
            self.hashes.append(hashes[places][order])
        # A document place is looked up only if the hash's leading 20 bits occur at all.
        self.seen = np.zeros((len(self.masks), 1 << 20), bool)
        for row, hashes in zip(self.seen, self.hashes):
            row[hashes >> np.uint64(44)] = True

    def _own_words(self) -> np.ndarray:
        """Whether each word is outside shared wording; items that are nothing else keep all their words."""
        hashes = next(masked(self.text, ["1" * SPAN]))
        places = np.arange(len(hashes))
        places = places[self.item[places] == self.item[places + SPAN - 1]] if len(places) else places
        pairs = np.unique(np.stack([hashes[places], self.item[places].astype(np.uint64)], 1), axis=0)
        values, items = np.unique(pairs[:, 0], return_counts=True)
        shared = places[np.isin(hashes[places], values[items > SHARED_BY])]
        own = np.ones(len(self.text), bool)
        for i in range(SPAN):
            own[shared + i] = False
        nothing_else = np.bincount(self.item, own, len(self.lengths)) == 0
        return own | nothing_else[self.item]

    def hits(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aligned places of the documents' words and the items' words."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for looked, seen, hashes, places in zip(masked(text, self.masks), self.seen, self.hashes, self.places):
            at = np.flatnonzero(seen[looked >> np.uint64(44)])
            first = np.searchsorted(hashes, looked[at])
            count = np.searchsorted(hashes, looked[at], "right") - first
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append((np.repeat(at, count), places[np.repeat(first, count) + nth]))
        return tuple(np.concatenate(x) for x in zip(*found))


def masked(text: np.ndarray, masks: list[str]):
    """For each mask, a hash of the words under it at each place that has as many words as the mask."""
    mixed = [(text.astype(np.uint64) + np.uint64(0x9E3779B9)) * factor for factor in MIX]
    for part in mixed:
        part ^= part >> np.uint64(29)
    for mask in masks:
        count = max(0, len(text) - len(mask) + 1)
        total = np.zeros(count, np.uint64)
        for i, (bit, part) in enumerate(zip(mask, mixed)):
            if bit == "1":
                total += part[i:i + count]
        total *= np.uint64(0xBF58476D1CE4E5B9)
        yield total ^ (total >> np.uint64(31))


def best_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """The longest stretch that starts and ends with an equal word and has at least this share of equal words."""
    gain = np.concatenate([[0.0], np.cumsum(same - similarity)])
    # A stretch i..j qualifies if gain[j] >= gain[i]. Both ends only move forward over the least gain up to a start and
    # the greatest gain from an end on, so the longest stretch is found in one pass.
    lowest = np.minimum.accumulate(np.where(np.append(same, False), gain, np.inf))
    highest = np.maximum.accumulate(np.where(np.insert(same, 0, False), gain, -np.inf)[::-1])[::-1]
    best, start, end = (0, 0), 0, 0
    while end < len(gain):
        if highest[end] >= lowest[start] - 1e-9:
            if end - start > best[1] - best[0]:
                best = (start, end)
            end += 1
        else:
            start += 1
            end = max(end, start)
            if start == len(gain):
                break
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    Columns: doc_id, item_id, doc_word (the overlap's first word in the document), n_words, n_equal and item_words. An
    overlap is a stretch of min_words words or more, or of nearly the whole item if that is shorter, with at least
    the given share of equal words. Items of fewer than 10 words match where a document has the whole item word for
    word; the first such place is reported. Where more than SHARED_BY items have ten words in a row in common, an overlap
    must also hold the given share of the item's other words, or of min_words of them. Words are runs of letters and digits, compared in lower case; in scripts
    without blanks, such as Chinese, Japanese and Thai, each character is a word. Null and empty texts match nothing,
    null ids are returned as null, repeated rows are reported each, and extra columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def report(batch, found):
        ids = batch["doc_id"].to_pylist()
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[r[0]] for r in found], pa.int64()),
             *(pa.array([r[i] for r in found], pa.int64()) for i in range(1, 6))],
            ["doc_id", "item_id", "doc_word", "n_words", "n_equal", "item_words"])

    return reduce(DataFrame.union, (rows.mapInArrow(_searcher(items, min_words, similarity, report), SCHEMA)
                                    for items in _item_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """The input's rows without those that overlap a benchmark item of 10 words or more, as contaminated() defines it.

    Shorter items, such as "Yes", occur in many texts that have nothing to do with the benchmark.
    """
    def keep(batch, found):
        leaks = np.zeros(batch.num_rows, bool)
        leaks[[r[0] for r in found if r[5] >= SPAN]] = True
        return batch.filter(pa.array(~leaks))

    for items in _item_blocks(benchmark):
        docs = docs.mapInArrow(_searcher(items, min_words, similarity, keep), docs.schema)
    return docs


def _item_blocks(benchmark: DataFrame):
    """The benchmark's items, broadcast in blocks of about BLOCK_BYTES."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null and item_id is not null").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(sorted((r["item_id"], r["text"]) for r in part.collect()))


def _searcher(items, min_words: int, similarity: float, result):
    """For mapInArrow: result(batch, overlaps) for every batch, an overlap starting with its row's place in the batch."""
    def search(batches):
        index = SeedIndex(items.value)
        for batch in batches:
            texts, at, found = batch["text"], 0, []
            while at < len(texts):
                words, starts = [], [0]
                while at + len(starts) <= len(texts) and len(words) < GROUP_WORDS:
                    words += map(index.words.get, words_of(texts[at + len(starts) - 1].as_py() or ""))
                    starts.append(len(words))
                text = np.array([-1 if w is None else w for w in words], np.int64)
                found += [(at + r[0], *r[1:]) for r in _overlaps(index, text, np.array(starts), min_words, similarity)]
                at += len(starts) - 1
            yield result(batch, found)
    return search


def _overlaps(index: SeedIndex, text: np.ndarray, starts: np.ndarray, min_words: int, similarity: float) -> list[tuple]:
    """(document, item id, first word, words, equal words, item's words): the longest overlap of each pair."""
    # An unknown word differs from all others, so it gets a number of its own.
    unknown = np.flatnonzero(text < 0)
    text[unknown] = -1 - unknown
    place, item_place = index.hits(text)
    doc, item = np.searchsorted(starts, place, "right") - 1, index.item[item_place]
    inside = place + np.minimum(index.lengths[item], SPAN) <= starts[doc + 1]
    shift = place - item_place
    lines = np.unique(np.stack([doc[inside], item[inside], shift[inside]], 1), axis=0)
    best: dict[tuple[int, int], tuple] = {}
    for d, i, by in lines:
        short = index.lengths[i] < SPAN
        if short and (d, i) in best:
            continue
        first = max(index.starts[i], starts[d] - by)
        last = min(index.starts[i] + index.lengths[i], starts[d + 1] - by)
        same = text[first + by:last + by] == index.text[first:last]
        if short:
            start, end, least = 0, int(same.sum()), index.lengths[i]
        else:
            start, end = best_overlap(same, similarity)
            least = min(min_words, max(SPAN, int(np.ceil(similarity * index.lengths[i]))))
        inside = slice(first + start, first + end)
        own = int((same[start:end] & index.own[inside]).sum())
        if end - start >= least and own >= similarity * min(min_words, index.own_lengths[i]) - 1e-9:
            row = (int(d), int(index.ids[i]), int(first + start + by - starts[d]), end - start,
                   int(same[start:end].sum()), int(index.lengths[i]))
            if row[3] > best.get((d, i), (0,) * 6)[3]:
                best[d, i] = row
    return list(best.values())
