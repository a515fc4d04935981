"""Ranked lexical search over a stored inverted index, with score bounds of term pairs.

The index holds documents in blocks, each with the postings of all its terms. A search first stores, for every block and
every pair of neighbouring query terms, which documents have both and the highest score that the pair reaches in one of
them. A document's score can't exceed the sum of its pairs' bounds, which is less than the sum of the single terms'
highest scores, as one document seldom has the best of both. Documents whose bound stays below the scores found so far
are skipped; the others are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.common import nullable_ids, pack, stage, unpack

#: Terms are runs of digits, letters and all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK_BYTES = 8_000_000
QUERY_BYTES = 1_000_000
#: One block in so many is searched first, to learn how high scores get.
FIRST_BLOCKS = 16
POSTINGS = "documents long, terms long, ids binary, words binary, postings binary"
RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: str | bytes | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(TERM_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored inverted index of doc_id and text: one row per block of about BLOCK_BYTES of text."""
    def index(batches):
        for whole in batches:
            rows = max(1, int(whole.num_rows * BLOCK_BYTES / max(1, whole["text"].nbytes)))
            for start in range(0, whole.num_rows, rows):
                yield _index_block(whole.slice(start, rows))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return stage(rows.mapInArrow(index, POSTINGS), "lexical-index")


def _index_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    numbers = defaultdict(lambda: len(numbers))
    found, lengths = [], []
    for text in batch["text"].to_pylist():
        words = terms(text)
        lengths.append(len(words))
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    lengths = np.array(lengths, np.int64)
    keep = np.flatnonzero(lengths)
    ids = batch["doc_id"].fill_null(-(2**63)).to_numpy()[keep]
    places = np.repeat(np.arange(len(keep)), lengths[keep])
    keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *found]) * max(1, len(keep)) + places, return_counts=True)
    number, place = np.divmod(keys, max(1, len(keep)))
    starts = np.searchsorted(number, np.arange(len(numbers) + 1))
    return pa.RecordBatch.from_pydict({
        "documents": pa.array([len(keep)], pa.int64()), "terms": pa.array([int(lengths.sum())], pa.int64()),
        "ids": [pack(ids, lengths[keep])], "words": [pack(np.frombuffer(b" ".join(numbers), np.uint8))],
        "postings": [pack(starts, place.astype(np.int32), counts.astype(np.int32))]})


@dataclass
class Queries:
    """Queries as numbers of terms, and the pairs that their bounds are made of.

    A pair holds two different terms and how often the query has each; a term left over is paired with nothing (-1).
    """

    ids: list[int | None] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    counts: list[list[tuple[int, int]]] = field(default_factory=list)
    pairs: dict[tuple[int, int, int, int], int] = field(default_factory=dict)
    bounds: list[list[int]] = field(default_factory=list)

    def add(self, item_id: int | None, text: str) -> None:
        counts = [(self.vocabulary.setdefault(t, len(self.vocabulary)), n) for t, n in Counter(terms(text)).items()]
        if counts:
            pairs = [(*a, *b) for a, b in zip(counts[::2], [*counts[1::2], (-1, 0)])]
            self.ids.append(item_id)
            self.counts.append(counts)
            self.bounds.append([self.pairs.setdefault(p, len(self.pairs)) for p in pairs])


def _block_terms(words: bytes, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vocabulary's terms among the words of a block, and their numbers."""
    numbers = np.array([vocabulary.get(w, -1) for w in unpack(words, np.uint8)[0].tobytes().split()], np.int64)
    places = np.flatnonzero(numbers >= 0)
    return places, numbers[places]


def document_frequencies(index: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs; tasks add up their blocks."""
    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words, postings in zip(batch["words"].to_pylist(), batch["postings"].to_pylist()):
                places, numbers = _block_terms(words, vocabulary)
                total[numbers] += np.diff(unpack(postings, np.int64, np.int32, np.int32)[0])[places]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    result = np.zeros(len(vocabulary), np.int64)
    rows = index.select("words", "postings").mapInArrow(count, "term long, documents long")
    for row in rows.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        result[row.term] = row.documents
    return result


@dataclass
class Block:
    """A block's scores for the queries' terms, and what its pairs reach."""

    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    scores: np.ndarray
    single: np.ndarray
    joint: np.ndarray
    both: np.ndarray

    TYPES = (np.int64, np.int64, np.int32, np.int64, np.int64, np.int64, np.uint8)

    def packed(self) -> bytes:
        return pack(self.ids, self.starts, self.places, self.scores, self.single, self.joint, self.both)

    @classmethod
    def unpacked(cls, data: bytes) -> Block:
        block = cls(*unpack(data, *cls.TYPES))
        block.both = block.both.reshape(len(block.joint), -1)
        return block

    def of_term(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        held = slice(self.starts[term], self.starts[term + 1])
        return self.places[held], self.scores[held]

    def add_pairs(self, pairs: dict[tuple[int, int, int, int], int]) -> None:
        """Store per pair the documents that have both terms (as bits), their highest score, and that of the others."""
        size = len(self.ids)
        self.single, self.joint = np.zeros((2, len(pairs)), np.int64)
        self.both = np.zeros((len(pairs), -(-size // 8)), np.uint8)
        first, has = np.zeros(size, np.int64), np.zeros(size, bool)
        for (a, times_a, b, times_b), pair in pairs.items():
            places_a, scores_a = self.of_term(a)
            places_b, scores_b = self.of_term(b) if b >= 0 else (places_a[:0], scores_a[:0])
            self.single[pair] = max(times_a * scores_a.max(initial=0), times_b * scores_b.max(initial=0))
            if len(places_a) and len(places_b):
                first[places_a], has[places_a] = times_a * scores_a, True
                shared = has[places_b]
                self.joint[pair] = (first[places_b] + times_b * scores_b)[shared].max(initial=0)
                has[places_a] = False
                has[places_b[shared]] = True
                self.both[pair] = np.packbits(has)
                has[places_b] = False

    def best(self, counts: list[tuple[int, int]], pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score least or more for a query."""
        shared = np.unpackbits(self.both[pairs], axis=1, count=len(self.ids))
        bounds = self.single[pairs].sum() + (self.joint - self.single)[pairs].astype(float) @ shared.astype(float)
        left = np.flatnonzero(bounds >= least)
        scores = np.zeros(len(left), np.int64)
        for term, times in counts:
            places, impacts = self.of_term(term)
            if len(places) and len(left):
                at = np.minimum(np.searchsorted(places, left), len(places) - 1)
                scores += np.where(places[at] == left, times * impacts[at], 0)
        enough = scores >= least
        return self.ids[left[enough]], scores[enough]


def score_blocks(index: DataFrame, queries: Queries) -> DataFrame:
    """Store the blocks with the scores of the queries' terms and pairs."""
    total = index.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    held = document_frequencies(index, queries.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * (total.documents or 0) + 2) / (2 * int(df) + 1))) for df in held], np.int64)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["ids"], np.int64, np.int64)
                starts, places, counts = unpack(row["postings"], np.int64, np.int32, np.int32)
                words, numbers = _block_terms(row["words"], queries.vocabulary)
                words = words[np.argsort(numbers)]
                sizes = np.zeros(len(weights), np.int64)
                sizes[np.sort(numbers)] = starts[words + 1] - starts[words]
                held = np.concatenate([np.empty(0, np.int64), *(np.arange(starts[w], starts[w + 1]) for w in words)])
                places, counts = places[held], counts[held].astype(np.int64)
                length = 100 - 25 + 25 * lengths * total.documents // max(1, total.terms)
                scores = np.repeat(weights, sizes) * (1_000_000_000 * counts // (1000 * counts + 12 * length[places]))
                block = Block(ids, np.concatenate([[0], np.cumsum(sizes)]), places, scores, *[np.empty(0, np.int64)] * 3)
                block.add_pairs(queries.pairs)
                yield pa.RecordBatch.from_pydict({"block": [block.packed()]})

    return stage(index.select("ids", "words", "postings").mapInArrow(score, "block binary"), "scored-blocks")


def _search_group(index: DataFrame, queries: Queries, count: int) -> DataFrame:
    blocks = score_blocks(index, queries)
    firsts = np.concatenate([[0], np.cumsum([len(b) for b in queries.bounds])[:-1]])
    pairs = np.concatenate(queries.bounds)

    def search(least: np.ndarray):
        def run(batches):
            floor = least.copy()
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(floor)
            for batch in batches:
                for data in batch["block"].to_pylist():
                    block = Block.unpacked(data)
                    bounds = np.add.reduceat(np.maximum(block.single, block.joint)[pairs], firsts)
                    for q in np.flatnonzero(bounds >= floor):
                        found = block.best(queries.counts[q], np.array(queries.bounds[q]), floor[q])
                        ids, scores = (np.concatenate(c) for c in zip(best[q], found))
                        order = np.lexsort((ids, -scores))[:count]
                        best[q] = ids[order], scores[order]
                        if len(order) == count:
                            floor[q] = max(floor[q], scores[order[-1]])
            for q, (ids, scores) in enumerate(best):
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), nullable_ids(ids), pa.array(scores)],
                                                     ["query", "doc_id", "score"])
        ranks = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
        return lambda df: df.mapInArrow(run, "query long, doc_id long, score long").withColumn(
            "rank", F.row_number().over(ranks)).where(F.col("rank") <= count)

    least = np.ones(len(queries.ids), np.int64)
    few = blocks.where(F.pmod(F.xxhash64("block"), F.lit(FIRST_BLOCKS)) == 0)
    for row in few.transform(search(least)).where(F.col("rank") == count).select("query", "score").collect():
        least[row["query"]] = row.score
    names = index.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return blocks.transform(search(least)).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The count best documents of each item: item_id, rank (from 1), doc_id, score; equal scores by smaller doc_id.

    Scores are whole numbers: a term's weight falls with the documents that have it, and its occurrences count less in
    long documents. Items without a term that a document has, null texts among them, have no rows. Of items with the
    same id, the one with the smallest text counts. Items are searched in groups of about QUERY_BYTES of text, so that
    tasks hold a bounded number of them.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.dropna(subset=["text"]).groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    result = index.sparkSession.createDataFrame([], RESULT)
    for group in range(groups):
        queries = Queries()
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id").collect():
            queries.add(row.item_id, row.text)
        if queries.ids:
            result = result.unionByName(_search_group(index, queries, count))
    return result
