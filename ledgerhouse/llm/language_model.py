"""Scoring texts with a Katz back-off bigram model.

A word that was seen after its predecessor gets its share of what followed the predecessor, discounted by Good-Turing
for counts up to five. What the discounts free is given to the unseen words, in proportion to their own frequency;
the back-off weight of each predecessor makes its probabilities sum to exactly one.

The corpus is dealt into blocks. Each block sends its distinct words, and in a second step its distinct word pairs, to
the parts of the model that count them. The model's tables are stored in these parts, one entry for each pair asked
about, and go back to the blocks, which evaluate the recursion for each token: the pair if it was seen, else the
predecessor's back-off weight and the word alone. A word that a third of all tokens consist of costs one entry per
block. The pairs that start with a common word are spread over several parts, as many as its count calls for; what its
back-off weight follows from is added up over these parts and sent to all blocks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm import common
from ledgerhouse.llm.common import pack, runs, unpack

BLOCK_BYTES = 12_000_000
#: Counts up to this are discounted.
DISCOUNTED = 5
#: A word's pairs are spread over one more part for each time that it has this count.
SPREAD = 250_000
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
#: The end of a text is a token, its start is only a predecessor; neither can be a word, as both hold a blank.
END, START = b" end", b" start"
SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


class Block:
    """The tokens of a block: distinct words in order of appearance, and each token's word, predecessor and document."""

    def __init__(self, table: pa.Table):
        import pandas as pd

        self.ids, texts = common.block_rows(table)
        words = []
        ends = np.empty(len(texts), np.int64)
        for n, text in enumerate(texts):
            words += WORDS.findall(text.lower())
            words.append(END)
            ends[n] = len(words)
        codes, found = pd.factorize(np.array(words + [START], object))
        self.words = found.tolist()
        self.word, self.start = codes[:-1], codes[-1]
        self.owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        self.before = np.concatenate([[self.start], self.word[:-1]])
        self.before[np.concatenate([[0], ends[:-1]]) if len(texts) else []] = self.start
        names = [b"" if i == -(2**63) else str(i).encode() for i in self.ids.tolist()]
        self.held_out = _folds(names) == 2
        self.learned = ~self.held_out[self.owner]

    def parts(self, count: int) -> np.ndarray:
        return np.fromiter((xxhash.xxh64_intdigest(w) % count for w in self.words), np.int64, len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs as predecessor * words + word, each token's pair, and how often each was learned."""
        found, number = np.unique(self.before * len(self.words) + self.word, return_inverse=True)
        return found, number, np.bincount(number[self.learned], minlength=len(found))


def _folds(names: list[bytes]) -> np.ndarray:
    import zlib

    return np.array([zlib.crc32(n) % 7 for n in names], np.int64)


def discounts(seen_times: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, from how many pairs were seen once, twice, ... (Good-Turing, after Katz).

    Where the numbers of pairs give no factor between 0 and 1 (too few pairs), a count r keeps (r - 0.5) / r.
    """
    n = [seen_times.get(r, 0) for r in range(DISCOUNTED + 2)]
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    factors = [1.0]
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return np.array(factors)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the text's words (split at blanks and the control characters tab to carriage return, A-Z lower-cased)
    and one end token. The model learns from the documents for which the CRC-32 of the id as text modulo 7 isn't 2;
    those with 2 are held out. base_score adds log10((c + 1) / (N + V + 1)) over the tokens, with c the token's count,
    N all and V the distinct tokens learned from; score is the model's log10 probability of the text. n_known counts
    tokens with c > 0. Null and empty texts consist of the end token; a null id counts as empty text. Extra columns
    are ignored; an empty table gives an empty result.
    """
    count, spread = common.block_count(docs, BLOCK_BYTES), SPREAD
    dealt = common.in_blocks(docs, count).groupBy("block")

    def ask_words(table: pa.Table) -> pa.Table:
        block, number = Block(table), table["block"][0].as_py()
        learned = np.bincount(block.word[block.learned], minlength=len(block.words))
        order, starts = common.split(block.parts(count), count)
        rows = []
        for part in np.flatnonzero(np.diff(starts)):
            own = order[starts[part]:starts[part + 1]]
            words = [block.words[i] for i in own]
            rows.append((int(part), number, pack(np.frombuffer(b"\n".join(words), np.uint8), learned[own])))
        return common.messages(rows)

    def answer_words(table: pa.Table) -> pa.Table:
        """Each word's count, and its number in the part; and one row with the part's totals as block -1."""
        import pandas as pd

        asked = [unpack(d, np.uint8, np.int64) for d in table["data"].to_pylist()]
        words = [w for text, _ in asked for w in text.tobytes().split(b"\n")]
        codes, found = pd.factorize(np.array(words, object))
        counts = np.bincount(codes, np.concatenate([c for _, c in asked]), len(found)).astype(np.int64)
        ends = np.cumsum([len(c) for _, c in asked])
        part = table["part"][0].as_py()
        rows = [(part, b, pack(counts[codes[e - len(c):e]].astype(np.int64), codes[e - len(c):e].astype(np.int64)))
                for b, e, (_, c) in zip(table["block"].to_pylist(), ends, asked)]
        return common.messages([*rows, (part, -1, pack(np.array([counts.sum(), (counts > 0).sum()])))])

    words = common.stage(dealt.applyInArrow(ask_words, common.MESSAGE).groupBy("part")
                         .applyInArrow(answer_words, common.MESSAGE), "model-words")
    tokens, distinct = _sums(words.where("block = -1").select("data"), 2)
    words = words.where("block >= 0")
    base = float(tokens + distinct + 1)

    def word_answers(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, number in the part, and count of each word of the block."""
        parts = block.parts(count)
        order, starts = common.split(parts, count)
        counts, numbers = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for part, data in zip(answers["part"].to_pylist(), answers["data"].to_pylist()):
            own = order[starts[part]:starts[part + 1]]
            counts[own], numbers[own] = unpack(data, np.int64, np.int64)
        return parts, numbers, counts

    def pair_parts(block: Block, words: tuple[np.ndarray, np.ndarray, np.ndarray], first: np.ndarray,
                   second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's number in the whole vocabulary, whether its pairs are spread, and the part of each pair."""
        parts, numbers, counts = words
        # The numbers of the words of one part lie apart by the number of parts.
        name = numbers * count + parts
        shares = np.minimum(counts // spread + 1, count)
        # The start of a text is no token and has no count, but every text has a pair with it.
        shares[block.start] = count
        return name, shares > 1, (parts[first] + name[second] % shares[first]) % count

    def ask_pairs(table: pa.Table, answers: pa.Table) -> pa.Table:
        """To the parts of the pairs: the pairs of the block, by number, with their counts and the word's own."""
        if not table.num_rows:
            return common.messages([])
        block, number = Block(table), table["block"][0].as_py()
        words = word_answers(block, answers)
        pairs, _, learned = block.pairs()
        first, second = np.divmod(pairs, len(block.words))
        name, wide, parts = pair_parts(block, words, first, second)
        order, starts = common.split(parts, count)
        rows = []
        for part in np.flatnonzero(np.diff(starts)):
            own = order[starts[part]:starts[part + 1]]
            new = runs(first[own])
            before = first[own[new]]
            rows.append((int(part), number, pack(
                name[before].astype(np.int64), np.diff(np.append(new, len(own))).astype(np.int64),
                name[second[own]].astype(np.int64), words[2][second[own]].astype(np.int64),
                learned[own].astype(np.int64), wide[before])))
        return common.messages(rows)

    def answer_pairs(table: pa.Table) -> pa.Table:
        """The model's entries: each pair's count, and for each predecessor what its back-off weight follows from.

        These are how often it was learned from, how many pairs it has with each count up to DISCOUNTED, and the
        summed probability of the words seen after it. Block -1 gets the number of pairs with each count, and block -2
        this part's share of the sums of predecessors whose pairs are spread.
        """
        asked = [unpack(d, np.int64, np.int64, np.int64, np.int64, np.int64, bool)
                 for d in table["data"].to_pylist()]
        first = np.concatenate([np.repeat(f, n) for f, n, *_ in asked])
        second, own, learned = (np.concatenate([a[i] for a in asked]) for i in (2, 3, 4))
        order = np.lexsort((second, first))
        a, b = first[order], second[order]
        new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        total = np.add.reduceat(learned[order].astype(np.int64), new)
        pair = np.empty(len(order), np.int64)
        pair[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        names, seen = a[runs(a)], total > 0
        before, size = np.searchsorted(names, a[new]), len(names)
        sums = np.bincount(before, total, size)
        mass = np.bincount(before[seen], (own[order][new][seen] + 1) / base, size)
        times = np.stack([np.bincount(before[total == r], minlength=size) for r in range(1, DISCOUNTED + 1)])
        at, rows, part = 0, [], table["part"][0].as_py()
        spread_out = np.zeros(size, bool)
        for block, (f, _, second, *_, wide) in zip(table["block"].to_pylist(), asked):
            f = np.searchsorted(names, f)
            spread_out[f[wide]] = True
            here = pair[at:at + len(second)]
            at += len(second)
            rows.append((part, block, pack(total[here].astype(np.int64), sums[f].astype(np.int64),
                                           mass[f], times[:, f].astype(np.int64))))
        histogram = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        shares = pack(names[spread_out].astype(np.int64), sums[spread_out], mass[spread_out],
                      times[:, spread_out].astype(np.float64))
        return common.messages([*rows, (part, -1, pack(histogram.astype(np.int64))), (part, -2, shares)])

    asked = dealt.cogroup(words.groupBy("block")).applyInArrow(ask_pairs, common.MESSAGE)
    pairs = common.stage(asked.groupBy("part").applyInArrow(answer_pairs, common.MESSAGE), "model-pairs")
    factors = discounts(dict(enumerate(_sums(pairs.where("block = -1").select("data"), DISCOUNTED + 3))))
    spread_sums = docs.sparkSession.sparkContext.broadcast(_spread_sums(pairs.where("block = -2").select("data")))

    def evaluate(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2)],
                            [c.split()[0] for c in SCHEMA.split(", ")])
        block, kind = Block(table), answers["kind"].to_numpy()
        words = word_answers(block, answers.filter(pa.array(kind == 0)))
        own = words[2]
        single = np.log10((own + 1) / base)
        pairs, number, _ = block.pairs()
        first, second = np.divmod(pairs, len(block.words))
        name, wide, parts = pair_parts(block, words, first, second)
        order, starts = common.split(parts, count)
        spread_names, spread_values = spread_sums.value
        logs = np.empty(len(pairs))
        of_pairs = answers.filter(pa.array(kind == 1))
        for part, data in zip(of_pairs["part"].to_pylist(), of_pairs["data"].to_pylist()):
            here = order[starts[part]:starts[part + 1]]
            total, sums, mass, times = unpack(data, np.int64, np.int64, np.float64, np.int64)
            new = runs(first[here])
            nth = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(here))))
            values, before = np.vstack([sums, mass, times.reshape(DISCOUNTED, -1)]), first[here[new]]
            values[:, wide[before]] = spread_values[:, np.searchsorted(spread_names, name[before[wide[before]]])]
            share, weight = entries(total, values[0], values[1], values[2:], nth, factors)
            with np.errstate(divide="ignore"):
                logs[here] = np.where(total > 0, np.log10(share), np.log10(weight) + single[second[here]])
        size = len(block.ids)
        tokens_of = np.bincount(block.owner, minlength=size)
        known = np.bincount(block.owner, own[block.word] > 0, size).astype(np.int64)
        return pa.table([
            common.nullable_ids(block.ids), pa.array(block.held_out), pa.array(tokens_of), pa.array(known),
            pa.array(np.full(size, tokens)), pa.array(np.bincount(block.owner, single[block.word], size)),
            pa.array(np.bincount(block.owner, logs[number], size))], [c.split()[0] for c in SCHEMA.split(", ")])

    answers = words.withColumn("kind", F.lit(0)).union(pairs.where("block >= 0").withColumn("kind", F.lit(1)))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(evaluate, SCHEMA)


def entries(total, sums, mass, times, nth, factors) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's discounted probability, and its predecessor's back-off weight.

    A predecessor whose pairs all have counts above DISCOUNTED would leave nothing for unseen words; it is counted
    once more than it was seen, and the difference is theirs.
    """
    counts = np.arange(1, DISCOUNTED + 1)
    taken = sums - (times * (counts * (1 - factors[1:]))[:, None]).sum(0)
    whole = np.where(times.sum(0) > 0, sums, sums + 1.0)
    weight = np.where(sums > 0, (1 - taken / whole) / (1 - mass), 1.0)
    share = total * factors[np.where(total <= DISCOUNTED, total, 0)] / whole[nth]
    return share, weight[nth]


def _sums(rows: DataFrame, size: int) -> list[int]:
    """Element-wise sums of packed arrays, one short array per part, added up on the executors."""
    def add(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for data in batch["data"].to_pylist():
                total += unpack(data, np.int64)[0]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    added = rows.mapInArrow(add, "sums array<long>").select(*(F.col("sums")[i].alias(f"s{i}") for i in range(size)))
    return [x or 0 for x in added.agg(*(F.sum(c) for c in added.columns)).first()]


def _spread_sums(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Predecessors whose pairs are spread over parts, in ascending order, and a column of sums for each."""
    columns = ["name", *(f"s{i}" for i in range(DISCOUNTED + 2))]

    def entries_of(batches):
        for batch in batches:
            for data in batch["data"].to_pylist():
                names, *sums = unpack(data, np.int64, np.float64, np.float64, np.float64)
                values = np.concatenate(sums).reshape(DISCOUNTED + 2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, values)], columns)

    added = rows.mapInArrow(entries_of, "name long, " + ", ".join(f"{c} double" for c in columns[1:]))
    found = added.groupBy("name").agg(*(F.sum(c).alias(c) for c in columns[1:])).orderBy("name").toArrow()
    return found["name"].to_numpy(), np.stack([found[c].to_numpy() for c in columns[1:]])
