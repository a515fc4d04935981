"""Back-off scores against a plain computation over small texts made up for the test."""

import math
import random
import re
import zlib
from collections import Counter

from ledgerhouse.llm import common, language_model
from ledgerhouse.llm.language_model import DISCOUNTED, discounts


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", text), " end"]


def expected(rows):
    held = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2 for i, *_ in rows}
    learned = [tokens(t) for i, t, *_ in rows if not held[i]]
    single = Counter(w for words in learned for w in words)
    pairs = Counter(p for words in learned for p in zip(["start ", *words], words))
    n, v = sum(single.values()), len(single)
    factor = discounts(Counter(pairs.values()))
    base = lambda w: (single[w] + 1) / (n + v + 1)
    after = {}
    for (a, b), c in pairs.items():
        after.setdefault(a, {})[b] = c

    def probability(a, b):
        seen = after.get(a, {})
        if not seen:
            return base(b)
        whole = sum(seen.values()) + (min(seen.values()) > DISCOUNTED)
        share = {w: c * (factor[c] if c <= DISCOUNTED else 1) / whole for w, c in seen.items()}
        return share[b] if b in seen else (1 - sum(share.values())) / (1 - sum(map(base, seen))) * base(b)

    for a in after:  # all words and one unknown word share a probability of 1
        assert math.isclose(sum(probability(a, w) for w in [*single, "never seen"]), 1)
    return {(i, t): (held[i], len(tokens(t)), sum(w in single for w in tokens(t)), n,
                     sum(math.log10(base(w)) for w in tokens(t)),
                     sum(math.log10(probability(a, b)) for a, b in zip(["start ", *tokens(t)], tokens(t))))
            for i, t, *_ in rows}


def test_equals_plain_computation(spark, monkeypatch):
    random.seed(5)
    words = [*"abcdefgh", "The", "the", "É", "of", "new word"]
    rows = [(i, " ".join(random.choices(words, range(1, 14), k=random.randrange(30))), "x") for i in range(120)]
    rows += [(500, None, "x"), (501, "", None), (502, " \n", "x"), (None, "of the of", "x"), (7, "the end", "x")]
    want = expected(rows)
    for size, spread in ((10**6, 10**6), (700, 10**6), (700, 40)):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        monkeypatch.setattr(language_model, "SPREAD", spread)
        docs = spark.createDataFrame([(*r, r[1]) for r in rows], "doc_id long, text string, block string, data string")
        got = language_model.score_texts(docs).collect()
        assert len(got) == len(rows)
        for n, row in enumerate(sorted(got, key=str)):
            fits = [w for (i, _), w in want.items() if i == row.doc_id and w[:4] == tuple(row[1:5])
                    and math.isclose(w[4], row.base_score, rel_tol=1e-9) and math.isclose(w[5], row.score, rel_tol=1e-9)]
            assert fits, row


def test_pairs_of_a_common_word_are_spread(spark, monkeypatch):
    tables, write = {}, common.stage
    monkeypatch.setattr(common, "stage", lambda df, label: tables.setdefault(label, write(df, label)))
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(language_model, "SPREAD", 100, raising=False)
    rows = [(i, " ".join(f"the w{i * 20 + n}" for n in range(20))) for i in range(200)]
    language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).count()
    sizes = Counter()
    for row in tables["model-pairs"].where("block >= 0").collect():
        sizes[row.part] += len(common.unpack(row.data, "u4", "u4", "f8", "u4")[0])
    assert max(sizes.values()) < 0.2 * sum(sizes.values())


def test_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
