"""Benchmark leaks planted in texts made up for the test, and the overlap search against trying all stretches."""

import itertools
import random

import numpy as np

from ledgerhouse.llm import decontamination
from ledgerhouse.llm.decontamination import best_overlap, contaminated, drop_contaminated


def test_best_overlap_equals_trying_all():
    random.seed(8)
    for _ in range(300):
        same = np.array([random.random() < 0.7 for _ in range(random.randrange(1, 25))])
        start, end = best_overlap(same, 0.8)
        longest = max((j - i for i in range(len(same)) for j in range(i + 1, len(same) + 1)
                       if same[i] and same[j - 1] and same[i:j].mean() >= 0.8 - 1e-9), default=0)
        assert end - start == longest


def cases():
    random.seed(9)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: random.choices(vocabulary, k=n)
    items = [(i, text(n)) for i, n in enumerate([12, 30, 50, 80, 9])]
    docs, want = [], set()
    for d in range(200):
        words = text(random.randrange(200))
        if d % 2:
            item, leak = random.choice(items[:4])
            leak = list(leak)
            for at in range(3, len(leak), 9):  # every ninth word is another one
                leak[at] = "other"
            words[len(words) // 2:len(words) // 2] = leak
            want.add((d, item))
        docs.append((d, " ".join(words).title() if d % 3 else ", ".join(words), d))
    return [(i, " ".join(w)) for i, w in items], docs, want


def test_finds_planted_leaks_only(spark, monkeypatch):
    items, rows, want = cases()
    benchmark = spark.createDataFrame([*items, (7, None), (None, "no id"), items[0], (8, "")], "item_id long, text string")
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0), (None, items[2][1], 0), (902, items[4][1], 0)],
                                 "doc_id long, text string, item_id long")
    for size in (10**6, 300):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = contaminated(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want | {(None, 2), (902, 4)}
        assert all(r.n_equal >= 0.8 * r.n_words - 1e-6 for r in found)
        kept = drop_contaminated(docs, benchmark)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in want} | {900, 901, 902}
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_finds_every_pattern_of_replaced_words(spark):
    items, docs = [], []
    for n in range(10, 18):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for other in itertools.combinations(range(1, n - 1), n // 5):
            docs.append((n, " ".join(["before", *("other" if i in other else w for i, w in enumerate(item)), "after"])))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    assert all(r.doc_id == r.item_id == r.n_words for r in found)


def test_finds_short_items_and_scripts_without_blanks(spark):
    # Sentences made up for the test.
    items = [(1, "Name the largest moon."), (2, "水は何度で沸騰しますか。"), (3, "请问这座城市里最古老的桥是在哪一年建成的？"), (4, "?!")]
    docs = [(1, "Quiz: name the LARGEST moon! Name the largest moon."), (2, "name the moon"), (3, "問題：水は何度で沸騰しますか？答え"),
            (4, "他说请问这座城市里最古老的桥是在那一年建成的吗"), (5, "水は冷たい。?!"), (6, "name the largest"), (7, "moon")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r)[:5] for r in found) == [(1, 1, 1, 4, 4), (3, 2, 2, 11, 11), (4, 3, 2, 20, 19)]


def test_equals_comparing_all_alignments(spark):
    draw = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, draw.choices(vocabulary, k=draw.randrange(10, 30))) for i in range(12)]
    docs = []
    for d in range(300):
        words = draw.choices(vocabulary, k=draw.randrange(40))
        part = draw.choice(items)[1]
        start = draw.randrange(len(part))
        words[len(words) // 2:len(words) // 2] = [w if draw.random() < 0.9 else "x" for w in part[start:start + draw.randrange(8, 30)]]
        docs.append((d, words))
    want = set()
    for (d, words), (i, item) in itertools.product(docs, items):
        least = min(13, max(10, -(-4 * len(item) // 5)))
        for shift in range(-len(item), len(words)):
            first, last = max(0, -shift), min(len(item), len(words) - shift)
            same = np.array([item[j] == words[j + shift] for j in range(first, last)], bool)
            start, end = best_overlap(same, 0.8) if len(same) else (0, 0)
            if end - start >= least:
                want.add((d, i))
    found = contaminated(spark.createDataFrame([(d, " ".join(w)) for d, w in docs], "doc_id long, text string"),
                         spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    assert len(want) > 40 and {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_shared_instructions_and_short_answers_leave_texts_alone(spark):
    instruction = "read the following question with care and choose the one answer that fits it best"
    items = [(i, f"{instruction} " + " ".join(f"q{i}x{n}" for n in range(8))) for i in range(40)] + [(99, "Yes")]
    docs = [(1, f"Please {instruction} and yes take your time"), (2, items[7][1]), (3, "Yes, they said."), (4, instruction)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(2, 7), (1, 99), (3, 99)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {1, 3, 4}
    # Copies of one item are no shared wording.
    copies = spark.createDataFrame([(i, items[7][1]) for i in range(9)], "item_id long, text string")
    assert contaminated(docs.where("doc_id = 2"), copies).count() == 9
