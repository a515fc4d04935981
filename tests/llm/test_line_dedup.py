"""Removal of repeated passages against a search for all repeated runs of lines, on texts made up for the test."""

import random

from ledgerhouse.llm import line_dedup
from ledgerhouse.llm.line_dedup import remove_repeated_chunks


def expected(rows):
    """Compares the text from each line on with the text from every earlier line on, as far as they agree."""
    places, docs, found = {}, [], []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], (r[1] or "").encode())):
        lines, repeated = (text or "").split("\n"), set()
        docs.append(lines)
        for i, line in enumerate(lines):
            for d, j in places.get(line, []):
                # Within a document, a passage ends before its repetition starts.
                other = docs[d][j:i] if d == len(docs) - 1 else docs[d][j:]
                size = 0
                while size < min(len(other), len(lines) - i) and other[size] == lines[i + size]:
                    size += 1
                if size >= 2:
                    repeated.update(range(i, i + size))
            places.setdefault(line, []).append((len(docs) - 1, i))
        kept = [line for i, line in enumerate(lines) if i not in repeated]
        stretches = sum(i - 1 not in repeated for i in repeated)
        found.append((doc_id, len(lines), len(repeated), stretches, "\n".join(kept)))
    return sorted(found, key=str)


def corpus():
    random.seed(10)
    lines = [f"line {i} é" for i in range(3000)]
    passage = random.sample(lines, 20)
    rows = []
    for i in range(120):
        own = random.sample(lines, random.randrange(1, 15))
        rows.append((i, "\n".join(own[:5] + passage * (i % 3 == 0) + own[5:]), "x"))
    # Passages of two to nine lines, each in two documents with other lines around it.
    for i in range(40):
        short = [f"short {i} {n}" for n in range(2 + i % 8)]
        rows += [(200 + 2 * i + n, "\n".join([f"above {i} {n}", *short, f"below {i} {n}"]), "x") for n in range(2)]
    return rows + [(500, None, "x"), (501, "", "x"), (502, "\n" * 50, "x"), (503, "\n" * 50, "x"), (None, rows[3][1], "x"),
                   (504, rows[0][1], "x"), (504, rows[0][1], "x")]


def test_equals_plain_pass(spark, monkeypatch):
    rows = corpus()
    for size in (10**6, 900):
        monkeypatch.setattr(line_dedup, "BLOCK_BYTES", size)
        docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
        assert sorted(map(tuple, remove_repeated_chunks(docs, min_words=0).collect()), key=str) == expected(rows)
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_removal_does_not_depend_on_what_stands_before(spark):
    lines = [f"sentence {i}" for i in range(200)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new first line", *lines[7:]])), (3, "\n".join(lines[50:52]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_chunks(docs, min_words=0).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == {
        1: (0, rows[0][1]), 2: (193, "new first line"), 3: (2, "")}


def test_short_repeated_lines_stay(spark):
    # Two source files made up for the test, which share a method, blank lines and a licence.
    licence = "\n".join(f"# The holder grants everyone the use of part {i} of this file without charge." for i in range(5))
    body = "\n\nclass {}:\n    def __init__(self, value):\n        self.value = value\n\n    def get(self):\n        return self.value\n"
    texts = [licence + body.format(name) for name in ("First", "Second")]
    found = remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept[0] == texts[0] and "holder" not in kept[1]
    compile(kept[1], "second", "exec")
    assert "return self.value" in kept[1]
