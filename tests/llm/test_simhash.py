"""SimHash groups against comparing all fingerprints, on texts made up for the test."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from ledgerhouse.llm.simhash import drop_near_copies, fingerprint, grid_point, links, simhash_components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64))


def groups(values):
    """Component number of each value, by comparing all."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def texts():
    random.seed(1)
    vocabulary = [f"w{i}" for i in range(50)] + ["É", "The"]
    bases = [random.choices(vocabulary, k=n) for n in (300, 150, 80, 400)]
    found = []
    for _ in range(90):
        words = list(random.choice(bases))
        for _ in range(random.randrange(3)):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        found.append(" ".join(words))
    return found + [" ".join(random.choices(vocabulary, k=5)) for _ in range(20)] + ["one", "One two", "", None, " \t\n", "a\vb\fc d"]


def test_fingerprint():
    for text in texts():
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_equal_comparing_all(spark):
    rows = [(i * 3 % 1009, t, "x") for i, t in enumerate(texts())] + [(None, None, "x"), (5000, "one", "x"), (5000, "one", "x")]
    label = groups([plain_fingerprint(t) for _, t, _ in rows])
    least = {}
    for (i, *_), g in zip(rows, label):
        least[g] = min(x for x in (least.get(g), i) if x is not None) if (i, least.get(g)) != (None, None) else None
    want = sorted(((i, f"{plain_fingerprint(t):016x}", least[g]) for (i, t, _), g in zip(rows, label)), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    assert sorted(map(tuple, simhash_components(docs).collect()), key=str) == want
    kept = drop_near_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(least.values())
    assert simhash_components(docs.limit(0)).count() == 0


def test_links_join_exactly_the_close_values(spark):
    random.seed(2)
    values = {random.getrandbits(64) for _ in range(200)}
    for v in list(values)[:60]:
        for _ in range(3):
            values.add(v ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)))
    signed = [v - 2**64 if v >= 2**63 else v for v in sorted(values)]
    table = spark.createDataFrame([(v,) for v in signed], "value long")
    label = dict(zip(signed, groups(sorted(values))))
    found = list(range(len(signed)))
    place = {v: i for i, v in enumerate(signed)}
    for a, b in links(table).collect():
        old, new = found[place[a]], found[place[b]]
        found = [new if x == old else x for x in found]
    for i, v in enumerate(signed):
        for j in range(i):
            assert (found[i] == found[j]) == (label[v] == label[signed[j]])
    point = table.select("value", F.hex(grid_point()).alias("point")).collect()
    assert all(int(r.point, 16) == sum((r.value >> 2 * i & 3).bit_count() << 2 * i for i in range(32)) for r in point)
