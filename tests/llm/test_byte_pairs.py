"""Tree encoding against the tokenizer over whole texts, on texts made up for the test."""

import hashlib
import os
import random

import pytest

from ledgerhouse.llm.byte_pairs import (decode_documents, decode_ids, encode_documents, encode_text, load_encoder,
                                        round_trip)

PIECES = ["the", "The", " ", "  ", "\n", "\r\n", "\t", "'s", "'re", "'", "it's", "12", "3½", "é", "é", "\xa0", "\x85", "\x1c",
          "!", "...", ".", "'.", ",re", "<|endoftext|>", "\x00", "漢字", "。", "🙂", "word", "aaaa", "re", "ll", " ", "　"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts(count, most):
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randrange(1, most))) for _ in range(count)]


def test_any_cut_gives_the_same_ids(ranks):
    with open(ranks, "rb") as file:
        encoder = load_encoder(file.read())
    for text in texts(1500, 60) + ["a" * 3000, "ab" * 700 + " " * 900 + "x", "漢字" * 500, "'" * 400 + "re"]:
        want = encoder.encode_ordinary(text)
        for leaf in (1, 7, 50):
            assert encode_text(text, encoder.encode_ordinary, leaf) == want, text
        assert decode_ids(want, encoder.decode_bytes, 3) == text.encode()


def test_documents(spark, ranks):
    with open(ranks, "rb") as file:
        encoder = load_encoder(file.read())
    rows = [(i // 2 if i % 20 else None, t, "x") for i, t in enumerate(texts(150, 80) + [None, "", "z" * 999])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    want = sorted(((i, encoder.encode_ordinary(t or "")) for i, t, _ in rows), key=str)
    for segment in (40, 65_536):
        found = decode_documents(encode_documents(docs, ranks, segment), ranks).collect()
        assert sorted(((r.doc_id, r.ids) for r in found), key=str) == want
        assert sorted(bytes(r.decoded) for r in found) == sorted((t or "").encode() for _, t, _ in rows)


def test_digests(spark, ranks):
    row = round_trip(spark.createDataFrame([(4, "the the")], "doc_id long, text string"), ranks).first()
    assert tuple(row) == (4, 2, hashlib.sha256(b"1169 262").hexdigest(), hashlib.sha256(b"the the").hexdigest())
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
