"""Token counts and token files against the tokenizers themselves, on texts made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerhouse.llm.token_counts import token_counts
from ledgerhouse.llm.token_files import read_tokens, token_layout


def texts():
    random.seed(4)
    pieces = ["the", "The", " ", "  ", "\n", "\r\n", "\t", "'s", "'ll", "'S", "''", "It's", "12", "3½", "x²", "é", "É", "ß", "İ", "ŉ",
              "\xa0", "\x85", "\x1c", "\x0b", " ", "!", "...", "_", "#a", "<|endoftext|>", "<|startoftext|>", "<|", "\x00",
              "Σ", "ΟΔΟΣ", "漢字", "é", "🙂", "word", "Ǆ", "ª", "İstanbul", "\xad"]
    return ["".join(random.choices(pieces, k=random.randrange(1, 25))) for _ in range(1500)] + [
        None, "", " ", "a" * 20_000, "ab1 " * 5000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/word_bpe_49k.json", f"{folder}/byte_bpe_50k.json"


def test_counts_equal_the_tokenizer(spark, files):
    rows = [(i // 2 if i % 50 else None, t, "x") for i, t in enumerate(texts())]
    tokenizer = Tokenizer.from_file(files[0])
    want = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t, _ in rows]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), files[0])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), files[0]).count() == 0


def test_files_equal_the_tokenizer(spark, files, tmp_path):
    rows = [(i * 7919 % 100_003, t, "x") for i, t in enumerate(texts())]
    tokenizer = Tokenizer.from_file(files[1])
    at, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    path = str(tmp_path / "tokens")
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    got = token_layout(docs, files[1], path)
    assert sorted(map(tuple, got.collect())) == want
    few = read_tokens(spark, path, 500, 900)
    assert [r.doc_id for r in few.select("doc_id").collect()] == [w[0] for w in want if 500 <= w[0] <= 900]
    file = next(p for p in (tmp_path / "tokens").iterdir() if p.suffix == ".parquet")
    column = pq.ParquetFile(file).metadata.row_group(0).column(4)
    assert "RLE_DICTIONARY" in column.encodings and column.has_offset_index


def test_odd_rows(spark, files):
    rows = [(None, "b"), (None, "a"), (3, "same"), (3, "same"), (1, None)]
    got = token_layout(spark.createDataFrame(rows, "doc_id long, text string"), files[1]).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 1, 3, 3]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert token_layout(spark.createDataFrame([], "doc_id long, text string"), files[1]).count() == 0
