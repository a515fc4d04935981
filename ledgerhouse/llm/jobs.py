"""The corpus operators applied to the tables of a folder, with production settings.

Each job takes a session and the folder that holds documents.parquet (and benchmark.parquet), works on the whole
table and returns its full result. Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.byte_pairs import round_trip
from ledgerhouse.llm.common import documents
from ledgerhouse.llm.decontamination import contaminated
from ledgerhouse.llm.exact_dedup import exact_duplicates
from ledgerhouse.llm.language_id import languages_held_out
from ledgerhouse.llm.language_model import score_texts
from ledgerhouse.llm.lexical_search import build_index, search
from ledgerhouse.llm.line_dedup import remove_repeated_chunks
from ledgerhouse.llm.mixing import mix_sources
from ledgerhouse.llm.simhash import simhash_components
from ledgerhouse.llm.suffix_dedup import remove_repeated_bytes
from ledgerhouse.llm.token_counts import token_counts
from ledgerhouse.llm.token_files import token_layout


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes from earlier documents, and a digest of the rest."""
    return remove_repeated_bytes(documents(spark, sf_dir)).drop("kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its size, in random order."""
    return mix_sources(documents(spark, sf_dir))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every text under a back-off model learned from six sevenths of the documents."""
    return score_texts(documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or most of one, with the place and length of the overlap."""
    return contaminated(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    return languages_held_out(documents(spark, sf_dir))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the multi-line passages that an earlier document has."""
    return remove_repeated_chunks(documents(spark, sf_dir))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_components(documents(spark, sf_dir))


def token_file_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus written as token files, and each document's place and checksum read back from them."""
    return token_layout(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(documents(spark, sf_dir))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by their shared words."""
    return search(build_index(documents(spark, sf_dir)), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return round_trip(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
