"""From raw documents to token files: the corpus operators as one pipeline.

Each stage takes the session, the documents that its predecessor kept and the folder of the source tables, and returns
the documents that go on. run() writes every stage's result as Parquet to the shared checkpoint folder and reads it
back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.common import documents, stage
from ledgerhouse.llm.decontamination import drop_contaminated
from ledgerhouse.llm.jobs import tokenizer_file
from ledgerhouse.llm.language_id import fit_languages, predict_languages
from ledgerhouse.llm.mixing import mix_sources
from ledgerhouse.llm.simhash import drop_near_copies
from ledgerhouse.llm.token_files import token_layout


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language at all (und).

    A low score is no reason to drop one: texts that mix languages have it too. If the corpus has no language labels
    to learn from, nothing is dropped.
    """
    net = fit_languages(docs)
    return predict_languages(docs, net).where("lang_pred <> 'und'").select(*docs.columns) if net else docs


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item or most of one."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that each source's share follows the square root of its size, in random order."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the mixed corpus as token files and returns each document's place in them."""
    return token_layout(docs, tokenizer_file("byte_bpe_50k.json"), in_order=False)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
