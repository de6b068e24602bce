"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes the documents its predecessor kept. Its result is written as Parquet in
the shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm import byte_bpe, credentials, decontaminate, language, minhash
from ratingfx.runtime import checkpoint_root


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those in none of the languages of the corpus."""
    return language.with_known_language(docs, language.fit(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts, but for items as short as common speech."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _with_length(decontaminate.remove_passages(docs, benchmark, least_words=decontaminate.COMMON_SPEECH_WORDS))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return _with_length(credentials.redact(docs, credentials.fit(credentials.pattern_findings(docs))))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as byte-level BPE ids."""
    return byte_bpe.encode(docs).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
