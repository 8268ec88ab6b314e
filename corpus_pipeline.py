"""A training corpus from raw documents, in stages that each store their result.

    language      keeps documents in a language that was recognised
    copies        keeps one document of each group of near copies
    benchmark     drops documents that hold items of the benchmark
    privacy       replaces personal data and secrets by surrogates
    tokens        encodes the texts and decodes them again
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import byte_bpe, decontamination, language_id, near_duplicates, surrogates
from surveyspark.session import stored
from surveyspark.sources.tables import table_path

LEAST_CERTAIN = 0.4  # mean probability of a document's language


def recognised_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language the network tells; without labels to learn from, all stay.

    Null texts and texts without letters have no language, so they go.
    """
    net = language_id.fit(docs, F.lit(True))
    if net is None:
        return docs
    return language_id.with_language(docs, net).filter(F.col("score") >= LEAST_CERTAIN).select(*docs.columns)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; texts without words all stay."""
    found = near_duplicates.near_duplicate_components(docs)
    copies = found.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    leaks = decontamination.leaked_items(docs, spark.read.parquet(table_path(root, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, root: str, key: bytes | None = None) -> DataFrame:
    """Surrogates for personal data and secrets; without a secret key, a run draws its own."""
    replaced = surrogates.replace_entities(docs, key or secrets.token_bytes(32))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, text), the text as decoded from the ids."""
    return byte_bpe.round_trip(docs).select("doc_id", byte_bpe.token_count(), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", recognised_languages),
    ("copies", one_of_each_copy),
    ("benchmark", without_test_items),
    ("privacy", with_surrogates),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
