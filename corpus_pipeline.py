"""A training corpus from raw documents: five stages, each reading what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.llm.benchmark_overlap import without_benchmark_passages
from depotlens.llm.language_id import in_known_language
from depotlens.llm.near_duplicates import without_near_duplicates
from depotlens.llm.secret_scan import redact_secrets
from depotlens.llm.source_mix import mixed_documents
from depotlens.llm.tables import corpus_table, stored


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose text is null, has no letter or resembles no learned language, however long it is."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, corpus_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and drops documents until sources have their target weights, and deals them to shards."""
    return mixed_documents(docs)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents table under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
