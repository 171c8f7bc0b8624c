"""Each corpus operator applied to its whole table, with one summary row per record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.benchmark_overlap import find_benchmark_passages
from depotlens.llm.collocations import mine_phrases
from depotlens.llm.html_content import extract_articles
from depotlens.llm.language_id import fit_languages, held_out, predicted_language
from depotlens.llm.near_duplicates import NearSettings, near_duplicate_groups
from depotlens.llm.packing import pack_documents
from depotlens.llm.repeated_spans import remove_repeats
from depotlens.llm.secret_scan import find_secrets
from depotlens.llm.source_mix import mix_sources
from depotlens.llm.tables import corpus_table
from depotlens.llm.token_counts import count_tokens
from depotlens.llm.url_rules import judge_urls
from depotlens.llm.vector_search import nearest_neighbours

#: Hosts and paths with a fixed verdict; all other pages are allowed.
URL_RULES = """SELECT * FROM VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules (host, path, verdict)"""


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts per pattern, a digest of the pattern findings, and all spans."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    found = find_secrets(corpus_table(spark, root, "documents"))
    fixed = F.filter("findings", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, the longest fitting URL rule and the verdict of each page."""
    return judge_urls(corpus_table(spark, root, "pages"), spark.sql(URL_RULES))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes, and the shards that get its copies."""
    return mix_sources(corpus_table(spark, root, "documents")).drop("source")


def document_tokens(spark: SparkSession, root: str, vocabulary: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context length.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    counted = count_tokens(corpus_table(spark, root, "documents"), path, words_apart=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, by pairs of adjacent words, and which document stays."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents"), NearSettings(words=2))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the benchmark in each document, with their place and number of changed words."""
    return find_benchmark_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from learning."""
    docs = corpus_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page and its length."""
    return extract_articles(corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many of them repeat earlier documents, and a digest of the others."""
    cut = remove_repeats(corpus_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(corpus_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Place of each piece of a document in training sequences of 2048 tokens, with a checksum of its ids.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    pieces = pack_documents(corpus_table(spark, root, "documents"), path, words_apart=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
