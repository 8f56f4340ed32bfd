"""Ready-to-run corpus jobs: each takes (session, tables folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import filter_audit, main_text, mixing, packing, quality, repeats, secrets, simhash, token_counts, toxicity, whitening


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Length and digest of every document once passages of 35 words that occur twice are gone."""
    kept = repeats.remove_repeats(_documents(spark, tables), least_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicates(_documents(spark, tables), shingle=4, max_bits=4)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables), capacity=2048)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    verdicts = quality.quality_verdicts(_documents(spark, tables))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's place in a fair interleaving of all sources."""
    return mixing.mixing_order(_documents(spark, tables))


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    found = secrets.scan_secrets(_documents(spark, tables))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spelled = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_list(spelled), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{tables}/embeddings.parquet"), components=4)


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of the filters."""
    return filter_audit.audit_filters(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
