"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (session, documents, tables folder) and works on all that the stage before it
kept; its result is written and read again. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import staged
from tillroll.llm.mixing import mixed
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import keep_good
from tillroll.llm.secrets import redact_secrets
from tillroll.llm.simhash import keep_one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their language and source."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, shingle=4, max_bits=4)


def secret_scan(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return docs.withColumn("text", redact_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, and their ``place`` in an order that keeps every source near its target weight."""
    return mixed(docs).withColumn("place", F.monotonically_increasing_id())


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where every piece of the documents goes in sequences of 2048 tokens, which follow the mixed order."""
    return pack_documents(docs, capacity=2048, place_col="place")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
