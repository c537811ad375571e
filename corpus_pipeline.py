"""From raw documents to training sequences.

Each stage works on everything its predecessor kept.  Its result is written as Parquet and
read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashtally.llm import decontamination, near_duplicates, packing, quality, secret_scan
from hashtally.llm.jobs import quality_model, vocabulary
from hashtally.llm.tables import keep, read


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.without_low_quality(docs, quality_model(spark, sf_dir))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents contaminated by benchmark items and cuts shorter passages of them."""
    return decontamination.without_benchmarks(docs, read(spark, sf_dir, "benchmark"))


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secret_scan.without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret scan", safe_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the folder's documents on."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
