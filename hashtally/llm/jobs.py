"""Each operator applied to a folder's tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.llm import (
    clustering,
    collocations,
    decontamination,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from hashtally.llm.labelled import fold
from hashtally.llm.tables import read


def vocabulary() -> str:
    """The vocabulary file that lengths and sequences are measured in."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near duplicates it is in."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence."""
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(read(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    placed = sharding.place_on_shards(read(spark, folder, "documents").select("doc_id"))
    return placed.select("doc_id", "slot", "shard")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.secret_digest(secret_scan.find_secrets(read(spark, folder, "documents")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data_digest(personal_data.find_personal_data(read(spark, folder, "documents")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also occurs in benchmark items, and in which."""
    found = decontamination.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), decontamination.hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a quarter of the labels is held out."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.learn_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
                        "found.spans")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The classifier learnt from the folder's labels that are not held out."""
    labels = read(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return quality.learn_quality(read(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is; a fifth of the labels is held out."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality_model(spark, folder)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.LEAST_SCORE).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = read(spark, folder, "embeddings").where(neighbours.usable(F.col("embedding"))).select(
        "vec_id", whole.alias("vector"))
    found = neighbours.nearest(rows.where(F.col("vec_id") % 50 == 0), rows, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    found = main_text.extract_main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 components in one of 40 clusters, after five rounds."""
    rows = read(spark, folder, "embeddings").where(F.size("embedding") == 64).select(
        "vec_id", clustering.whole_numbers(F.col("embedding")).alias("vector")).where(F.col("vector").isNotNull())
    assigned, centroids = clustering.cluster(rows, clustering.first_by_hash(rows, 40, "2:"), rounds=5)
    return clustering.described(assigned.withColumnRenamed("id", "vec_id"), centroids)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.collocations(read(spark, folder, "documents"))
