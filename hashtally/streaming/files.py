"""Ingesting landing CSV files as they appear, each exactly once.

Each micro-batch of new files is loaded as one chunk of the resumable load (see
``hashtally.plans.resumable``): good records to the table, bad ones to quarantine,
zero-byte files to their report, and the chunk's files to the commit log.  Files
already committed are skipped, so a micro-batch replayed after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashtally.plans import resumable
from hashtally.session import prepare
from hashtally.streaming.ledger import run_available


def stream_file_ingest(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Load landing files arriving under ``source``; returns the table as committed."""
    schema = prepare(spark).read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    resumable.ensure_log(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        pending = resumable.pending_files(batch, root)
        resumable.load_chunk(pending, root, resumable.new_chunk_id(f"e{epoch}x"))

    run_available(reader.parquet(source), handle, f"{root}/checkpoint")
    return resumable.loaded_tweets(spark, root)
