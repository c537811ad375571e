"""Incremental, restartable loading of landing files, each file exactly once.

Files are loaded in chunks.  A chunk's good records go to ``data/chunk=<id>/day=...``
and its bad records to ``quarantine/chunk=<id>``; only after both writes succeed are the
chunk's file ids appended to the ``commits`` log.  A restarted run skips every file in
the log.  Readers take, for each file, the first chunk that committed it, so a chunk
interrupted mid-write (never committed) contributes nothing and a file is never read
twice even if a retry committed it again.  Chunk ids are new for every attempt, so no
attempt ever overwrites another's files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hashtally.operators.records import validated_landing_records
from hashtally.plans.loads import empty_files
from hashtally.schemas import TWEET_COLUMNS, STORED_TWEET_SCHEMA
from hashtally.session import prepare

OUTPUT_COLUMNS = TWEET_COLUMNS + ["day", "path"]


def _paths(root: str) -> dict[str, str]:
    base = root.rstrip("/")
    return {k: f"{base}/{k}" for k in ("data", "quarantine", "commits", "empty_files")}


def new_chunk_id(tag: str = "c") -> str:
    return f"{tag}{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}{uuid.uuid4().hex[:8]}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


COMMIT_SCHEMA = "file_id bigint, chunk string, committed_at timestamp"


def ensure_log(spark: SparkSession, root: str) -> None:
    """Create the commit log if absent: appending no rows only writes its schema."""
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(_paths(root)["commits"])


def committed_files(spark: SparkSession, root: str) -> DataFrame | None:
    """``file_id, chunk``: the first chunk that committed each file."""
    log = _read_or_none(spark, _paths(root)["commits"])
    if log is None:
        return None
    first = log.groupBy("file_id").agg(F.min(F.struct("committed_at", "chunk")).alias("c"))
    return first.select("file_id", F.col("c.chunk").alias("chunk"))


def pending_files(files: DataFrame, root: str) -> DataFrame:
    done = committed_files(files.sparkSession, root)
    return files if done is None else files.join(done.select("file_id"), "file_id", "left_anti")


def load_chunk(files: DataFrame, root: str, chunk: str) -> None:
    """Load one chunk of files and then commit it."""
    paths = _paths(root)
    records = validated_landing_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = records.where(F.col("reason").isNull()).select("file_id", *OUTPUT_COLUMNS)
        good.hint("rebalance", "day").sortWithinPartitions("day", "user_name").write.mode(
            "errorifexists"
        ).partitionBy("day").parquet(f"{paths['data']}/chunk={chunk}")
        bad = records.where(F.col("reason").isNotNull()).select("file_id", "path", "record_no", "reason")
        bad.write.mode("errorifexists").parquet(f"{paths['quarantine']}/chunk={chunk}")
        empty_files(files).write.mode("errorifexists").parquet(f"{paths['empty_files']}/chunk={chunk}")
    finally:
        records.unpersist()
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    files.select("file_id", F.lit(chunk).alias("chunk"), stamp.alias("committed_at")).write.mode(
        "append"
    ).parquet(paths["commits"])


FILES_PER_CHUNK = 1000


def resume_file_load(files: DataFrame, root: str, chunks: int | None = None,
                     max_chunks: int | None = None, files_per_chunk: int = FILES_PER_CHUNK) -> int:
    """Load the files not yet committed, in chunks of neighbouring file ids.

    A chunk is a range of ids, so its filter reaches the scan, which skips the bodies of
    other chunks' files where the stored ids are in some order.  Without ``chunks`` there is one chunk per ``files_per_chunk`` pending files, so a
    chunk's size, and what a stop can cost, stays bounded.  ``max_chunks`` stops the run
    early (as a stopped run would); a later call resumes.  Returns how many chunks were
    committed.
    """
    ensure_log(prepare(files.sparkSession), root)
    pending = pending_files(files, root)
    if chunks is None:
        chunks = max(1, -(-pending.select("file_id").count() // files_per_chunk))
    # Quantiles of the ids part the chunks; their sizes differ by a tenth or so.
    inner = pending.approxQuantile("file_id", [n / chunks for n in range(1, chunks)], 0.05 / chunks) if chunks > 1 else []
    ends = [*sorted({int(end) for end in inner}), None]
    done = 0
    for after, end in zip([None, *ends], ends):
        if max_chunks is not None and done >= max_chunks:
            break
        chunk = files
        if after is not None:
            chunk = chunk.where(F.col("file_id") > after)
        if end is not None:
            chunk = chunk.where(F.col("file_id") <= end)
        load_chunk(pending_files(chunk, root), root, new_chunk_id())
        done += 1
    return done


def loaded_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The table as committed: 16 tweet columns, ``day`` and ``path``, each file once."""
    done = committed_files(spark, root)
    data = _read_or_none(spark, _paths(root)["data"])
    if done is None or data is None:
        return spark.createDataFrame([], STORED_TWEET_SCHEMA).withColumn("path", F.lit(None).cast("string"))
    kept = data.join(done, ["file_id", "chunk"], "left_semi")
    return kept.select(*OUTPUT_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame | None:
    done = committed_files(spark, root)
    bad = _read_or_none(spark, _paths(root)["quarantine"])
    if done is None or bad is None:
        return None
    return bad.join(done, ["file_id", "chunk"], "left_semi").select("path", "record_no", "reason")
