"""The whole job in one call: load landing files, refresh counts, export the top 50.

Each stage runs only after the previous one succeeded; a failed stage leaves its own
and all later tables and exports at their previous versions.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.plans import counts as counts_plan
from hashtally.plans import export as export_plan
from hashtally.plans import loads
from hashtally.plans.storage import DEFAULT_DATABASE, open_table, publish
from hashtally.operators.quality import dedupe_posts
from hashtally.operators.records import input_file_audit, type_tweet_records, validated_landing_records
from hashtally.schemas import TWEET_COLUMNS

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    succeeded: bool
    stage: str
    documents: int = 0
    message: str = ""
    versions: dict[str, str] = field(default_factory=dict)


def _in_stages(stages: list[tuple[str, Callable[[], object]]]) -> RunReport:
    """Run the stages in order up to the first that fails.

    The last stage gives its version and the number of documents it exported.
    """
    versions: dict[str, str] = {}
    for name, stage in stages:
        try:
            versions[name] = stage()
        except Exception as failed:
            return RunReport(False, name, message=str(failed), versions=versions)
    versions[name], n = versions[name]
    log.info("exported %d documents", n)
    return RunReport(True, "done", documents=n, versions=versions)


def _count_and_export(spark: SparkSession, root: str, run_ts: dt.datetime | None, database: str) -> list:
    """The stages after the tweets table: replace the counts, then the export."""
    return [
        ("refresh_hashtag_counts", lambda: counts_plan.refresh_hashtag_counts(
            open_table(spark, root, loads.TWEETS_TABLE), root, run_ts, database)),
        ("export_top_hashtags", lambda: export_plan.export_top_hashtags(
            open_table(spark, root, counts_plan.COUNTS_TABLE), root, database)),
    ]


def full_run(files: DataFrame, root: str, run_ts: dt.datetime | None = None,
             database: str = DEFAULT_DATABASE) -> RunReport:
    """Validate and load ``files``, then refresh the counts table, then export."""
    audit = input_file_audit(files.select("path", "size_bytes", "body"))
    return _in_stages([
        ("audit_files", lambda: publish(audit, root, "file_audit", database=database)),
        ("load_tweets", lambda: loads.load_tweets(files, root, database)),
        *_count_and_export(files.sparkSession, root, run_ts, database),
    ])


def newest_posts(tweets: DataFrame, typed: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per id: its latest delivery, or else its most engaged stored row.

    ``typed`` holds accepted delivery records and ``landed`` good landing records with their
    file's ``modified_at``.  At equal times a delivery record wins over a landing record; then
    the higher record id, or file id and record number.
    """
    def version(rows: DataFrame, at: str, rank: int, *order: str) -> DataFrame:
        first, second = (F.col(o).cast("long") for o in order)
        return rows.where(F.col("id").isNotNull()).select(F.col("id"), F.struct(
            F.col(at).alias("delivered_at"), F.lit(rank).alias("rank"), first.alias("first"), second.alias("second"),
            F.struct(*TWEET_COLUMNS).alias("post")).alias("version"))

    stored = dedupe_posts(tweets).withColumns({"never": F.lit(None).cast("timestamp"), "none": F.lit(0)})
    versions = version(stored, "never", 0, "none", "none").unionByName(
        version(typed.withColumn("none", F.lit(0)), "received_at", 2, "record_id", "none")).unionByName(
        version(landed, "modified_at", 1, "file_id", "record_no"))
    return versions.groupBy("id").agg(F.max("version").alias("v")).select("v.post.*")


def consolidated_run(tweets: DataFrame, records: DataFrame, files: DataFrame, root: str, run_ts: dt.datetime | None = None,
                     database: str = DEFAULT_DATABASE) -> RunReport:
    """Combine stored posts, delivery records and landing files into one table of unique posts,
    then refresh the counts table and export.

    Bad records of both sources are set aside with a reason.  A failed stage ends the run and
    leaves the later outputs as they were.
    """
    checked = validated_landing_records(files)
    typed = type_tweet_records(records)
    bad = checked.where(F.col("reason").isNotNull()).select("path", F.col("record_no").cast("long"), "reason").unionByName(
        typed.where(F.col("error").isNotNull()).select(
            F.concat(F.lit("batch "), "batch_id").alias("path"), F.col("record_id").alias("record_no"), F.col("error").alias("reason")))
    landed = checked.where(F.col("reason").isNull()).join(files.select("file_id", "modified_at"), "file_id")
    posts = newest_posts(tweets, typed.where(F.col("error").isNull()), landed)
    return _in_stages([
        ("set_bad_records_aside", lambda: publish(bad, root, loads.QUARANTINE_TABLE, database=database)),
        ("write_unique_posts", lambda: loads.write_tweets_by_day(posts, root, database)),
        *_count_and_export(tweets.sparkSession, root, run_ts, database),
    ])


def run_folders(folders: dict[str, DataFrame], root: str, run_ts: dt.datetime | None = None,
                database: str = DEFAULT_DATABASE) -> dict[str, RunReport]:
    """A full run over each folder of files in turn, into the same tables and export.

    A run that fails at some stage leaves the later tables as the run before left them, and
    the next run still starts.
    """
    reports = {}
    for folder, files in folders.items():
        reports[folder] = report = full_run(files, root, run_ts, database)
        log.log(logging.INFO if report.succeeded else logging.WARNING, "run over %s ended at %s: %s", folder,
                report.stage, report.message or f"{report.documents} documents exported")
    return reports
