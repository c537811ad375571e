"""Loading landing CSV files and delivery records into the day-partitioned tweets table.

The tweets table is partitioned by ``day`` (the UTC date of ``date``; NULL dates go to
their own partition) and each file is sorted by ``user_name``.  Rows are rebalanced on
``day`` before the write, so adaptive execution splits a day holding a large share of
the rows over several tasks instead of one.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.operators.quality import DEDUPE_POSTS_SQL
from hashtally.operators.records import TYPE_TWEET_RECORDS_SQL, type_tweet_records, validated_landing_records
from hashtally.plans.storage import (
    DEFAULT_DATABASE,
    Layout,
    create_table,
    publish,
)
from hashtally.schemas import STORED_TWEET_SCHEMA, TWEET_COLUMNS

log = logging.getLogger(__name__)

TWEETS_TABLE = "tweets"
QUARANTINE_TABLE = "tweets_quarantine"
EMPTY_FILES_TABLE = "empty_landing_files"
TWEETS_LAYOUT = Layout(partition_by=("day",), rebalance_by=("day",), sort_within=("day", "user_name"))
# Examples of rejected input quoted in an error message.
EXAMPLES = 20
# Starts the message of a record that ends a load.
BAD_RECORD = "bad record"


class LoadRejected(Exception):
    """The input broke a load rule; the table was left as it was."""


def with_day(tweets: DataFrame) -> DataFrame:
    return tweets.select(*TWEET_COLUMNS, F.to_date("date").alias("day"))


def empty_files(files: DataFrame) -> DataFrame:
    """Zero-byte landing files; only the path and size columns are read."""
    return files.where(F.col("size_bytes") == 0).select("path", "size_bytes")


def write_tweets_by_day(tweets: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> str:
    """Replace the tweets table with ``tweets`` laid out by day; returns the version."""
    return publish(with_day(tweets), root, TWEETS_TABLE, TWEETS_LAYOUT, database=database)


def _stop_at_bad(records: DataFrame) -> DataFrame:
    """The good records; reading a bad one ends the job and names the record."""
    place = F.concat_ws(" ", F.lit(BAD_RECORD), F.col("record_no"), F.lit("of"), F.col("path"), F.lit("fails on"), "reason")
    checked = F.when(F.col("reason").isNotNull(), F.raise_error(place)).otherwise(F.col("id"))
    return records.select(checked.alias("id"), *TWEET_COLUMNS[1:], "day")


def load_tweets(files: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> str:
    """Load every landing file into the tweets table, replacing its content.

    A zero-byte file or any bad record rejects the whole load (``LoadRejected``) and the
    table keeps its previous version.  Records are checked as they are parsed, before the
    rows of any day are gathered, so the first bad one ends the load and no copy of the
    table is left behind.
    """
    found = [r.path for r in empty_files(files).limit(EXAMPLES).collect()]
    if found:
        raise LoadRejected(f"zero-byte landing files, e.g. {found}")
    try:
        return publish(_stop_at_bad(validated_landing_records(files)), root, TWEETS_TABLE, TWEETS_LAYOUT, database=database)
    except Exception as failed:
        bad = re.search(f"({BAD_RECORD} .*? fails on [a-z_]+)", str(failed))
        if bad is None:
            raise
        raise LoadRejected(bad[1]) from failed


@dataclass(frozen=True)
class LoadReport:
    """How the load of one folder ended; ``message`` says why it was rejected."""

    folder: str
    succeeded: bool
    message: str = ""


def create_tweets_table(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> None:
    """Create the empty tweets table, unless it exists."""
    create_table(spark, root, TWEETS_TABLE, STORED_TWEET_SCHEMA, TWEETS_LAYOUT, database)


def load_folders(folders: dict[str, DataFrame], root: str, database: str = DEFAULT_DATABASE) -> list[LoadReport]:
    """Load several folders of files one after the other into the same table.

    Each load replaces the table or leaves it as it was; a rejected one is reported, and the
    next still runs.  The table exists afterwards, even if every load was rejected.
    """
    reports = []
    for folder, files in folders.items():
        create_tweets_table(files.sparkSession, root, database)
        try:
            load_tweets(files, root, database)
            reports.append(LoadReport(folder, True))
        except LoadRejected as rejected:
            log.warning("load of %s rejected: %s", folder, rejected)
            reports.append(LoadReport(folder, False, str(rejected)))
    return reports


def load_tweets_quarantine(files: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> dict[str, str]:
    """Load good records into the tweets table and set bad ones aside with a reason.

    Returns the published versions: ``tweets`` (16 columns, ``day`` and ``path``),
    ``quarantine`` (``path, record_no, reason``) and ``empty_files``.  Records are
    parsed once and kept on the executors for both writes.
    """
    records = validated_landing_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zero = publish(empty_files(files), root, EMPTY_FILES_TABLE, database=database)
        bad = records.where(F.col("reason").isNotNull()).select("path", "record_no", "reason")
        quarantine = publish(bad, root, QUARANTINE_TABLE, Layout(rebalance_by=("path",)), database=database)
        good = records.where(F.col("reason").isNull()).select(*TWEET_COLUMNS, "day", "path")
        tweets = publish(good, root, TWEETS_TABLE, TWEETS_LAYOUT, database=database)
    finally:
        records.unpersist()
    return {"tweets": tweets, "quarantine": quarantine, "empty_files": zero}


def accepted_records(records: DataFrame) -> DataFrame:
    """The typed delivery records that may replace posts: no error, and an id."""
    return type_tweet_records(records).where(F.col("error").isNull() & F.col("id").isNotNull())


def latest_posts(typed: DataFrame) -> DataFrame:
    """The latest delivered version of each id among accepted records: latest
    ``received_at``, then highest ``record_id``.  One ``max`` over a struct per id, partial
    on every task."""
    key = F.struct(F.col("received_at"), F.col("record_id"), *[F.col(c) for c in TWEET_COLUMNS])
    winners = typed.groupBy(F.col("id").alias("_id")).agg(F.max(key).alias("w"))
    return winners.select(*[F.col(f"w.{c}").alias(c) for c in TWEET_COLUMNS])


def merged_tweets(tweets: DataFrame, records: DataFrame) -> DataFrame:
    """Tweets with the latest valid delivery of each id in place of its older rows."""
    return with_latest(tweets, accepted_records(records))


def with_latest(tweets: DataFrame, typed: DataFrame) -> DataFrame:
    """``tweets`` with the latest of the accepted records of each id in place of its rows.

    The rows to keep are an anti join on id; rows with a NULL id bypass the join entirely.
    """
    winners = latest_posts(typed)
    unkeyed = tweets.where(F.col("id").isNull()).select(*TWEET_COLUMNS)
    # The ids to replace are the distinct valid ids: a cheap hash aggregate, so the
    # winning rows (a sort-based aggregate over whole records) are computed once.
    replaced = typed.select("id").distinct()
    keyed = tweets.where(F.col("id").isNotNull()).join(replaced, "id", "left_anti")
    return unkeyed.unionByName(keyed.select(*TWEET_COLUMNS)).unionByName(winners)


def merge_tweet_records(tweets: DataFrame, records: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> str:
    """Upsert the valid delivery records into the tweets table as a new version."""
    return publish(with_day(merged_tweets(tweets, records)), root, TWEETS_TABLE, TWEETS_LAYOUT, database=database)


# Reference SQL (DuckDB), used by the tests.
WRITE_TWEETS_BY_DAY_SQL = f"SELECT {', '.join(TWEET_COLUMNS)}, CAST(date AS DATE) AS day FROM tweets"
MERGE_TWEET_RECORDS_SQL = f"""
WITH typed AS ({TYPE_TWEET_RECORDS_SQL}),
source AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) AS r
        FROM typed WHERE error IS NULL AND id IS NOT NULL)
    WHERE r = 1
)
SELECT {', '.join(TWEET_COLUMNS)} FROM tweets t
WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM source)
UNION ALL
SELECT {', '.join(TWEET_COLUMNS)} FROM source
"""
_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in TWEET_COLUMNS)
RELOAD_CHANGES_SQL = f"""
WITH typed AS ({TYPE_TWEET_RECORDS_SQL}),
n AS (SELECT * FROM typed WHERE error IS NULL AND id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) = 1),
o AS ({DEDUPE_POSTS_SQL}),
compared AS (
    SELECT coalesce(o.id, n.id) AS id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
           CASE WHEN o.id IS NULL OR n.id IS NULL THEN []::VARCHAR[]
                ELSE list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) END AS changed_columns
    FROM o FULL JOIN n ON o.id = n.id)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""
