"""Writing the counts table: full refresh, incremental upsert and repair.

The counts table holds ``hashtag, count, timestamp`` (all required), partitioned by the
run's UTC day and range-partitioned on ``hashtag`` so each file covers a contiguous
range of tags (Parquet min/max statistics then skip files for a tag lookup).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.functions.hashtags import MENTIONS_CTE_SQL
from hashtally.operators.daily import daily_hashtag_counts
from hashtally.operators.mentions import hashtag_counts, tags_only
from hashtally.operators.quality import dedupe_prior_counts
from hashtally.plans.days import read_days, replace_days
from hashtally.plans.loads import MERGE_TWEET_RECORDS_SQL, accepted_records, latest_posts
from hashtally.schemas import COUNTS_SCHEMA
from hashtally.plans.storage import (
    DEFAULT_DATABASE,
    Layout,
    create_table,
    current_version,
    new_version_path,
    point_table,
    record_current,
    require_not_null,
    write_version,
)

COUNTS_TABLE = "hashtag_counts"
COUNTS_COLUMNS = ["hashtag", "count", "timestamp"]
COUNTS_LAYOUT = Layout(partition_by=("day",), range_by=("hashtag",), sort_within=("hashtag",))


def run_timestamp() -> dt.datetime:
    """The start time of a run, in UTC; every row of the run carries the same value."""
    return dt.datetime.now(dt.timezone.utc)


def stamped_counts(posts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``hashtag, count, timestamp`` for ``posts``, stamped with the run time."""
    return hashtag_counts(posts).withColumn("timestamp", F.lit(run_ts).cast("timestamp"))


def publish_counts(counts: DataFrame, root: str, database: str = DEFAULT_DATABASE,
                   extra: dict[str, DataFrame] | None = None) -> str:
    """Replace the counts table with ``counts``; NULL in any column fails the job.

    ``extra`` tables (such as the ledger of applied records) are written inside the
    same version folder, so one pointer switch publishes them together.
    """
    checked = require_not_null(counts.select(*COUNTS_COLUMNS), COUNTS_COLUMNS)
    rows = checked.withColumn("day", F.to_date("timestamp"))
    version = new_version_path(root, COUNTS_TABLE)
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{version}/_{name}")
    path = f"{version}/counts"
    write_version(rows, path, COUNTS_LAYOUT)
    point_table(counts.sparkSession, f"{database}.{COUNTS_TABLE}", path, rows.schema)
    record_current(counts.sparkSession, root, COUNTS_TABLE, path, rows.schema)
    return path


def create_counts_table(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> None:
    """Create the empty counts table, unless it exists."""
    stored = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("day", T.DateType())])
    create_table(spark, root, COUNTS_TABLE, stored, COUNTS_LAYOUT, database)


def refresh_hashtag_counts(tweets: DataFrame, root: str, run_ts: dt.datetime | None = None,
                           database: str = DEFAULT_DATABASE) -> str:
    """Count all mentions of ``tweets`` and replace the counts table with them."""
    return publish_counts(stamped_counts(tweets, run_ts or run_timestamp()), root, database)


def repaired_counts(prior: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> str:
    """Replace a counts table that accumulated runs with each tag's latest row."""
    return publish_counts(dedupe_prior_counts(prior), root, database)


def incremented_counts(prior: DataFrame, records: DataFrame, run_ts: dt.datetime,
                       applied: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The counts table upserted with the mentions of new delivery records.

    ``prior`` is reduced to each tag's latest row.  Records whose ``record_id`` is in
    ``applied`` (the ledger of records already counted) are skipped, so a rerun adds
    nothing.  Returns the new counts and the new ledger.
    """
    fresh = records
    if applied is not None:
        fresh = records.join(applied, "record_id", "left_anti")
    new = hashtag_counts(fresh).withColumnRenamed("count", "new")
    old = dedupe_prior_counts(prior)
    joined = old.join(new, "hashtag", "full_outer")
    counts = joined.select(
        "hashtag",
        (F.coalesce("count", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("count"),
        F.when(F.col("new").isNotNull(), F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("timestamp"))
        .alias("timestamp"),
    )
    ledger = fresh.select("record_id")
    if applied is not None:
        ledger = applied.unionByName(ledger)
    return counts, ledger


DAILY_TABLE = "daily_hashtag_counts"
DAILY_SCHEMA = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType()),
                             T.StructField("day", T.DateType())])


def store_daily_counts(tweets: DataFrame, root: str) -> None:
    """Write the mentions per tag and posting day as a table stored by day."""
    replace_days(daily_hashtag_counts(tweets).select(*DAILY_SCHEMA.names), root, DAILY_TABLE)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily counts as they stand."""
    return read_days(spark, root, DAILY_TABLE, DAILY_SCHEMA)


def backfill_daily_counts(tweets: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Correct the stored daily counts of ``tweets`` for deliveries merged into them.

    Returns ``day, hashtag, old_count, new_count`` for every count that changed.  Only the
    posts that deliveries replace and those they bring are counted, not the whole table, and
    only days with a changed count are rewritten.
    """
    typed = accepted_records(records)
    replaced = tweets.join(typed.select("id").distinct(), "id", "left_semi")
    parts = [(replaced, -1), (latest_posts(typed), 1)]
    moved = [tags_only(posts.select(F.to_date("date").alias("day"), "text", "hashtags"), ["day"]).groupBy("day", "hashtag")
             .agg((sign * F.count(F.lit(1))).alias("change")) for posts, sign in parts]
    stored = daily_counts(tweets.sparkSession, root).select("day", "hashtag", F.col("count").alias("old_count"))
    # Grouping, unlike a join, takes NULL days as equal.
    every = stored.unionByName(moved[0].unionByName(moved[1]), allowMissingColumns=True).groupBy("day", "hashtag").agg(
        F.coalesce(F.sum("old_count"), F.lit(0)).alias("old_count"), F.coalesce(F.sum("change"), F.lit(0)).alias("change"))
    every = every.withColumn("new_count", F.col("old_count") + F.col("change")).checkpoint(eager=True)
    changed = every.where(F.col("change") != 0)
    touched = changed.select("day").distinct()
    same_day = F.col("day").eqNullSafe(F.col("touched"))
    # A row per day.
    corrected = every.where(F.col("new_count") > 0).join(F.broadcast(touched.withColumnRenamed("day", "touched")), same_day)
    replace_days(corrected.select("hashtag", F.col("new_count").alias("count"), "day"), root, DAILY_TABLE, touched)
    return changed.select("day", "hashtag", "old_count", "new_count")


def applied_records(records: DataFrame, root: str) -> DataFrame | None:
    """The ids of records that the current counts under ``root`` already hold."""
    current = current_version(records.sparkSession, root, COUNTS_TABLE)
    if current is None:
        return None
    try:
        return records.sparkSession.read.parquet(current.removesuffix("counts") + "_applied")
    except AnalysisException as missing:  # a full refresh has no ledger
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def incremental_hashtag_counts(prior: DataFrame, records: DataFrame, root: str,
                               run_ts: dt.datetime | None = None,
                               database: str = DEFAULT_DATABASE) -> str:
    """Merge the new records' mentions into the counts table as one new version.

    Records that the current version under ``root`` already holds are skipped, so a rerun
    with the published table as ``prior`` changes nothing.
    """
    applied = applied_records(records, root)
    counts, ledger = incremented_counts(prior, records, run_ts or run_timestamp(), applied)
    return publish_counts(counts, root, database, extra={"applied": ledger})


# Reference SQL (DuckDB), used by the tests: the daily counts before and after a merge.
_DAILY = MENTIONS_CTE_SQL.replace("SELECT hashtag, count(*) AS count FROM mentions GROUP BY hashtag",
                                  "SELECT CAST(date AS DATE) AS day, hashtag, count(*) AS count FROM mentions GROUP BY ALL")
BACKFILL_DAILY_COUNTS_SQL = f"""
WITH merged AS ({MERGE_TWEET_RECORDS_SQL}),
before AS ({_DAILY} SELECT * FROM counts),
after AS ({_DAILY.replace("FROM tweets", "FROM merged")} SELECT * FROM counts)
SELECT coalesce(b.day, a.day) AS day, coalesce(b.hashtag, a.hashtag) AS hashtag,
       coalesce(b.count, 0) AS old_count, coalesce(a.count, 0) AS new_count
FROM before b FULL JOIN after a ON a.day IS NOT DISTINCT FROM b.day AND a.hashtag = b.hashtag
WHERE coalesce(b.count, 0) <> coalesce(a.count, 0)
"""
