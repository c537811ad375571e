"""Exports for the search index and the dashboard.

Documents are JSON lines with ``hashtag`` and ``count`` (a 32-bit integer; a larger
count fails the job).  Each export is a new version folder that the
catalog then points at, replacing the previous export as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.operators.ranking import by_count, top_k
from hashtally.operators.reports import share_of_rows, tag_cloud
from hashtally.plans.storage import DEFAULT_DATABASE, Layout, publish, read_version

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("hashtag", T.StringType()), T.StructField("count", T.IntegerType())]
)
EXPORT_TABLE = "export_top_hashtags"
EXPORT_SIZE = 50
BAR_CHART_SIZE = 20


INT_MAX = 2**31 - 1


def documents(ranked: DataFrame) -> DataFrame:
    """``hashtag, count`` with count as a 32-bit integer; a larger count fails the job,
    whatever the session's ANSI setting."""
    too_big = F.raise_error(F.lit("count does not fit a 32-bit integer"))
    count = F.when(F.col("count") > INT_MAX, too_big).otherwise(F.col("count")).cast("int")
    return ranked.select("hashtag", count.alias("count"))


def write_documents(docs: DataFrame, root: str, name: str, database: str = DEFAULT_DATABASE) -> tuple[str, int]:
    """Write documents as one JSON object per line; returns the version and how many."""
    watch = Observation(name)
    observed = docs.observe(watch, F.count(F.lit(1)).alias("documents"))
    path = publish(observed.coalesce(1), root, name, Layout(), fmt="json", database=database)
    return path, int(watch.get["documents"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, DOCUMENT_SCHEMA, fmt="json")


def ranked_documents(docs: DataFrame, k: int = EXPORT_SIZE) -> DataFrame:
    """``rank, hashtag, count`` of documents in export order."""
    return top_k(docs, k, by_count()).select("rank", "hashtag", "count")


def export_top_hashtags(counts: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> tuple[str, int]:
    """Export the 50 most counted tags (ties by tag) as search documents."""
    top = top_k(counts.select("hashtag", "count"), EXPORT_SIZE, by_count())
    return write_documents(documents(top), root, EXPORT_TABLE, database)


def export_counts_table(stored: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> tuple[str, int]:
    """Export the 50 highest rows of a stored counts table as they stand, unmerged."""
    order = [F.col("count").desc(), F.col("hashtag").asc(), F.col("timestamp").desc()]
    top = top_k(stored, EXPORT_SIZE, order)
    return write_documents(documents(top), root, "export_counts_table", database)


def refresh_dashboard(docs: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> dict[str, str]:
    """Rebuild the four dashboard views from the exported documents.

    bar chart: the top 20; pie chart and data table: each document's rounded share of
    the exported counts; word cloud: one weighted bucket per tag.
    """
    wide = docs.select("hashtag", F.col("count").cast("long").alias("count"))
    bar = ranked_documents(wide, BAR_CHART_SIZE)
    share = share_of_rows(wide).select("hashtag", "count", "percentage")
    cloud = tag_cloud(wide)
    return {
        "bar_chart": publish(bar.coalesce(1), root, "dashboard_bar_chart", database=database),
        "pie_chart": publish(share.coalesce(1), root, "dashboard_pie_chart", database=database),
        "data_table": publish(share.coalesce(1), root, "dashboard_data_table", database=database),
        "word_cloud": publish(cloud.coalesce(1), root, "dashboard_word_cloud", database=database),
    }


# Reference SQL (DuckDB), used by the tests.
EXPORT_COUNTS_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag, timestamp DESC) AS INTEGER) AS rank,
       hashtag, CAST(count AS INTEGER) AS count
FROM prior_counts ORDER BY count DESC, hashtag, timestamp DESC LIMIT 50
"""
