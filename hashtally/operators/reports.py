"""Share-of-total reports and the dashboard views over exported documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.functions.hashtags import MENTIONS_CTE_SQL


def _grand_total(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``df`` materialised once, and the sum of ``column`` over it.

    The rows are checkpointed so that the total and the report read the same rows and
    the input is scanned once; the total itself is a single number.
    """
    kept = df.checkpoint(eager=True)
    total = kept.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long")).first()[0]
    return kept, int(total)


def rounded_percentage(part: Column, total: int) -> Column:
    """100 * part / total rounded to one decimal, halves away from zero, exactly.

    Integer arithmetic avoids binary rounding of values such as 12.25.
    """
    if total == 0:
        return F.lit(None).cast("double")
    whole = part.cast("decimal(28,0)") * 2000 + F.lit(total).cast("decimal(28,0)")
    twice = F.lit(2 * total).cast("decimal(28,0)")
    # Without its remainder the dividend gives a whole number, which no rounding changes.
    return ((whole - whole % twice) / twice).cast("long") / 10.0


def share_of_rows(counts: DataFrame, count: str = "count") -> DataFrame:
    """Each row's share of the summed ``count``, rounded to one decimal, as ``percentage``."""
    kept, total = _grand_total(counts, count)
    return kept.withColumn("percentage", rounded_percentage(F.col(count), total))


def share_of_all(counts: DataFrame, count: str = "count", name: str = "percentage", scale: float = 100.0) -> DataFrame:
    """Each row's unrounded share ``scale * count / total``."""
    kept, total = _grand_total(counts, count)
    if total == 0:
        return kept.withColumn(name, F.lit(None).cast("double"))
    return kept.withColumn(name, F.col(count).cast("double") * scale / float(total))


def tag_cloud(documents: DataFrame) -> DataFrame:
    """``hashtag, weight``: one bucket per distinct exported tag, weighted by its count."""
    return documents.groupBy("hashtag").agg(F.sum("count").cast("long").alias("weight"))


# Reference SQL (DuckDB), used by the tests.
_TOP_50_CTE = MENTIONS_CTE_SQL + """,
top50 AS (SELECT hashtag, count FROM counts ORDER BY count DESC, hashtag LIMIT 50)
"""
HASHTAG_SHARE_TOP50_SQL = _TOP_50_CTE + """
SELECT hashtag, count,
       CAST((2000 * count + (SELECT sum(count) FROM top50)) // (2 * (SELECT sum(count) FROM top50)) AS DOUBLE) / 10.0
           AS percentage
FROM top50
"""
HASHTAG_SHARE_ALL_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count, 100.0 * count / (SELECT sum(count) FROM counts) AS percentage FROM counts
"""
TAG_CLOUD_WEIGHTS_SQL = _TOP_50_CTE + """
SELECT hashtag, CAST(sum(count) AS BIGINT) AS weight FROM top50 GROUP BY hashtag
"""
