"""Time series of mentions and posts: per day, per hour, first and last use, trends.

Days and hours are UTC (the session time zone is pinned to UTC).  Per-tag windows are
over one row per tag and day, so their size is bounded by the number of days and a hot
tag does not make a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtally.functions.hashtags import MENTIONS_CTE_SQL
from hashtally.operators.mentions import mention_count, tags_only
from hashtally.operators.ranking import by_count, top_k_per_group


def with_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("day", F.to_date("date"))


def daily_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """``day, hashtag, count``; posts with a NULL date form the group with day NULL."""
    m = tags_only(tweets.select(F.to_date("date").alias("day"), "text", "hashtags"), ["day"])
    return m.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def dated_daily_counts(tweets: DataFrame) -> DataFrame:
    """Daily counts without the NULL day, with the day as a day number for ranges."""
    return daily_hashtag_counts(tweets.where(F.col("date").isNotNull())).withColumn(
        "day_no", F.unix_date("day")
    )


def top_hashtags_per_day(tweets: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, hashtag, count``: the ``k`` most mentioned tags of each day."""
    ranked = top_k_per_group(daily_hashtag_counts(tweets), k, ["day"], by_count())
    return ranked.select("day", "rank", "hashtag", "count")


def daily_post_volume(tweets: DataFrame) -> DataFrame:
    """``day, posts, authors, tagged_posts, mentions`` per posting day."""
    per_post = tweets.select(
        F.to_date("date").alias("day"), "user_name", mention_count(tweets).alias("n")
    )
    return per_post.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_name").alias("authors"),
        F.count_if(F.col("n") > 0).alias("tagged_posts"),
        F.sum("n").cast("long").alias("mentions"),
    )


def hourly_post_volume(tweets: DataFrame) -> DataFrame:
    """``hour, posts, mentions`` per UTC hour with a post; NULL dates are left out."""
    per_post = tweets.where(F.col("date").isNotNull()).select(
        F.date_trunc("hour", "date").alias("hour"), mention_count(tweets).alias("n")
    )
    return per_post.groupBy("hour").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").cast("long").alias("mentions")
    )


def hashtag_first_last_seen(tweets: DataFrame) -> DataFrame:
    """``hashtag, first_seen, last_seen, active_days`` over the posts mentioning a tag."""
    m = tags_only(tweets.select("date", "text", "hashtags"), ["date"])
    return m.groupBy("hashtag").agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count_distinct(F.to_date("date")).cast("int").alias("active_days"),
    )


def new_hashtags_per_day(tweets: DataFrame) -> DataFrame:
    """``day, new_hashtags``: tags whose first dated mention falls on each day."""
    first = hashtag_first_last_seen(tweets).where(F.col("first_seen").isNotNull())
    return first.groupBy(F.to_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_hashtags")
    )


def hashtag_day_over_day(tweets: DataFrame) -> DataFrame:
    """``day, hashtag, count, previous_count, change`` against the calendar day before."""
    daily = dated_daily_counts(tweets)
    w = Window.partitionBy("hashtag").orderBy("day_no")
    adjacent = F.lag("day_no").over(w) == F.col("day_no") - 1
    previous = F.when(adjacent, F.lag("count").over(w)).otherwise(F.lit(0)).cast("long")
    out = daily.withColumn("previous_count", previous)
    return out.select(
        "day", "hashtag", "count", "previous_count",
        (F.col("count") - F.col("previous_count")).alias("change"),
    )


def rolling_7day_hashtag_counts(tweets: DataFrame, days: int = 7) -> DataFrame:
    """``day, hashtag, rolling_count``: the tag's mentions over the last ``days`` days."""
    daily = dated_daily_counts(tweets)
    w = Window.partitionBy("hashtag").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select("day", "hashtag", F.sum("count").over(w).alias("rolling_count"))


def hashtag_peak_day(tweets: DataFrame) -> DataFrame:
    """``hashtag, peak_day, peak_count``: the busiest day, ties to the earliest day."""
    daily = dated_daily_counts(tweets)
    best = daily.groupBy("hashtag").agg(
        F.max(F.struct(F.col("count"), (-F.col("day_no")).alias("neg_day"))).alias("b")
    )
    return best.select(
        "hashtag",
        F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_day"),
        F.col("b.count").alias("peak_count"),
    )


# Reference SQL (DuckDB), used by the tests.
_DAILY_CTE = MENTIONS_CTE_SQL + """,
daily AS (SELECT CAST(date AS DATE) AS day, hashtag, count(*) AS count FROM mentions GROUP BY ALL),
dated AS (SELECT * FROM daily WHERE day IS NOT NULL)
"""
DAILY_HASHTAG_COUNTS_SQL = _DAILY_CTE + "SELECT day, hashtag, count FROM daily"
TOP_HASHTAGS_PER_DAY_SQL = _DAILY_CTE + """
SELECT day, rank, hashtag, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, hashtag) AS INTEGER) AS rank
    FROM daily) WHERE rank <= 10
"""
DAILY_POST_VOLUME_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(date AS DATE) AS day, count(*) AS posts, count(DISTINCT user_name) AS authors,
       count(*) FILTER (WHERE n > 0) AS tagged_posts, CAST(sum(n) AS BIGINT) AS mentions
FROM per_post GROUP BY ALL
"""
HOURLY_POST_VOLUME_SQL = MENTIONS_CTE_SQL + """
SELECT date_trunc('hour', date) AS hour, count(*) AS posts, CAST(sum(n) AS BIGINT) AS mentions
FROM per_post WHERE date IS NOT NULL GROUP BY ALL
"""
HASHTAG_FIRST_LAST_SEEN_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, min(date) AS first_seen, max(date) AS last_seen,
       CAST(count(DISTINCT CAST(date AS DATE)) AS INTEGER) AS active_days
FROM mentions GROUP BY hashtag
"""
NEW_HASHTAGS_PER_DAY_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(first_seen AS DATE) AS day, count(*) AS new_hashtags
FROM (SELECT hashtag, min(date) AS first_seen FROM mentions GROUP BY hashtag)
WHERE first_seen IS NOT NULL GROUP BY ALL
"""
HASHTAG_DAY_OVER_DAY_SQL = _DAILY_CTE + """
SELECT d.day, d.hashtag, d.count, coalesce(p.count, 0) AS previous_count,
       d.count - coalesce(p.count, 0) AS change
FROM dated d LEFT JOIN dated p ON p.hashtag = d.hashtag AND p.day = d.day - 1
"""
ROLLING_7DAY_HASHTAG_COUNTS_SQL = _DAILY_CTE + """
SELECT d.day, d.hashtag, CAST(sum(p.count) AS BIGINT) AS rolling_count
FROM dated d JOIN dated p ON p.hashtag = d.hashtag AND p.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day, d.hashtag
"""
HASHTAG_PEAK_DAY_SQL = _DAILY_CTE + """
SELECT hashtag, day AS peak_day, count AS peak_count FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY count DESC, day) AS r FROM dated)
WHERE r = 1
"""
