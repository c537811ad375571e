"""Hashtag mentions and the counts built directly on them.

A mention is one tag occurrence in one post, from either source (see
``hashtally.functions.hashtags``).  Every count below is of mentions, so repeats within
a post, repeated rows and repeated ids all count.  Counting explodes each post's tag
array once and aggregates partially on every task before the shuffle, so a hot tag
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.functions.hashtags import (
    LIST,
    MENTIONS_CTE_SQL,
    TEXT,
    all_tags,
    fold_case,
    list_tags,
    tag_set,
    text_spellings,
    text_tags,
)
from hashtally.operators.ranking import by_count, global_rank, top_k


def present(exploded: DataFrame, column: str = "hashtag") -> DataFrame:
    """Rows of an outer explode that hold an element.

    Tag arrays are exploded with the outer variant and the empty rows dropped after:
    for a plain explode Spark infers a ``size(array) > 0`` filter below the explode,
    which would evaluate the whole extraction a second time.
    """
    return exploded.where(F.col(column).isNotNull())


def mentions(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per mention: the ``keep`` columns, ``source`` and ``hashtag``.

    The list tags come first in each post's array, so a mention's position tells its
    source; one explode serves both sources.
    """
    keep = keep or []
    # The two tag arrays are computed once, in their own projection, then combined.
    sources = posts.select(
        *keep, list_tags(F.col("hashtags")).alias("_list"), text_tags(F.col("text")).alias("_text")
    )
    arrays = sources.select(*keep, F.size("_list").alias("_n_list"), F.concat("_list", "_text").alias("_tags"))
    exploded = arrays.select(*keep, "_n_list", F.posexplode_outer("_tags").alias("_pos", "hashtag")).where(
        F.col("hashtag").isNotNull()
    )
    source = F.when(F.col("_pos") < F.col("_n_list"), F.lit(LIST)).otherwise(F.lit(TEXT))
    return exploded.select(*keep, source.alias("source"), "hashtag")


def tags_only(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per mention with the ``keep`` columns and ``hashtag`` only."""
    keep = keep or []
    return present(posts.select(*keep, F.explode_outer(all_tags(F.col("text"), F.col("hashtags"))).alias("hashtag")))


def distinct_tags_per_post(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per post and distinct tag of the post (a post counts once per tag)."""
    keep = keep or []
    return present(posts.select(*keep, F.explode_outer(tag_set(F.col("text"), F.col("hashtags"))).alias("hashtag")))


def mention_count(posts: DataFrame) -> F.Column:
    """Per-post number of mentions from both sources (0 for none)."""
    return F.size(all_tags(F.col("text"), F.col("hashtags")))


def hashtag_mentions(tweets: DataFrame) -> DataFrame:
    """Every mention with the post id: ``id, source, hashtag`` (a bag)."""
    return mentions(tweets, ["id"])


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``hashtag, count``: one row per distinct tag with its number of mentions."""
    return tags_only(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def sorted_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """All tags ranked by count descending, ties by tag: ``rank, hashtag, count``."""
    ranked = global_rank(hashtag_counts(tweets), by_count())
    return ranked.select("rank", "hashtag", "count")


def top_hashtags(tweets: DataFrame, k: int) -> DataFrame:
    """The ``k`` most mentioned tags: ``rank, hashtag, count``; rank is an int."""
    return top_k(hashtag_counts(tweets), k, by_count()).select("rank", "hashtag", "count")


def counts_by_source(tweets: DataFrame) -> DataFrame:
    """``hashtag, list_mentions, text_mentions, total`` per distinct tag."""
    m = mentions(tweets)
    return m.groupBy("hashtag").agg(
        F.count_if(F.col("source") == "list").alias("list_mentions"),
        F.count_if(F.col("source") == "text").alias("text_mentions"),
        F.count(F.lit(1)).alias("total"),
    )


def counts_for_days(table: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """``hashtag, count`` over posts whose ``day`` lies in ``[from_day, to_day]``.

    On a table partitioned by ``day`` the filter prunes partitions, so only those days'
    files are read.
    """
    in_range = F.col("day").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date"))
    return hashtag_counts(table.where(in_range))


def hashtag_spellings(tweets: DataFrame) -> DataFrame:
    """``hashtag, spelling, mentions``: the case spellings of each tag in post texts."""
    spelled = present(tweets.select(F.explode_outer(text_spellings(F.col("text"))).alias("spelling")), "spelling")
    tagged = spelled.select(fold_case(F.col("spelling")).alias("hashtag"), "spelling")
    return tagged.groupBy("hashtag", "spelling").agg(F.count(F.lit(1)).alias("mentions"))


def total_mentions(tweets: DataFrame) -> DataFrame:
    """Exactly one row: ``mentions, hashtags, posts`` (posts having any mention).

    One scan: each post's tags are exploded with their positions, so a post with
    mentions contributes exactly one row at position 0.  Counting per tag first keeps
    the shuffle to one partial row per tag and task; the totals are then summed over
    the tags.
    """
    exploded = tweets.select(
        F.posexplode_outer(all_tags(F.col("text"), F.col("hashtags"))).alias("pos", "hashtag")
    ).where(F.col("hashtag").isNotNull())
    per_tag = exploded.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pos") == 0).alias("first")
    )
    return per_tag.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("hashtags"),
        F.coalesce(F.sum("first"), F.lit(0)).cast("long").alias("posts"),
    )


def mentions_per_post_histogram(tweets: DataFrame) -> DataFrame:
    """``mentions, posts``: how many posts have each number of mentions, 0 included."""
    per_post = tweets.select(mention_count(tweets).cast("int").alias("mentions"))
    return per_post.groupBy("mentions").agg(F.count(F.lit(1)).alias("posts"))


# Reference SQL (DuckDB) for the queries above, used by the tests.
_TOP_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM counts ORDER BY count DESC, hashtag LIMIT {k}
"""
HASHTAG_COUNTS_SQL = MENTIONS_CTE_SQL + "SELECT hashtag, count FROM counts"
HASHTAG_MENTIONS_SQL = MENTIONS_CTE_SQL + "SELECT id, tag_source AS source, hashtag FROM mentions"
SORTED_HASHTAG_COUNTS_SQL = MENTIONS_CTE_SQL + """
SELECT row_number() OVER (ORDER BY count DESC, hashtag) AS rank, hashtag, count FROM counts
"""
TOP_20_HASHTAGS_SQL = _TOP_SQL.format(k=20)
TOP_50_HASHTAGS_SQL = _TOP_SQL.format(k=50)
HASHTAG_COUNTS_BY_SOURCE_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag,
       count(*) FILTER (WHERE tag_source = 'list') AS list_mentions,
       count(*) FILTER (WHERE tag_source = 'text') AS text_mentions,
       count(*) AS total
FROM mentions GROUP BY hashtag
"""
TOTAL_MENTIONS_SQL = MENTIONS_CTE_SQL + """
SELECT count(*) AS mentions, count(DISTINCT hashtag) AS hashtags, count(DISTINCT post_no) AS posts
FROM mentions
"""
HASHTAG_COUNTS_FOR_DAYS_SQL = MENTIONS_CTE_SQL.replace(
    "SELECT row_number() OVER () AS post_no, * FROM tweets",
    "SELECT row_number() OVER () AS post_no, * FROM tweets "
    "WHERE CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'",
) + "SELECT hashtag, count FROM counts"
HASHTAG_SPELLINGS_SQL = """
SELECT lower(replace(s, '\u0130', 'i')) AS hashtag, s AS spelling, count(*) AS mentions
FROM tweets, unnest(regexp_extract_all(text, '#([A-Za-z0-9_\u0130\u212a]+)', 1)) AS u(s)
WHERE text IS NOT NULL AND length(s) >= 2
GROUP BY ALL
"""
MENTIONS_PER_POST_HISTOGRAM_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(n AS INTEGER) AS mentions, count(*) AS posts FROM per_post GROUP BY n
"""
