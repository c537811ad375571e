"""Author views: profiles, activity, sessions and per-author tag use.

``user_name`` compares as an exact string and NULL authors are left out.  Per-author
results aggregate partially on every task, so a single account writing a large share of
all posts adds one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtally.functions.hashtags import MENTIONS_CTE_SQL
from hashtally.operators.mentions import distinct_tags_per_post, mention_count, tags_only
from hashtally.operators.ranking import by_count, nearest_rank_quantiles, top_k, top_k_per_group
from hashtally.schemas import PROFILE_COLUMNS

# Posts more than 30 minutes apart start a new session; exactly 30 minutes stays in it.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _authored(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("user_name").isNotNull())


def numeric_id(id_col: F.Column) -> F.Column:
    """The post id read as a decimal integer; NULL when it is not one."""
    return F.when(id_col.rlike(r"\A-?[0-9]+\z"), id_col.try_cast("decimal(38,0)"))


def latest_user_profile(tweets: DataFrame) -> DataFrame:
    """One profile per author from the author's greatest row.

    Rows compare by date, then numeric id, then the profile columns, NULL lowest.  The
    comparison is one ``max`` over a struct, so it aggregates partially.
    """
    key = F.struct(
        F.col("date").alias("k_date"),
        numeric_id(F.col("id")).alias("k_id"),
        *[F.col(c) for c in PROFILE_COLUMNS],
    )
    agg = _authored(tweets).groupBy("user_name").agg(
        F.max(key).alias("p"),
        F.max("date").alias("last_post"),
        F.count(F.lit(1)).alias("posts"),
    )
    return agg.select(
        "user_name", *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS], "last_post", "posts"
    )


def user_posting_sessions(tweets: DataFrame) -> DataFrame:
    """``user_name, session_start, session_end, posts``: gaps over 30 minutes split.

    Posts are first counted per author and half hour: those of one half hour always share a
    session, so a prolific author's posts are spread and pre-aggregated.  Only these
    summaries, whose number is bounded by the time span, meet per author and are merged.
    """
    dated = _authored(tweets).where(F.col("date").isNotNull())
    slots = dated.groupBy("user_name", F.floor(F.unix_micros("date") / SESSION_GAP_MICROS).alias("slot")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_name").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slots.withColumn("starts", F.coalesce(gap > SESSION_GAP_MICROS, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("user_name", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("posts"),
    ).select("user_name", "session_start", "session_end", "posts")


def author_activity(tweets: DataFrame) -> DataFrame:
    """``user_name, posts, mentions`` per author."""
    per_post = _authored(tweets).select("user_name", mention_count(tweets).alias("n"))
    return per_post.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").cast("long").alias("mentions")
    )


def top_users_by_posts(tweets: DataFrame, k: int = 100) -> DataFrame:
    """``rank, user_name, posts, mentions``: the ``k`` most active authors."""
    ranked = top_k(author_activity(tweets), k, by_count("posts", "user_name"))
    return ranked.select("rank", "user_name", "posts", "mentions")


def user_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """``user_name, hashtag, count`` for every author and tag they mention."""
    m = tags_only(_authored(tweets).select("user_name", "text", "hashtags"), ["user_name"])
    return m.groupBy("user_name", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags_per_user(tweets: DataFrame, k: int = 5) -> DataFrame:
    """``user_name, rank, hashtag, count``: each author's ``k`` most used tags."""
    ranked = top_k_per_group(user_hashtag_counts(tweets), k, ["user_name"], by_count())
    return ranked.select("user_name", "rank", "hashtag", "count")


def engagement_by_hashtag(tweets: DataFrame) -> DataFrame:
    """``hashtag, posts, retweets, favorites``: a post counts once per tag it carries."""
    m = distinct_tags_per_post(tweets.select("text", "hashtags", "retweets", "favorites"),
                               ["retweets", "favorites"])
    return m.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce("retweets", F.lit(0))).cast("long").alias("retweets"),
        F.sum(F.coalesce("favorites", F.lit(0))).cast("long").alias("favorites"),
    )


def verified_share_by_hashtag(tweets: DataFrame) -> DataFrame:
    """``hashtag, mentions, verified_mentions, share``; NULL counts as not verified."""
    m = tags_only(tweets.select("user_verified", "text", "hashtags"), ["user_verified"])
    agg = m.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(F.col("user_verified")).alias("verified_mentions"),
    )
    return agg.withColumn("share", F.col("verified_mentions") / F.col("mentions"))


def source_posts(tweets: DataFrame) -> DataFrame:
    """``source, posts`` per client application; NULL forms its own group."""
    return tweets.groupBy("source").agg(F.count(F.lit(1)).alias("posts"))


def distinct_users_per_hashtag(tweets: DataFrame) -> DataFrame:
    """``hashtag, users``: distinct non-NULL authors among posts mentioning a tag."""
    m = distinct_tags_per_post(tweets.select("user_name", "text", "hashtags"), ["user_name"])
    return m.groupBy("hashtag").agg(F.count_distinct("user_name").alias("users"))


def original_vs_retweet_counts(tweets: DataFrame) -> DataFrame:
    """``hashtag, original_mentions, retweet_mentions``; NULL flags count as original."""
    m = tags_only(tweets.select("is_retweet", "text", "hashtags"), ["is_retweet"])
    return m.groupBy("hashtag").agg(
        F.count_if(~F.coalesce(F.col("is_retweet"), F.lit(False))).alias("original_mentions"),
        F.count_if(F.col("is_retweet")).alias("retweet_mentions"),
    )


# Reference SQL (DuckDB), used by the tests.
_PROFILE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in PROFILE_COLUMNS)
_LATEST_PROFILE_CTE = """,
ranked_profiles AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_name
               ORDER BY date DESC NULLS LAST,
                        CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END
                            DESC NULLS LAST,
                        {order}) AS r,
           max(date) OVER (PARTITION BY user_name) AS last_post,
           count(*) OVER (PARTITION BY user_name) AS posts
    FROM tweets WHERE user_name IS NOT NULL
),
profiles AS (
    SELECT user_name, {cols}, last_post, posts FROM ranked_profiles WHERE r = 1
)
""".format(order=_PROFILE_ORDER, cols=", ".join(PROFILE_COLUMNS))
LATEST_USER_PROFILE_SQL = MENTIONS_CTE_SQL + _LATEST_PROFILE_CTE + "SELECT * FROM profiles"
FOLLOWER_PERCENTILES_SQL = MENTIONS_CTE_SQL + _LATEST_PROFILE_CTE + """,
f AS (SELECT user_followers AS v, row_number() OVER (ORDER BY user_followers) AS pos,
             count(*) OVER () AS n
      FROM profiles WHERE user_followers IS NOT NULL)
SELECT (SELECT count(*) FROM f) AS authors,
       (SELECT v FROM f WHERE pos = (50 * n + 99) // 100) AS p50,
       (SELECT v FROM f WHERE pos = (90 * n + 99) // 100) AS p90,
       (SELECT v FROM f WHERE pos = (99 * n + 99) // 100) AS p99
"""
USER_POSTING_SESSIONS_SQL = """
WITH s AS (
    SELECT user_name, date,
           CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS brk
    FROM tweets WHERE user_name IS NOT NULL AND date IS NOT NULL
    WINDOW w AS (PARTITION BY user_name ORDER BY date)
),
g AS (
    SELECT *, sum(brk) OVER (PARTITION BY user_name ORDER BY date ROWS UNBOUNDED PRECEDING) AS sid
    FROM s
)
SELECT user_name, min(date) AS session_start, max(date) AS session_end, count(*) AS posts
FROM g GROUP BY user_name, sid
"""
TOP_USERS_BY_POSTS_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_name) AS INTEGER) AS rank, user_name, posts, mentions
FROM (SELECT user_name, count(*) AS posts, CAST(sum(n) AS BIGINT) AS mentions
      FROM per_post WHERE user_name IS NOT NULL GROUP BY user_name)
ORDER BY posts DESC, user_name LIMIT 100
"""
USER_HASHTAG_COUNTS_SQL = MENTIONS_CTE_SQL + """
SELECT user_name, hashtag, count(*) AS count FROM mentions WHERE user_name IS NOT NULL GROUP BY ALL
"""
TOP_HASHTAGS_PER_USER_SQL = MENTIONS_CTE_SQL + """
SELECT user_name, rank, hashtag, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_name ORDER BY count DESC, hashtag) AS INTEGER) AS rank
    FROM (SELECT user_name, hashtag, count(*) AS count FROM mentions
          WHERE user_name IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""
ENGAGEMENT_BY_HASHTAG_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count(*) AS posts, CAST(sum(coalesce(retweets, 0)) AS BIGINT) AS retweets,
       CAST(sum(coalesce(favorites, 0)) AS BIGINT) AS favorites
FROM (SELECT DISTINCT post_no, hashtag, retweets, favorites FROM mentions) GROUP BY hashtag
"""
VERIFIED_SHARE_BY_HASHTAG_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count(*) AS mentions, count(*) FILTER (WHERE user_verified) AS verified_mentions,
       CAST(count(*) FILTER (WHERE user_verified) AS DOUBLE) / count(*) AS share
FROM mentions GROUP BY hashtag
"""
SOURCE_APP_USAGE_SQL = """
SELECT source, count(*) AS posts, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM tweets) AS share
FROM tweets GROUP BY source
"""
DISTINCT_USERS_PER_HASHTAG_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count(DISTINCT user_name) AS users FROM mentions GROUP BY hashtag
"""
ORIGINAL_VS_RETWEET_COUNTS_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count(*) FILTER (WHERE NOT coalesce(is_retweet, false)) AS original_mentions,
       count(*) FILTER (WHERE is_retweet) AS retweet_mentions
FROM mentions GROUP BY hashtag
"""


def follower_percentiles(tweets: DataFrame) -> DataFrame:
    """``authors, p50, p90, p99`` of follower counts over one profile per author."""
    profiles = latest_user_profile(tweets).select("user_followers")
    q = nearest_rank_quantiles(profiles, "user_followers", {"p50": 50, "p90": 90, "p99": 99})
    return q.select(F.col("n").alias("authors"), "p50", "p90", "p99")
