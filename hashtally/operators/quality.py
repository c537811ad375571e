"""Data-quality views of the post and counts tables: duplicates, repairs, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.functions.hashtags import MENTIONS_CTE_SQL, list_tags, text_tags
from hashtally.operators.ranking import top_k_per_group
from hashtally.schemas import TWEET_COLUMNS, TWEET_FIELDS


def duplicate_post_ids(tweets: DataFrame) -> DataFrame:
    """``id, rows, versions`` for ids on more than one row (versions: distinct rows).

    Two aggregations, each partial on the tasks: first per distinct row, then per id,
    so a heavily repeated id never gathers its rows in one place.
    """
    per_version = (
        tweets.where(F.col("id").isNotNull())
        .groupBy(*TWEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_version.groupBy("id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1)


def dedupe_posts(tweets: DataFrame) -> DataFrame:
    """One row per non-NULL id: the row greatest by favorites, retweets, then the other
    columns in schema order, NULL lowest."""
    order = ["favorites", "retweets", *[c for c in TWEET_COLUMNS if c not in ("id", "favorites", "retweets")]]
    best = top_k_per_group(tweets.where(F.col("id").isNotNull()), 1, ["id"], [F.col(c).desc_nulls_last() for c in order])
    return best.select(*TWEET_COLUMNS)


def list_text_disagreement(tweets: DataFrame) -> DataFrame:
    """``id, list_only, text_only`` for rows whose two tag sets differ."""
    both = tweets.where(F.col("hashtags").isNotNull() & F.col("text").isNotNull()).select(
        "id",
        F.array_distinct(list_tags(F.col("hashtags"))).alias("l"),
        F.array_distinct(text_tags(F.col("text"))).alias("t"),
    )
    diff = both.select(
        "id",
        F.sort_array(F.array_except("l", "t")).alias("list_only"),
        F.sort_array(F.array_except("t", "l")).alias("text_only"),
    )
    return diff.where((F.size("list_only") > 0) | (F.size("text_only") > 0))


def column_null_profile(tweets: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, empties``: one row per column, from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, data_type in TWEET_FIELDS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        empty = (
            F.count_if(F.col(name) == "") if isinstance(data_type, T.StringType) else F.lit(0).cast("long")
        )
        aggs.append(empty.alias(f"e_{name}"))
    wide = tweets.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"n_{name}").alias("nulls"),
            F.col(f"e_{name}").alias("empties"),
        )
        for name in TWEET_COLUMNS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def post_changes(stored: DataFrame, replacement: DataFrame) -> DataFrame:
    """``id, change, changed_columns``: posts that a replacement adds, drops or changes.

    Both tables hold one row per id.  Columns are compared with NULL equal to NULL, and posts
    that stay as they are give no row.
    """
    old = stored.select("id", F.struct(*TWEET_COLUMNS).alias("old"))
    new = replacement.select("id", F.struct(*TWEET_COLUMNS).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in TWEET_COLUMNS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = old.join(new, "id", "full_outer").select(
        "id", change.alias("change"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return changes.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def dedupe_prior_counts(prior: DataFrame) -> DataFrame:
    """``hashtag, count, timestamp``: each tag's row from its latest run."""
    best = prior.groupBy("hashtag").agg(
        F.max(F.struct(F.col("timestamp"), F.col("count"))).alias("b")
    )
    return best.select("hashtag", F.col("b.count").alias("count"), F.col("b.timestamp").alias("timestamp"))


def latest_run(prior: DataFrame) -> DataFrame:
    """``hashtag, count`` of the counts table's latest run, repeats collapsed."""
    latest = prior.agg(F.max("timestamp").alias("timestamp"))
    # The latest run's timestamp is a single row, so broadcasting it is bounded.
    rows = prior.join(F.broadcast(latest), "timestamp")
    return rows.groupBy("hashtag").agg(F.max("count").alias("count"))


def counts_vs_prior(fresh: DataFrame, prior: DataFrame) -> DataFrame:
    """``hashtag, new_count, prior_count, delta`` over tags in either count set."""
    old = latest_run(prior).withColumnRenamed("count", "prior_count")
    new = fresh.withColumnRenamed("count", "new_count")
    joined = new.join(old, "hashtag", "full_outer")
    return joined.select(
        "hashtag",
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        F.coalesce("prior_count", F.lit(0)).alias("prior_count"),
    ).withColumn("delta", F.col("new_count") - F.col("prior_count"))


# Reference SQL (DuckDB), used by the tests.
_ALL = ", ".join(TWEET_COLUMNS)
DUPLICATE_POST_IDS_SQL = f"""
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT {_ALL}, count(*) AS n FROM tweets WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1
"""
_DEDUPE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["favorites", "retweets"] + [c for c in TWEET_COLUMNS if c not in ("favorites", "retweets")]
)
DEDUPE_POSTS_SQL = f"""
SELECT {_ALL} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_DEDUPE_ORDER}) AS r
    FROM tweets WHERE id IS NOT NULL)
WHERE r = 1
"""
LIST_TEXT_DISAGREEMENT_SQL = """
WITH sets AS (
    SELECT id,
           list_distinct(list_filter(regexp_extract_all(lower(replace(hashtags, 'İ', 'i')), '''([a-z0-9_]+)''', 1),
                                     lambda x: length(x) >= 2)) AS l,
           list_distinct(list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i')), '#([a-z0-9_]+)', 1),
                                     lambda x: length(x) >= 2)) AS t,
           hashtags
    FROM tweets WHERE hashtags IS NOT NULL AND text IS NOT NULL
),
fixed AS (
    SELECT id, CASE WHEN hashtags = '[]' THEN [] ELSE l END AS l, t FROM sets
)
SELECT id,
       list_sort(list_filter(l, lambda x: NOT list_contains(t, x))) AS list_only,
       list_sort(list_filter(t, lambda x: NOT list_contains(l, x))) AS text_only
FROM fixed
WHERE len(list_filter(l, lambda x: NOT list_contains(t, x))) > 0
   OR len(list_filter(t, lambda x: NOT list_contains(l, x))) > 0
"""
COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {name} = '')" if isinstance(data_type, T.StringType) else "CAST(0 AS BIGINT)")
    + " AS empties FROM tweets"
    for name, data_type in TWEET_FIELDS
)
DEDUPE_PRIOR_COUNTS_SQL = """
SELECT hashtag, arg_max(count, timestamp) AS count, max(timestamp) AS timestamp
FROM prior_counts GROUP BY hashtag
"""
COUNTS_VS_PRIOR_SQL = MENTIONS_CTE_SQL + """,
latest AS (
    SELECT hashtag, max(count) AS count FROM prior_counts
    WHERE timestamp = (SELECT max(timestamp) FROM prior_counts) GROUP BY hashtag
)
SELECT coalesce(c.hashtag, l.hashtag) AS hashtag, coalesce(c.count, 0) AS new_count,
       coalesce(l.count, 0) AS prior_count, coalesce(c.count, 0) - coalesce(l.count, 0) AS delta
FROM counts c FULL OUTER JOIN latest l ON l.hashtag = c.hashtag
"""
