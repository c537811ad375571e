"""Approximate answers from bounded-memory summaries, and sampled previews.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), merged across tasks;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use Spark's mergeable frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.functions.hashtags import all_tags
from hashtally.operators.mentions import distinct_tags_per_post, hashtag_counts, tags_only
from hashtally.operators.reports import share_of_all

# Relative standard deviation of the distinct-count sketches (well inside 5%).
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error within 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Tags that a heavy-hitter summary keeps.
HEAVY_HITTER_CAPACITY = 10_000
# Share of posts kept by the sampled preview, and its seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250301


def approx_distinct_hashtags(tweets: DataFrame) -> DataFrame:
    """One row: ``hashtags`` and ``users`` distinct-count estimates, from one scan."""
    exploded = tweets.select(
        "user_name", F.explode_outer(all_tags(F.col("text"), F.col("hashtags"))).alias("hashtag")
    )
    return exploded.agg(
        F.approx_count_distinct("hashtag", DISTINCT_RSD).cast("double").alias("hashtags"),
        F.approx_count_distinct("user_name", DISTINCT_RSD).cast("double").alias("users"),
    )


def approx_distinct_users_per_hashtag(tweets: DataFrame) -> DataFrame:
    """``hashtag, users``: estimated distinct authors of every tag."""
    m = distinct_tags_per_post(tweets.select("user_name", "text", "hashtags"), ["user_name"])
    return m.groupBy("hashtag").agg(
        F.approx_count_distinct("user_name", DISTINCT_RSD).cast("double").alias("users")
    )


def approx_favorites_quantiles(tweets: DataFrame) -> DataFrame:
    """``hashtag, n, p50, p90, p99`` of likes over posts carrying each tag."""
    m = distinct_tags_per_post(tweets.select("favorites", "text", "hashtags"), ["favorites"])
    q = F.percentile_approx("favorites", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = m.groupBy("hashtag").agg(F.count("favorites").alias("n"), q.alias("q"))
    return agg.select(
        "hashtag", "n",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_hashtags(tweets: DataFrame, k: int = 50, tracked: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``hashtag, estimate`` of the ``k`` heaviest tags, from one scan.

    Each task keeps a summary of at most ``tracked`` tags, and summaries are merged.
    """
    tags = tags_only(tweets.select("text", "hashtags"))
    top = tags.agg(F.expr(f"approx_top_k(hashtag, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("estimate"))


def sampled_hashtag_share(tweets: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Shares estimated from a Bernoulli sample of posts, for quick previews.

    ``hashtag, sampled_mentions, estimated_mentions, percentage``: mentions in the
    sample, scaled up by the sampling fraction, and the tag's share of sampled mentions.
    """
    sample = hashtag_counts(tweets.sample(fraction=fraction, seed=seed))
    shared = share_of_all(sample)
    return shared.select(
        "hashtag",
        F.col("count").alias("sampled_mentions"),
        (F.col("count") / F.lit(fraction)).alias("estimated_mentions"),
        "percentage",
    )
