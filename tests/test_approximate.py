"""Approximate jobs against exact answers, within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from hashtally import jobs
from hashtally.operators import approximate
from hashtally.operators.authors import distinct_users_per_hashtag
from hashtally.operators.mentions import distinct_tags_per_post, hashtag_counts
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_five_percent(spark, scale):
    tweets = spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")
    est = jobs.approx_distinct_hashtags(spark, data_dir(scale)).first()
    tags = hashtag_counts(tweets).count()
    users = tweets.select("user_name").where("user_name IS NOT NULL").distinct().count()
    assert abs(est.hashtags - tags) <= 0.05 * tags
    assert abs(est.users - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_users_per_tag(spark, scale):
    exact = {r.hashtag: r.users for r in distinct_users_per_hashtag(
        spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")).collect()}
    est = {r.hashtag: r.users for r in jobs.approx_distinct_users_per_hashtag(spark, data_dir(scale)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= max(0.05 * exact[t], 2) for t in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_top_hashtags_membership_and_estimates(spark, scale):
    exact = {r.hashtag: r["count"] for r in hashtag_counts(
        spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")).collect()}
    ordered = sorted(exact.values(), reverse=True)
    c50 = ordered[min(50, len(ordered)) - 1]
    got = {r.hashtag: r.estimate for r in jobs.approx_top_hashtags(spark, data_dir(scale)).collect()}
    assert len(got) <= 50
    assert all(t in got for t, c in exact.items() if c >= 1.02 * c50)
    assert all(exact[t] >= 0.98 * c50 for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.01 * exact[t] for t in got)


def test_sampled_share_scales_the_sample_up(spark):
    tweets = spark.read.parquet(f"{data_dir('sf0.01')}/tweets.parquet")
    whole = approximate.sampled_hashtag_share(tweets, fraction=1.0)
    exact = {r.hashtag: r["count"] for r in hashtag_counts(tweets).collect()}
    assert {r.hashtag: r.estimated_mentions for r in whole.collect()} == exact
    half = approximate.sampled_hashtag_share(tweets, fraction=0.5).agg(F.sum("estimated_mentions")).first()[0]
    assert abs(half / sum(exact.values()) - 1) < 0.1


@pytest.mark.parametrize("scale", SCALES)
def test_favorites_quantile_ranks(spark, scale):
    tweets = spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")
    values = distinct_tags_per_post(tweets.select("favorites", "text", "hashtags"), ["favorites"]) \
        .where(F.col("favorites").isNotNull()).groupBy("hashtag").agg(F.sort_array(F.collect_list("favorites")).alias("v"))
    exact = {r.hashtag: r.v for r in values.collect()}
    for r in jobs.approx_favorites_quantiles(spark, data_dir(scale)).collect():
        v = exact.get(r.hashtag, [])
        assert r.n == len(v)
        if not v:
            assert r.p50 is None
            continue
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1e-9


def test_sessions_cross_half_hours(spark):
    import datetime as dt

    from hashtally.operators.authors import user_posting_sessions

    start = dt.datetime(2025, 3, 1, 10, 20)
    minutes = [0, 20, 50, 81, 82]  # a gap of exactly 30 minutes stays, 31 minutes split
    rows = [("a", start + dt.timedelta(minutes=m)) for m in minutes] + [("b", start), (None, start), ("b", None)]
    got = user_posting_sessions(spark.createDataFrame(rows, "user_name string, date timestamp")).collect()
    assert sorted((r.user_name, r.posts) for r in got) == [("a", 2), ("a", 3), ("b", 1)]
