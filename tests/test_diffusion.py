"""Surges, adoption and copied posts against reference SQL and hand-made rows."""

import datetime as dt

import pytest

from hashtally import jobs
from hashtally.operators import diffusion
from hashtally.schemas import TWEET_SCHEMA
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_surges_and_adoption_match_their_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.hashtag_spike_alerts(spark, folder), folder, diffusion.HASHTAG_SPIKE_ALERTS_SQL)
    assert_same(jobs.hashtag_adoption_lag(spark, folder), folder, diffusion.HASHTAG_ADOPTION_LAG_SQL)


def test_copied_posts_share_a_group(spark):
    # Made-up posts.
    texts = {"1": "Get it  now #Aa", "2": "RT @x: RT @y_1: get it\nnow #aa ", "3": "RT @x: ", "4": "RT @x:get it now #aa",
             "5": None, "10": "GET IT NOW #aa"}
    day = dt.datetime(2025, 3, 1)
    rows = [(i, "ann" if i != "2" else None, *[None] * 7, day, t, None, None, 0, 0, False) for i, t in texts.items()]
    got = diffusion.copied_post_groups(spark.createDataFrame(rows + rows[:1], TWEET_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("1", 3, 1, day, day)]
