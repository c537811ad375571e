"""Every exact job against reference SQL run by DuckDB over the same tables."""

import pytest

from hashtally import jobs
from hashtally.operators import authors, daily, diffusion, graph, mentions, quality, records, reports
from hashtally.plans import counts, export, loads
from hashtally.streaming import deliveries
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "hashtag_mentions": mentions.HASHTAG_MENTIONS_SQL,
    "hashtag_counts": mentions.HASHTAG_COUNTS_SQL,
    "sorted_hashtag_counts": mentions.SORTED_HASHTAG_COUNTS_SQL,
    "top_20_hashtags": mentions.TOP_20_HASHTAGS_SQL,
    "top_50_hashtags": mentions.TOP_50_HASHTAGS_SQL,
    "hashtag_counts_by_source": mentions.HASHTAG_COUNTS_BY_SOURCE_SQL,
    "total_mentions": mentions.TOTAL_MENTIONS_SQL,
    "mentions_per_post_histogram": mentions.MENTIONS_PER_POST_HISTOGRAM_SQL,
    "hashtag_share_top50": reports.HASHTAG_SHARE_TOP50_SQL,
    "hashtag_share_all": reports.HASHTAG_SHARE_ALL_SQL,
    "tag_cloud_weights": reports.TAG_CLOUD_WEIGHTS_SQL,
    "daily_hashtag_counts": daily.DAILY_HASHTAG_COUNTS_SQL,
    "top_hashtags_per_day": daily.TOP_HASHTAGS_PER_DAY_SQL,
    "daily_post_volume": daily.DAILY_POST_VOLUME_SQL,
    "hourly_post_volume": daily.HOURLY_POST_VOLUME_SQL,
    "hashtag_first_last_seen": daily.HASHTAG_FIRST_LAST_SEEN_SQL,
    "new_hashtags_per_day": daily.NEW_HASHTAGS_PER_DAY_SQL,
    "hashtag_day_over_day": daily.HASHTAG_DAY_OVER_DAY_SQL,
    "rolling_7day_hashtag_counts": daily.ROLLING_7DAY_HASHTAG_COUNTS_SQL,
    "hashtag_peak_day": daily.HASHTAG_PEAK_DAY_SQL,
    "latest_user_profile": authors.LATEST_USER_PROFILE_SQL,
    "user_posting_sessions": authors.USER_POSTING_SESSIONS_SQL,
    "top_users_by_posts": authors.TOP_USERS_BY_POSTS_SQL,
    "user_hashtag_counts": authors.USER_HASHTAG_COUNTS_SQL,
    "top_hashtags_per_user": authors.TOP_HASHTAGS_PER_USER_SQL,
    "engagement_by_hashtag": authors.ENGAGEMENT_BY_HASHTAG_SQL,
    "verified_share_by_hashtag": authors.VERIFIED_SHARE_BY_HASHTAG_SQL,
    "source_app_usage": authors.SOURCE_APP_USAGE_SQL,
    "distinct_users_per_hashtag": authors.DISTINCT_USERS_PER_HASHTAG_SQL,
    "original_vs_retweet_counts": authors.ORIGINAL_VS_RETWEET_COUNTS_SQL,
    "duplicate_post_ids": quality.DUPLICATE_POST_IDS_SQL,
    "dedupe_posts": quality.DEDUPE_POSTS_SQL,
    "list_text_disagreement": quality.LIST_TEXT_DISAGREEMENT_SQL,
    "column_null_profile": quality.COLUMN_NULL_PROFILE_SQL,
    "counts_vs_prior": quality.COUNTS_VS_PRIOR_SQL,
    "type_tweet_records": records.TYPE_TWEET_RECORDS_SQL,
    "record_error_summary": records.RECORD_ERROR_SUMMARY_SQL,
    "late_records": records.LATE_RECORDS_SQL,
    "redelivered_records": records.REDELIVERED_RECORDS_SQL,
    "write_tweets_by_day": loads.WRITE_TWEETS_BY_DAY_SQL,
    "merge_tweet_records": loads.MERGE_TWEET_RECORDS_SQL,
    "dedupe_prior_counts": quality.DEDUPE_PRIOR_COUNTS_SQL,
    "export_top_hashtags": mentions.TOP_50_HASHTAGS_SQL,
    "export_counts_table": export.EXPORT_COUNTS_TABLE_SQL,
    "dashboard_refresh": reports.HASHTAG_SHARE_TOP50_SQL,
    "hashtag_counts_for_days": mentions.HASHTAG_COUNTS_FOR_DAYS_SQL,
    "hashtag_spellings": mentions.HASHTAG_SPELLINGS_SQL,
    "follower_percentiles": authors.FOLLOWER_PERCENTILES_SQL,
    "hashtag_cooccurrence_pairs": graph.COOCCURRENCE_PAIRS_SQL,
    "stream_hashtag_counts": deliveries.STREAM_HASHTAG_COUNTS_SQL,
    "stream_dedup_hashtag_counts": deliveries.STREAM_DEDUP_HASHTAG_COUNTS_SQL,
    "stream_hourly_counts_watermark": deliveries.STREAM_HOURLY_COUNTS_WATERMARK_SQL,
    "stream_late_records": deliveries.STREAM_LATE_RECORDS_SQL,
    "stream_running_top_hashtags": deliveries.STREAM_RUNNING_TOP_HASHTAGS_SQL,
    "stream_batch_metrics": deliveries.STREAM_BATCH_METRICS_SQL,
    "backfill_daily_counts": counts.BACKFILL_DAILY_COUNTS_SQL,
    "reload_changes": loads.RELOAD_CHANGES_SQL,
    "hashtag_spread_exposure": diffusion.HASHTAG_SPREAD_EXPOSURE_SQL,
    "repost_cascades": diffusion.REPOST_CASCADES_SQL,
    "stream_upsert_tweets": loads.MERGE_TWEET_RECORDS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, CASES[name])
