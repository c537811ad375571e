"""Named jobs: each takes a Spark session and the folder holding the input tables
(``tweets``, ``tweet_records``, ``landing_files``, ``prior_counts`` as Parquet) and
returns its result as a DataFrame.  Jobs that write tables or exports do so under a new
folder of the shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.operators import (
    approximate,
    authors,
    daily,
    diffusion,
    graph,
    learning,
    mentions,
    quality,
    records,
    reports,
    similarity,
)
from hashtally.plans import counts, export, loads, resumable, run, storage
from hashtally.schemas import TWEET_COLUMNS, STORED_TWEET_SCHEMA
from hashtally.session import run_folder
from hashtally.sources.tables import read_table, table_path
from hashtally.streaming import deliveries, ledger
from hashtally.streaming import files as files_stream

log = logging.getLogger(__name__)


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_records")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def _prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prior_counts")


# Mentions and counts -------------------------------------------------------------


def hashtag_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag mention of every post: ``id, source, hashtag``."""
    return mentions.hashtag_mentions(_tweets(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per tag over all posts: ``hashtag, count`` (nothing written)."""
    return mentions.hashtag_counts(_tweets(spark, folder))


def sorted_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All tags ranked by mentions: ``rank, hashtag, count``."""
    return mentions.sorted_hashtag_counts(_tweets(spark, folder))


def top_20_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The bar-chart data: the 20 most mentioned tags."""
    return mentions.top_hashtags(_tweets(spark, folder), 20)


def top_50_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most mentioned tags, the rows exported as search documents."""
    return mentions.top_hashtags(_tweets(spark, folder), 50)


def hashtag_share_top50(spark: SparkSession, folder: str) -> DataFrame:
    """Pie-chart and table data: each top-50 tag's share of the top-50 mentions."""
    top = mentions.top_hashtags(_tweets(spark, folder), 50).select("hashtag", "count")
    return reports.share_of_rows(top).select("hashtag", "count", "percentage")


def hashtag_share_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag's unrounded percentage of all mentions."""
    counts = mentions.hashtag_counts(_tweets(spark, folder))
    return reports.share_of_all(counts).select("hashtag", "count", "percentage")


def tag_cloud_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud data: one weighted bucket per exported top-50 tag."""
    top = mentions.top_hashtags(_tweets(spark, folder), 50)
    return reports.tag_cloud(top)


def total_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row: all mentions, distinct tags and posts with any mention."""
    return mentions.total_mentions(_tweets(spark, folder))


def hashtag_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: mentions from the tag list, from the text, and both."""
    return mentions.counts_by_source(_tweets(spark, folder))


def mentions_per_post_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts carry each number of mentions."""
    return mentions.mentions_per_post_histogram(_tweets(spark, folder))


# Time series ---------------------------------------------------------------------


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per tag and UTC posting day; undated posts form the day NULL."""
    return daily.daily_hashtag_counts(_tweets(spark, folder))


def top_hashtags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned tags of each posting day."""
    return daily.top_hashtags_per_day(_tweets(spark, folder), 10)


def daily_post_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, distinct authors, tagged posts and mentions per posting day."""
    return daily.daily_post_volume(_tweets(spark, folder))


def hourly_post_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mentions per UTC hour."""
    return daily.hourly_post_volume(_tweets(spark, folder))


def hashtag_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last posting time and active days of every tag."""
    return daily.hashtag_first_last_seen(_tweets(spark, folder))


def hashtag_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a tag is mentioned far more than over the day before."""
    return diffusion.hashtag_spike_alerts(_tweets(spark, folder))


def hashtag_adoption_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after a tag's first mention each later author took it up."""
    return diffusion.hashtag_adoption_lag(_tweets(spark, folder))


def hashtag_spread_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts took each tag up after mentioning an account that already used it."""
    return diffusion.hashtag_spread_exposure(read_table(spark, folder, "timeline_posts"))


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """How far and through how many accounts each original post spread."""
    return diffusion.repost_cascades(read_table(spark, folder, "timeline_posts"))


def copied_post_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that carry the same text, such as reposts and copied campaign messages."""
    return diffusion.copied_post_groups(_tweets(spark, folder))


def new_hashtags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many tags are first mentioned on each day."""
    return daily.new_hashtags_per_day(_tweets(spark, folder))


def hashtag_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's daily count beside its count on the calendar day before."""
    return daily.hashtag_day_over_day(_tweets(spark, folder))


def rolling_7day_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rolling mentions of each tag on each day it is mentioned."""
    return daily.rolling_7day_hashtag_counts(_tweets(spark, folder), 7)


def hashtag_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day each tag was mentioned most, ties to the earliest."""
    return daily.hashtag_peak_day(_tweets(spark, folder))


# Authors -------------------------------------------------------------------------


def user_posting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's posts grouped into sessions split by gaps over 30 minutes."""
    return authors.user_posting_sessions(_tweets(spark, folder))


def latest_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per author, from the author's latest post."""
    return authors.latest_user_profile(_tweets(spark, folder))


def top_users_by_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most active authors with their mentions."""
    return authors.top_users_by_posts(_tweets(spark, folder), 100)


def user_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per author and tag."""
    return authors.user_hashtag_counts(_tweets(spark, folder))


def top_hashtags_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's five most used tags."""
    return authors.top_hashtags_per_user(_tweets(spark, folder), 5)


def engagement_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Posts carrying each tag and the retweets and likes they received."""
    return authors.engagement_by_hashtag(_tweets(spark, folder))


def verified_share_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each tag's mentions made by verified authors."""
    return authors.verified_share_by_hashtag(_tweets(spark, folder))


def source_app_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per client application and its share of all posts."""
    posts = authors.source_posts(_tweets(spark, folder))
    return reports.share_of_all(posts, "posts", "share", 1.0).select("source", "posts", "share")


def distinct_users_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors using each tag."""
    return authors.distinct_users_per_hashtag(_tweets(spark, folder))


def original_vs_retweet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's mentions split between original posts and retweets."""
    return authors.original_vs_retweet_counts(_tweets(spark, folder))


# Data quality --------------------------------------------------------------------


def duplicate_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids on several rows, with how many distinct versions each has."""
    return quality.duplicate_post_ids(_tweets(spark, folder))


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its most engaged snapshot."""
    return quality.dedupe_posts(_tweets(spark, folder))


def list_text_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose tag list and text name different tags."""
    return quality.list_text_disagreement(_tweets(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and empty values per column of the tweets table."""
    return quality.column_null_profile(_tweets(spark, folder))


def counts_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh counts beside the latest run stored in the counts table."""
    fresh = mentions.hashtag_counts(_tweets(spark, folder))
    return quality.counts_vs_prior(fresh, _prior(spark, folder))


# Delivery records and landing files ------------------------------------------------


def type_tweet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery records typed strictly, with the first failing column."""
    return records.type_tweet_records(_records(spark, folder))


def record_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failing delivery records per failing column."""
    return records.record_error_summary(_records(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery records that arrived more than a day after posting."""
    return records.late_records(_records(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Contents delivered under several record ids."""
    return records.redelivered_records(_records(spark, folder))


def csv_parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV files split into records of untyped fields."""
    return records.csv_parse_records(_files(spark, folder))


def record_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing record classified as complete, short or overlong."""
    return records.record_shape_report(_files(spark, folder))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landing records that would fail the typed load, with the rule broken."""
    return records.quarantine_bad_records(_files(spark, folder))


def input_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: size, records and whether empty, header-only or usable."""
    return records.input_file_audit(_files(spark, folder))


# Loads, tables and exports ---------------------------------------------------------
#
# Each run writes under a new folder of the shared checkpoint root and returns what it
# reads back.  A load that rejects its input returns its table as the fresh run left
# it: empty, with the table's columns.


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_tweets_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets table rewritten with one partition per UTC day, read back."""
    path = loads.write_tweets_by_day(_tweets(spark, folder), run_folder(spark, "write_tweets_by_day"))
    return storage.read_version(spark, path).select(*TWEET_COLUMNS, "day")


def _folders(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The folders of export files in the order they are loaded: the archive, then new ones."""
    return {name: read_table(spark, folder, name) for name in ("archive_files", "landing_files")}


def load_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets table after loading the archive and then the landing folder into it.

    Each load replaces the table, or is rejected for any bad input and leaves it as it was.
    """
    root = run_folder(spark, "load_tweets")
    loads.load_folders(_folders(spark, folder), root)
    return storage.open_table(spark, root, loads.TWEETS_TABLE)


def load_tweets_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Good landing records loaded with their file path; bad ones quarantined."""
    versions = loads.load_tweets_quarantine(_files(spark, folder), run_folder(spark, "load_tweets_quarantine"))
    return storage.read_version(spark, versions["tweets"]).select(*TWEET_COLUMNS, "day", "path")


def resumable_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files loaded chunk by chunk with a commit log, each file exactly once."""
    root = run_folder(spark, "resumable_file_load")
    resumable.resume_file_load(_files(spark, folder), root)
    return resumable.loaded_tweets(spark, root)


def merge_tweet_records(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets table with the latest valid delivery of each post id merged in."""
    path = loads.merge_tweet_records(_tweets(spark, folder), _records(spark, folder),
                                     run_folder(spark, "merge_tweet_records"))
    return storage.read_version(spark, path).select(*TWEET_COLUMNS)


def refresh_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts table replaced by fresh counts stamped with the run time."""
    path = counts.refresh_hashtag_counts(_tweets(spark, folder), run_folder(spark, "refresh_hashtag_counts"))
    return storage.read_version(spark, path).select(*counts.COUNTS_COLUMNS)


def incremental_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts (latest run per tag) upserted with all delivery records."""
    path = counts.incremental_hashtag_counts(_prior(spark, folder), _records(spark, folder),
                                             run_folder(spark, "incremental_hashtag_counts"))
    return storage.read_version(spark, path).select(*counts.COUNTS_COLUMNS)


def dedupe_prior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts table repaired to each tag's latest run."""
    path = counts.repaired_counts(_prior(spark, folder), run_folder(spark, "dedupe_prior_counts"))
    return storage.read_version(spark, path).select(*counts.COUNTS_COLUMNS)


def export_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The top-50 search documents as written: ``rank, hashtag, count``."""
    fresh = mentions.hashtag_counts(_tweets(spark, folder))
    path, n = export.export_top_hashtags(fresh, run_folder(spark, "export_top_hashtags"))
    log.info("exported %d documents", n)
    return export.ranked_documents(export.read_documents(spark, path))


def export_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The top 50 rows of the stored counts table as written, duplicates included."""
    path, _ = export.export_counts_table(_prior(spark, folder), run_folder(spark, "export_counts_table"))
    return export.ranked_documents(export.read_documents(spark, path))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard views rebuilt from the export; returns the data table."""
    root = run_folder(spark, "dashboard_refresh")
    path, _ = export.export_top_hashtags(mentions.hashtag_counts(_tweets(spark, folder)), root)
    views = export.refresh_dashboard(export.read_documents(spark, path), root)
    return storage.read_version(spark, views["data_table"]).select("hashtag", "count", "percentage")


def full_hashtag_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load, count and export the archive and then the landing folder; the exported documents.

    A run that fails leaves the documents of the run before; there are none if both fail.
    """
    root = run_folder(spark, "full_hashtag_run")
    run.run_folders(_folders(spark, folder), root)
    exported = storage.open_table(spark, root, export.EXPORT_TABLE)
    if exported is None:
        return _empty(spark, "rank int, hashtag string, count int")
    return export.ranked_documents(exported)


def consolidated_hashtag_run(spark: SparkSession, folder: str) -> DataFrame:
    """The exported documents after combining stored, delivered and landed posts by id."""
    root = run_folder(spark, "consolidated_hashtag_run")
    report = run.consolidated_run(_tweets(spark, folder), _records(spark, folder), _files(spark, folder), root)
    if not report.succeeded:
        raise RuntimeError(f"{report.stage}: {report.message}")
    return export.ranked_documents(storage.open_table(spark, root, export.EXPORT_TABLE))


def backfill_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily counts that late and re-sent deliveries change, corrected in the stored table."""
    root = run_folder(spark, "backfill_daily_counts")
    counts.store_daily_counts(_tweets(spark, folder), root)
    return counts.backfill_daily_counts(_tweets(spark, folder), _records(spark, folder), root)


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What would become of every post if the delivered records replaced the whole table."""
    delivered = loads.latest_posts(loads.accepted_records(_records(spark, folder)))
    return quality.post_changes(quality.dedupe_posts(_tweets(spark, folder)), delivered)


def durable_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What later sessions find under the tables' names after each of two sessions loaded a
    folder: ``session, table_name, columns, rows``."""
    root = run_folder(spark, "durable_tables")
    database, found = f"hashtally_{root.rsplit('/', 1)[1]}", []
    for number, name in enumerate(("landing_files", "archive_files"), start=1):
        files = _folders(spark.newSession(), folder)[name]
        counts.create_counts_table(files.sparkSession, root, database)
        if loads.load_folders({name: files}, root, database)[0].succeeded:
            counts.refresh_hashtag_counts(storage.open_table(files.sparkSession, root, loads.TWEETS_TABLE), root, database=database)
        later = spark.newSession()
        tables = [loads.TWEETS_TABLE, counts.COUNTS_TABLE]
        storage.attach_tables(later, root, tables, database)
        for table in tables:
            opened = later.table(f"{database}.{table}")
            found.append((number, table, [c for c in opened.columns if c != "day"], opened.count()))
    return spark.createDataFrame(found, "session int, table_name string, columns array<string>, rows bigint")


def hashtag_counts_for_days(spark: SparkSession, folder: str,
                            from_day: str = "2025-03-01", to_day: str = "2025-03-07") -> DataFrame:
    """Counts over posts of a day range, reading only those days' partitions."""
    path = loads.write_tweets_by_day(_tweets(spark, folder), run_folder(spark, "hashtag_counts_for_days"))
    table = storage.read_version(spark, path)
    return mentions.counts_for_days(table, from_day, to_day)


# Approximate answers -------------------------------------------------------------


def hashtag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, the case spellings used in post texts and how often each occurs."""
    return mentions.hashtag_spellings(_tweets(spark, folder))


def approx_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags and authors estimated in one pass with HyperLogLog."""
    return approximate.approx_distinct_hashtags(_tweets(spark, folder))


def approx_distinct_users_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per tag, estimated with HyperLogLog."""
    return approximate.approx_distinct_users_per_hashtag(_tweets(spark, folder))


def approx_favorites_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per tag."""
    return approximate.approx_favorites_quantiles(_tweets(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 heaviest tags from a bounded-memory Misra-Gries summary."""
    return approximate.approx_top_hashtags(_tweets(spark, folder), 50)


def sampled_hashtag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Tag shares estimated from a one percent sample of posts."""
    return approximate.sampled_hashtag_share(_tweets(spark, folder))


def follower_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank percentiles of follower counts, one profile per author."""
    return authors.follower_percentiles(_tweets(spark, folder))


# Graphs ----------------------------------------------------------------------------

# The leading product tag that hop distances are measured from.
HOP_SOURCE = "covexa"


def hashtag_cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Posts carrying each pair of tags together."""
    return graph.cooccurrence_pairs(_tweets(spark, folder))


def hashtag_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of tags co-occurring in at least 3 posts."""
    edges = graph.undirected_edges(graph.cooccurrence_pairs(_tweets(spark, folder)), 3)
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of tags on the weighted, undirected co-occurrence graph."""
    edges = graph.undirected_edges(graph.cooccurrence_pairs(_tweets(spark, folder)), 1)
    return graph.pagerank(edges).select(F.col("node").alias("hashtag"), "rank")


def hashtag_hop_distance(spark: SparkSession, folder: str, source: str = HOP_SOURCE) -> DataFrame:
    """Co-occurrence hops from the leading product tag to every reachable tag."""
    edges = graph.undirected_edges(graph.cooccurrence_pairs(_tweets(spark, folder)), 1)
    return graph.hop_distances(edges, source).select(F.col("node").alias("hashtag"), "hops")


def hashtag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Tag communities by weighted label propagation on the co-occurrence graph."""
    edges = graph.undirected_edges(graph.cooccurrence_pairs(_tweets(spark, folder)), 1)
    communities = graph.label_propagation(graph.balanced_edges(edges))
    return communities.select(F.col("node").alias("hashtag"), "community", "size")


def mention_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by PageRank over who mentions or reposts whom."""
    ranks = graph.pagerank(graph.mention_edges(_tweets(spark, folder)))
    return ranks.select(F.col("node").alias("account"), "rank")


# Streams ---------------------------------------------------------------------------
#
# The delivery records and landing files are read as file streams; the table file
# itself is the source, so one micro-batch may carry every delivery.  The results do
# not depend on how deliveries are grouped into micro-batches.


def _source(folder: str, name: str) -> str:
    return ledger.table_glob(folder, name)


def stream_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running tag counts over the delivery stream."""
    root = run_folder(spark, "stream_hashtag_counts")
    return deliveries.stream_hashtag_counts(spark, _source(folder, "tweet_records"), root)


def stream_dedup_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming tag counts where each post id counts on its first delivery only."""
    root = run_folder(spark, "stream_dedup_hashtag_counts")
    return deliveries.stream_dedup_hashtag_counts(spark, _source(folder, "tweet_records"), root)


def stream_hourly_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts by posting time, dropping records behind the watermark."""
    root = run_folder(spark, "stream_hourly_counts_watermark")
    return deliveries.hourly_counts(deliveries.hourly_watermark_stream(spark, _source(folder, "tweet_records"), root))


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records the hourly stream drops as late."""
    root = run_folder(spark, "stream_late_records")
    return deliveries.late_side_output(deliveries.hourly_watermark_stream(spark, _source(folder, "tweet_records"), root))


def stream_running_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned tags after each delivery."""
    root = run_folder(spark, "stream_running_top_hashtags")
    return deliveries.stream_running_top_hashtags(spark, _source(folder, "tweet_records"), root)


def stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Records, invalid and late records and mentions per delivery."""
    root = run_folder(spark, "stream_batch_metrics")
    return deliveries.stream_batch_metrics(spark, _source(folder, "tweet_records"), root)


def stream_upsert_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets table with each delivery merged in as it arrives."""
    root = run_folder(spark, "stream_upsert_tweets")
    initial = table_path(folder, "tweets")
    return deliveries.stream_upsert_tweets(spark, _source(folder, "tweet_records"), initial, root)


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files ingested as they appear, each exactly once."""
    root = run_folder(spark, "stream_file_ingest")
    return files_stream.stream_file_ingest(spark, _source(folder, "landing_files"), root)


# Similarity ------------------------------------------------------------------------


def near_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct posts whose texts share most of their three-word runs."""
    return similarity.near_duplicate_posts(_tweets(spark, folder))


# Learned models --------------------------------------------------------------------


def verified_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled author, the model's probability that the author is verified."""
    return learning.verified_author_scores(_tweets(spark, folder))


def engagement_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, likes predicted from author counters, tags, client and posting time."""
    return learning.engagement_predictions(_tweets(spark, folder))


def hashtag_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A vector per tag learned from the tags it appears with."""
    return learning.hashtag_embeddings(_tweets(spark, folder))


def hashtag_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Tags clustered into topics from the posts and authors using them."""
    return learning.hashtag_topic_clusters(_tweets(spark, folder))


def hashtag_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unused tags recommended to each author."""
    return learning.hashtag_recommendations(_tweets(spark, folder))


def hashtag_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day mentions forecast for each leading tag."""
    return learning.hashtag_count_forecast(_tweets(spark, folder))
