"""Write paths: replacement, rejection, partition pruning, resumption and idempotence."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hashtally import jobs
from hashtally.operators.daily import daily_hashtag_counts
from hashtally.operators.mentions import hashtag_counts, top_hashtags
from hashtally.operators.records import validated_landing_records
from hashtally.plans import counts, days, export, loads, resumable, run, storage
from hashtally.schemas import TWEET_COLUMNS, TWEET_FIELDS
from tests.compare import spark_rows
from tests.conftest import data_dir

FILES_SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp, body string"
HEADER = ",".join(TWEET_COLUMNS)


# Made-up export records for the test.
def record(i, day="2025-03-01", text="hi #Aa #bb", followers="1"):
    return (f"{i},user{i % 3},here,bio,2020-01-01 00:00:00,{followers},2,3,False,{day} 10:00:00,"
            f"{text},\"['Aa']\",web,0,{i},False")


def files_df(spark, bodies):
    rows = [(i, f"landing/f{i}.csv", len(b.encode()), dt.datetime(2025, 3, 1), b)
            for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_layout_by_day_prunes_and_round_trips(spark, scratch):
    tweets = spark.read.parquet(f"{data_dir('sf0.01')}/tweets.parquet")
    path = loads.write_tweets_by_day(tweets, scratch, database="t_layout")
    back = storage.read_version(spark, path)
    assert spark_rows(back.select(*TWEET_COLUMNS)) == spark_rows(tweets)
    one_day = back.where(F.col("day") == F.lit("2025-03-02").cast("date"))
    assert one_day.count() == tweets.where(F.to_date("date") == "2025-03-02").count()
    assert back.where(F.col("day").isNull()).count() == tweets.where(F.col("date").isNull()).count()
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_strict_load_rejects_and_keeps_previous_table(spark, scratch):
    good = files_df(spark, [HEADER + "\n" + record(1) + "\n" + record(2, "2025-03-02")])
    first = loads.load_tweets(good, scratch, database="t_strict")
    assert spark.table("t_strict.tweets").count() == 2
    bad = files_df(spark, [HEADER + "\n" + record(3, followers="1.2K")])
    with pytest.raises(loads.LoadRejected):
        loads.load_tweets(bad, scratch, database="t_strict")
    empty = files_df(spark, [HEADER + "\n" + record(4), ""])
    with pytest.raises(loads.LoadRejected):
        loads.load_tweets(empty, scratch, database="t_strict")
    assert sorted(r.id for r in spark.table("t_strict.tweets").collect()) == ["1", "2"]
    # a smaller load replaces every earlier day
    loads.load_tweets(files_df(spark, [HEADER + "\n" + record(5, "2025-03-09")]), scratch, database="t_strict")
    after = spark.table("t_strict.tweets").collect()
    assert [(r.id, str(r.day)) for r in after] == [("5", "2025-03-09")]
    assert storage.read_version(spark, first).count() == 2


def test_quarantine_load_splits_good_and_bad(spark, scratch):
    files = spark.read.parquet(f"{data_dir('sf0.01')}/landing_files.parquet")
    versions = loads.load_tweets_quarantine(files, scratch, database="t_quar")
    good = storage.read_version(spark, versions["tweets"]).count()
    bad = storage.read_version(spark, versions["quarantine"]).count()
    from hashtally.operators.records import csv_parse_records
    assert good + bad == csv_parse_records(files).count()
    assert bad > 0


def test_resumable_load_is_exactly_once(spark, scratch):
    files = spark.read.parquet(f"{data_dir('sf0.01')}/landing_files.parquet")
    assert resumable.resume_file_load(files, scratch, chunks=3, max_chunks=1) == 1
    partial = resumable.loaded_tweets(spark, scratch).count()
    # a chunk written but never committed, as a stop between write and commit leaves it
    resumable.validated_landing_records(files).where("reason IS NULL").select(
        "file_id", *resumable.OUTPUT_COLUMNS).write.partitionBy("day").parquet(f"{scratch}/data/chunk=cstale")
    resumable.resume_file_load(files, scratch, chunks=3)
    resumable.resume_file_load(files, scratch, chunks=3)
    final = resumable.loaded_tweets(spark, scratch)
    versions = loads.load_tweets_quarantine(files, scratch + "/once", database="t_resume")
    expected = storage.read_version(spark, versions["tweets"]).select(*resumable.OUTPUT_COLUMNS)
    assert 0 < partial < final.count()
    assert spark_rows(final) == spark_rows(expected)


def test_refresh_replaces_and_rejects_nulls(spark, scratch):
    tweets = spark.read.parquet(f"{data_dir('sf0.01')}/tweets.parquet")
    ts = dt.datetime(2025, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    counts.refresh_hashtag_counts(tweets, scratch, ts, database="t_counts")
    counts.refresh_hashtag_counts(tweets, scratch, ts, database="t_counts")
    table = spark.table("t_counts.hashtag_counts")
    assert table.count() == hashtag_counts(tweets).count()
    assert table.select("timestamp").distinct().count() == 1
    doubled = tweets.unionByName(tweets)
    again = {r.hashtag: r["count"] for r in hashtag_counts(doubled).collect()}
    once = {r.hashtag: r["count"] for r in table.collect()}
    assert again == {k: 2 * v for k, v in once.items()}
    with_null = table.select("hashtag", F.lit(None).cast("long").alias("count"), "timestamp")
    with pytest.raises(Exception):
        counts.publish_counts(with_null, scratch, database="t_counts")
    assert spark.table("t_counts.hashtag_counts").where("count IS NULL").count() == 0


def test_incremental_counts_do_not_double_on_rerun(spark, scratch):
    prior = spark.read.parquet(f"{data_dir('sf0.01')}/prior_counts.parquet")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/tweet_records.parquet")
    ts = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    first_counts, ledger = counts.incremented_counts(prior, records, ts)
    rerun, _ = counts.incremented_counts(first_counts, records, ts, applied=ledger)
    assert spark_rows(rerun) == spark_rows(first_counts)
    new = {r.hashtag: r["count"] for r in hashtag_counts(records).collect()}
    stored = {r.hashtag: r["count"] for r in counts.dedupe_prior_counts(prior).collect()}
    got = {r.hashtag: r["count"] for r in first_counts.collect()}
    assert got == {t: stored.get(t, 0) + new.get(t, 0) for t in set(new) | set(stored)}


def test_incremental_counts_read_their_own_ledger(spark, scratch):
    prior = spark.read.parquet(f"{data_dir('sf0.001')}/prior_counts.parquet")
    records = spark.read.parquet(f"{data_dir('sf0.001')}/tweet_records.parquet")
    once = spark.read.parquet(counts.incremental_hashtag_counts(prior, records, scratch, database="t_ledger"))
    again = spark.read.parquet(counts.incremental_hashtag_counts(once, records, scratch, database="t_ledger"))
    assert again.agg(F.sum("count")).first() == once.agg(F.sum("count")).first()


def test_rejected_load_leaves_no_copy_and_names_the_record(spark, scratch):
    bad = files_df(spark, [HEADER + "\n" + record(1), HEADER + "\n" + record(3) + "\n" + record(4, followers="1.2K")])
    with pytest.raises(loads.LoadRejected, match="bad record 2 of landing/f2.csv fails on user_followers"):
        loads.load_tweets(bad, scratch, database="t_early")
    left = [name for _, _, files in os.walk(scratch) for name in files if name.endswith(".parquet")]
    assert left == []


def test_folders_load_in_turn_into_one_table(spark, scratch):
    good, bad = (files_df(spark, [HEADER + "\n" + record(1, followers=n)]) for n in ("1", "x"))
    header = files_df(spark, [HEADER])
    reports = loads.load_folders({"a": bad, "b": good, "c": bad}, scratch, database="t_folders")
    assert [(r.folder, r.succeeded) for r in reports] == [("a", False), ("b", True), ("c", False)]
    assert [r.id for r in storage.open_table(spark, scratch, "tweets").collect()] == ["1"]
    loads.load_folders({"d": header}, scratch, database="t_folders")
    assert storage.open_table(spark, scratch, "tweets").count() == spark.table("t_folders.tweets").count() == 0


def test_jobs_load_and_run_over_both_folders(spark):
    """The archive is sound and the landing folder isn't, so the archive's rows stay."""
    archive = spark.read.parquet(f"{data_dir('sf0.01')}/archive_files.parquet")
    expected = validated_landing_records(archive).select(*TWEET_COLUMNS, "day")
    loaded = jobs.load_tweets(spark, data_dir("sf0.01"))
    assert spark_rows(loaded) == spark_rows(expected) and loaded.count() > 0
    top = spark_rows(top_hashtags(expected, 50).select("rank", "hashtag", F.col("count").cast("int")))
    assert spark_rows(jobs.full_hashtag_run(spark, data_dir("sf0.01"))) == top


def test_tables_are_found_by_later_processes(spark, scratch):
    """A new process opens both tables by name, also after nothing but a rejected load."""
    bad = files_df(spark, [HEADER + "\n" + record(1, followers="x")])
    loads.load_folders({"first": bad}, scratch, database="t_durable")
    script = f"""
from pyspark.sql import SparkSession
from hashtally.plans import storage
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
storage.attach_tables(spark, {scratch!r}, ["tweets", "missing"], "later")
print("found", spark.table("later.tweets").count(), spark.table("later.tweets").columns[-1])
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "found 0 day" in done.stdout, done.stderr[-2000:]


def test_shares_round_halves_exactly(spark):
    from hashtally.operators.reports import share_of_rows

    rows = spark.createDataFrame([("a", 3_335_001), ("b", 6_665_002)], "hashtag string, count long")
    assert {r.hashtag: r.percentage for r in share_of_rows(rows).collect()} == {"a": 33.3, "b": 66.7}


def test_export_writes_documents_and_rejects_overflow(spark, scratch):
    tweets = spark.read.parquet(f"{data_dir('sf0.01')}/tweets.parquet")
    path, n = export.export_top_hashtags(hashtag_counts(tweets), scratch, database="t_export")
    assert n == 50
    lines = spark.read.text(path).collect()
    assert len(lines) == 50 and all(set(__import__("json").loads(r.value)) == {"hashtag", "count"} for r in lines)
    huge = spark.createDataFrame([("big", 2**31)], "hashtag string, count bigint")
    with pytest.raises(Exception):
        export.export_top_hashtags(huge, scratch, database="t_export")
    assert spark.table("t_export.export_top_hashtags").count() == 50


def test_full_run_stops_at_failed_stage(spark, scratch):
    good = files_df(spark, [HEADER + "\n" + record(1) + "\n" + record(2, text="#Cc #cc")])
    report = run.full_run(good, scratch, database="t_run")
    assert report.succeeded and report.documents == 3
    bad = files_df(spark, [HEADER + "\n" + record(3) + ",surplus"])
    failed = run.full_run(bad, scratch, database="t_run")
    assert not failed.succeeded and failed.stage == "load_tweets"
    docs = {r.hashtag: r["count"] for r in spark.table("t_run.export_top_hashtags").collect()}
    assert docs == {"aa": 3, "bb": 1, "cc": 2}


def posts_df(spark, rows):
    """Made-up posts of ``id, date, text, favorites``; the other columns are NULL."""
    short = spark.createDataFrame(rows, "id string, date string, text string, favorites long")
    return short.select(*[F.col(c).cast(t).alias(c) if c in short.columns else F.lit(None).cast(t).alias(c)
                          for c, t in TWEET_FIELDS])


def records_df(spark, rows):
    """Made-up delivery records of ``record_id, received_at, id, date, text``."""
    short = spark.createDataFrame(rows, "record_id long, received_at string, id string, date string, text string")
    return short.select("record_id", F.lit(1).cast("long").alias("batch_id"), F.col("received_at").cast("timestamp"), *[
        F.col(c) if c in short.columns else F.lit(None).cast("string").alias(c) for c in [*TWEET_COLUMNS, "extra"]])


def test_backfill_rewrites_only_touched_days(spark, scratch):
    tweets = posts_df(spark, [("1", "2025-03-01 10:00:00", "#aa", 0), ("2", "2025-03-02 10:00:00", "#aa #bb", 0),
                              ("3", "2025-03-03 10:00:00", "#cc", 0), ("4", None, "#dd", 0)])
    sent = records_df(spark, [(1, "2025-03-05", "2", "2025-03-03 09:00:00", "#aa #bb"), (2, "2025-03-05", "4", None, "#dd #dd"),
                              (3, "2025-03-05", "1", "2025-03-01 10:00:00", "still #aa")])
    counts.store_daily_counts(tweets, scratch)
    before = days.current_days(spark, scratch, counts.DAILY_TABLE)
    changes = counts.backfill_daily_counts(tweets, sent, scratch)
    assert sorted((str(r.day), r.hashtag, r.old_count, r.new_count) for r in changes.collect()) == [
        ("2025-03-02", "aa", 1, 0), ("2025-03-02", "bb", 1, 0), ("2025-03-03", "aa", 0, 1), ("2025-03-03", "bb", 0, 1),
        ("None", "dd", 1, 2)]
    after = days.current_days(spark, scratch, counts.DAILY_TABLE)
    assert set(before) - set(after) == {"2025-03-02"}
    assert [d for d in after if after[d] == before[d]] == ["2025-03-01"]
    merged = loads.merged_tweets(tweets, sent)
    stored = counts.daily_counts(spark, scratch)
    assert spark_rows(stored.select("day", "hashtag", "count")) == spark_rows(
        daily_hashtag_counts(merged).select("day", "hashtag", "count"))
    assert counts.backfill_daily_counts(merged, sent, scratch).count() == 0
    assert days.current_days(spark, scratch, counts.DAILY_TABLE) == after


def test_failed_correction_leaves_the_days(spark, scratch):
    tweets = posts_df(spark, [("1", "2025-03-01 10:00:00", "#aa", 0)])
    counts.store_daily_counts(tweets, scratch)
    broken = counts.daily_counts(spark, scratch).withColumn("count", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        days.replace_days(broken, scratch, counts.DAILY_TABLE, broken)
    assert [r["count"] for r in counts.daily_counts(spark, scratch).collect()] == [1]


def test_consolidated_posts_take_the_latest_version(spark, scratch):
    """Each id tests one rule of precedence between the three sources."""
    tweets = posts_df(spark, [("kept", None, "#low", 1), ("kept", None, "#high", 2), ("sent", None, "#old", 9),
                              (None, None, "#lost", 0)])
    sent = records_df(spark, [
        (1, "2025-03-01", "sent", None, "#first"), (2, "2025-03-02", "sent", None, "#later"),
        (3, "2025-03-02", "same", None, "#lower"), (4, "2025-03-02", "same", None, "#higher"),
        (5, "2025-03-01", "1", None, "#record"), (6, "2025-02-01", "2", None, "#record"), (7, "2025-03-09", "bad", "soon", "#bad")])
    files = files_df(spark, [HEADER + "\n" + record(1, text="#file") + "\n" + record(2, text="#file") + "\n" + record(3, text="#one"),
                             HEADER + "\n" + record(3, text="#two") + "\n" + record(3, text="#three") + "\n" + record(4, followers="x")])
    report = run.consolidated_run(tweets, sent, files, scratch, database="t_all")
    assert report.succeeded
    texts = {r.id: r.text for r in storage.open_table(spark, scratch, "tweets").collect()}
    assert texts == {"kept": "#high", "sent": "#later", "same": "#higher", "1": "#record", "2": "#file", "3": "#three"}
    aside = storage.open_table(spark, scratch, loads.QUARANTINE_TABLE).collect()
    assert sorted((r.path, r.record_no, r.reason) for r in aside) == [("batch 1", 7, "date"), ("landing/f2.csv", 3, "user_followers")]
    # A count that is no number fails the run after the posts, and the export stays.
    documents = spark_rows(storage.open_table(spark, scratch, export.EXPORT_TABLE))
    failed = run._in_stages([("write_unique_posts", lambda: "v"), ("refresh_hashtag_counts", lambda: 1 // 0),
                             ("export_top_hashtags", lambda: pytest.fail("ran"))])
    assert (failed.succeeded, failed.stage) == (False, "refresh_hashtag_counts")
    assert spark_rows(storage.open_table(spark, scratch, export.EXPORT_TABLE)) == documents


def test_durable_tables_hold_the_last_good_load(spark):
    found = {(r.session, r.table_name): (r.rows, len(r.columns)) for r in jobs.durable_tables(spark, data_dir("sf0.001")).collect()}
    assert found[1, "tweets"] == (0, 16) and found[1, "hashtag_counts"] == (0, 3)
    assert found[2, "tweets"][0] > 0 and found[2, "hashtag_counts"][0] > 0
