"""Streams over several micro-batches, against brute-force batch computations."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hashtally.operators.mentions import hashtag_counts, tags_only
from hashtally.operators.records import type_tweet_records
from hashtally.plans import loads, storage
from hashtally.schemas import TWEET_COLUMNS
from hashtally.streaming import deliveries
from hashtally.streaming import files as files_stream
from tests.compare import spark_rows
from tests.conftest import data_dir

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(f"{data_dir(SCALE)}/tweet_records.parquet")


def split_deliveries(spark, records, folder, upto=None):
    """One file per delivery, written in delivery order (as deliveries arrive)."""
    order = [tuple(r) for r in records.select("received_at", "batch_id").distinct()
             .orderBy("received_at", "batch_id").collect()]
    for received_at, batch_id in order[:upto]:
        records.where(F.col("batch_id") == batch_id).coalesce(1).write.parquet(f"{folder}/delivery_{batch_id:06d}")
    return order


def per_record_tags(records):
    return {r.record_id: r.tags for r in tags_only(records.select("record_id", "text", "hashtags"), ["record_id"])
            .groupBy("record_id").agg(F.collect_list("hashtag").alias("tags")).collect()}


def test_running_counts_and_restart(spark, records, scratch):
    src = f"{scratch}/in"
    order = split_deliveries(spark, records, src, upto=2)
    assert len(order) >= 3
    deliveries.stream_hashtag_counts(spark, f"{src}/*", f"{scratch}/run", files_per_batch=1, database="s_counts")
    split_deliveries(spark, records.where(~F.col("batch_id").isin([b for _, b in order[:2]])), src)
    final = deliveries.stream_hashtag_counts(spark, f"{src}/*", f"{scratch}/run", files_per_batch=1, database="s_counts")
    assert spark_rows(final) == spark_rows(hashtag_counts(records))
    # A later session knows no table names, and nothing new has arrived.
    spark.sql("DROP VIEW s_counts.stream_hashtag_counts")
    again = deliveries.stream_hashtag_counts(spark, f"{src}/*", f"{scratch}/run", database="s_counts")
    assert spark_rows(again) == spark_rows(hashtag_counts(records))


def test_dedup_counts_first_delivery_only(spark, records, scratch):
    split_deliveries(spark, records, f"{scratch}/in")
    got = deliveries.stream_dedup_hashtag_counts(spark, f"{scratch}/in/*", f"{scratch}/run", files_per_batch=2)
    rows = sorted(records.select("record_id", "batch_id", "received_at", "id").collect(),
                  key=lambda r: (r.received_at, r.batch_id, r.record_id))
    seen, counted = set(), []
    for r in rows:
        if r.id is None or r.id not in seen:
            counted.append(r.record_id)
            if r.id is not None:
                seen.add(r.id)
    tags = per_record_tags(records)
    expected = Counter(t for rid in counted for t in tags.get(rid, []))
    assert {r.hashtag: r["count"] for r in got.collect()} == dict(expected)


def test_hourly_watermark_and_late_side_output(spark, records, scratch):
    split_deliveries(spark, records, f"{scratch}/in")
    ledger = deliveries.hourly_watermark_stream(spark, f"{scratch}/in/*", f"{scratch}/run", files_per_batch=2)
    typed = {r.record_id: r for r in type_tweet_records(records).select("record_id", "batch_id", "received_at", "date").collect()}
    tags = per_record_tags(records)
    by_delivery = defaultdict(list)
    for r in typed.values():
        by_delivery[(r.received_at, r.batch_id)].append(r)
    latest, counts, late = None, Counter(), set()
    for key in sorted(by_delivery):
        mark = latest - dt.timedelta(hours=6) if latest else None
        for r in by_delivery[key]:
            if r.date is None:
                continue
            start = r.date.replace(minute=0, second=0, microsecond=0)
            if mark is not None and start + dt.timedelta(hours=1) <= mark:
                late.add((r.record_id, r.batch_id, start))
                continue
            for t in tags.get(r.record_id, []):
                counts[(start, t)] += 1
        dates = [r.date for r in by_delivery[key] if r.date is not None]
        if dates:
            latest = max([latest] + dates) if latest else max(dates)
    got = {(r.window_start, r.hashtag): r["count"] for r in deliveries.hourly_counts(ledger).collect()}
    assert got == dict(counts)
    got_late = {(r.record_id, r.batch_id, r.window_start) for r in deliveries.late_side_output(ledger).collect()}
    assert got_late == late
    emitted = [(r.window_start, r.hashtag, r["count"]) for r in deliveries.emitted_windows(ledger).collect()]
    assert len(emitted) == len({(w, t) for w, t, _ in emitted})
    final_mark = latest - dt.timedelta(hours=6)
    assert {(w, t): c for w, t, c in emitted} == {
        k: c for k, c in counts.items() if k[0] + dt.timedelta(hours=1) <= final_mark}


@pytest.mark.parametrize("files_per_batch", [2, None])
def test_running_top_after_each_delivery(spark, records, scratch, files_per_batch):
    order = split_deliveries(spark, records, f"{scratch}/in")
    got = deliveries.stream_running_top_hashtags(spark, f"{scratch}/in/*", f"{scratch}/run",
                                                 files_per_batch=files_per_batch)
    tags = per_record_tags(records)
    batch_of = {r.record_id: r.batch_id for r in records.select("record_id", "batch_id").collect()}
    running, expected = Counter(), set()
    for _, batch_id in order:
        for rid, b in batch_of.items():
            if b == batch_id:
                running.update(tags.get(rid, []))
        top = sorted(running.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected |= {(batch_id, i + 1, t, c) for i, (t, c) in enumerate(top)}
    assert {tuple(r) for r in got.collect()} == expected


def test_batch_metrics_and_upsert(spark, records, scratch):
    split_deliveries(spark, records, f"{scratch}/in")
    metrics = deliveries.stream_batch_metrics(spark, f"{scratch}/in/*", f"{scratch}/run_m", files_per_batch=2)
    typed = type_tweet_records(records)
    expected = typed.join(records.select("record_id", "text", "hashtags"), "record_id").groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error").isNotNull()).alias("invalid"),
        F.count_if(F.col("date").isNotNull() & ((F.unix_micros("received_at") - F.unix_micros("date")) > 86400 * 10**6)).alias("late"),
    )
    tags = per_record_tags(records)
    mention_total = Counter()
    for r in records.select("record_id", "batch_id").collect():
        mention_total[r.batch_id] += len(tags.get(r.record_id, []))
    got = {r.batch_id: tuple(r)[1:] for r in metrics.collect()}
    for r in expected.collect():
        assert got[r.batch_id] == (r.received_at, r.records, r.invalid, r.late, mention_total[r.batch_id])
    tweets_path = f"{data_dir(SCALE)}/tweets.parquet"
    final = deliveries.stream_upsert_tweets(spark, f"{scratch}/in/*", tweets_path, f"{scratch}/run_u",
                                            files_per_batch=2)
    compacted = deliveries.compact_upserts(spark, spark.read.parquet(tweets_path), f"{scratch}/run_u", database="s_upsert")
    assert spark_rows(spark.read.parquet(compacted).select(*final.columns)) == spark_rows(final)
    once = loads.merged_tweets(spark.read.parquet(tweets_path), records)
    assert spark_rows(final) == spark_rows(once.select(*TWEET_COLUMNS))


def test_file_ingest_each_file_once(spark, scratch):
    files = spark.read.parquet(f"{data_dir(SCALE)}/landing_files.parquet")
    ids = [r.file_id for r in files.select("file_id").orderBy("modified_at", "file_id").collect()]
    for i, file_id in enumerate(ids):
        files.where(F.col("file_id") == file_id).coalesce(1).write.parquet(f"{scratch}/in/f{i:05d}")
        if i == len(ids) // 2:
            files_stream.stream_file_ingest(spark, f"{scratch}/in/*", f"{scratch}/run", files_per_batch=3)
    final = files_stream.stream_file_ingest(spark, f"{scratch}/in/*", f"{scratch}/run", files_per_batch=3)
    versions = loads.load_tweets_quarantine(files, f"{scratch}/batch", database="s_ingest")
    expected = storage.read_version(spark, versions["tweets"])
    assert spark_rows(final) == spark_rows(expected.select(*final.columns))
