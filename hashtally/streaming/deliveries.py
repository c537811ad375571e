"""Streams of delivery records (``tweet_records``): counts, dedup, watermarks, upserts.

Deliveries arrive in order of ``received_at``, then ``batch_id``; one micro-batch may
hold several.  Every job below is written so that its result does not depend on how
deliveries are grouped into micro-batches: per-delivery rules (the running top list,
first-delivery dedup, the per-delivery watermark) are applied inside each micro-batch
in delivery order, on top of the state left by earlier micro-batches.  That state is what
later deliveries can still change (ids seen, open hours, totals), so the work of a
micro-batch doesn't grow with the number of earlier ones.

Deliveries are numbered, and the latest posting time of earlier deliveries found, with
distributed ranks and prefix maxima, so even a micro-batch holding every delivery is
not ordered in one task.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashtally.functions.casting import extra_present, first_error, strict_timestamp
from hashtally.functions.hashtags import MENTIONS_CTE_SQL, all_tags
from hashtally.operators.mentions import mention_count, tags_only
from hashtally.operators.ranking import by_count, global_prefix_max, global_rank, top_k, top_k_per_group
from hashtally.operators.records import LATE_AFTER_SECONDS, RECORD_ERROR_SQL, sql_typed, type_tweet_records
from hashtally.plans import storage
from hashtally.plans.loads import accepted_records, with_latest, write_tweets_by_day
from hashtally.schemas import TWEET_COLUMNS, TWEET_FIELDS
from hashtally.session import prepare
from hashtally.streaming.ledger import EpochLedger, run_available

log = logging.getLogger(__name__)

DELIVERY = ["received_at", "batch_id"]
# The hourly stream accepts records up to this long behind the latest posting time.
WATERMARK_DELAY = "6 hours"
RUNNING_TOP = 10
_HOURLY = "window_start timestamp, hashtag string, count bigint"


def record_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivery records arriving as files under ``source`` (a folder or a glob)."""
    schema = prepare(spark).read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _ledgered(spark: SparkSession, stream: DataFrame, root: str, step, mode: str = "append") -> EpochLedger:
    """Run ``step(batch, epoch, ledger) -> {name: DataFrame}`` once per micro-batch.

    Steps over aggregated streams (``mode`` "update") read their batch once, so it isn't kept.
    """
    ledger = EpochLedger(spark, f"{root}/out")

    def handle(batch: DataFrame, epoch: int) -> None:
        if ledger.is_committed(epoch):
            log.info("micro-batch %d already committed; skipped", epoch)
            return
        attempt = ledger.new_attempt()
        kept = batch.persist() if mode == "append" else batch
        try:
            for name, df in step(kept, epoch, ledger).items():
                ledger.write(df, name, epoch, attempt)
        finally:
            kept.unpersist()
        ledger.commit(epoch, attempt)

    run_available(stream, handle, f"{root}/checkpoint", mode)
    return ledger


def _ordinals(batch: DataFrame) -> DataFrame:
    """``received_at, batch_id, k``: the micro-batch's deliveries numbered in order."""
    deliveries = batch.select(*DELIVERY).distinct()
    return global_rank(deliveries, [F.col(c).asc() for c in DELIVERY], "k")


# Running counts ------------------------------------------------------------------


def stream_hashtag_counts(spark: SparkSession, source: str, root: str,
                          files_per_batch: int | None = None,
                          database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """Running ``hashtag, count`` over every record, kept in Spark's state store.

    After each micro-batch the complete counts replace the result table.  The latest is
    found by its folder, so a restart without new records still returns it.
    """
    counts = tags_only(record_stream(spark, source, files_per_batch).select("text", "hashtags")) \
        .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))

    def publish(df: DataFrame, epoch: int) -> None:
        storage.publish(df, root, "stream_hashtag_counts", storage.Layout(range_by=("hashtag",)), database=database)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    latest = storage.current_version(spark, root, "stream_hashtag_counts")
    if latest is None:  # nothing has arrived yet
        return spark.createDataFrame([], "hashtag string, count bigint")
    return storage.read_version(spark, latest)


def _running_top_step(k: int):
    """The top lists after each delivery of a micro-batch, in blocks of deliveries.

    Counts never fall, so a tag can only reach a list within a block if its count at the
    block's end reaches the ``k``-th highest at the block's start.  Only such tags are
    followed delivery by delivery; for the others one count per block is enough.
    """

    def step(batch: DataFrame, epoch: int, ledger: EpochLedger) -> dict[str, DataFrame]:
        order = _ordinals(batch)
        last = order.count()
        m = tags_only(batch.select(*DELIVERY, "text", "hashtags"), DELIVERY).join(order, DELIVERY)
        per = m.groupBy("hashtag", "k").agg(F.count(F.lit(1)).alias("c"))
        size = max(1, math.isqrt(last))
        per = per.withColumn("block", F.floor((F.col("k") - 1) / size)).checkpoint(eager=True)
        totals = ledger.latest("totals", "hashtag string, count bigint")
        prior = totals.withColumnRenamed("count", "prior")
        # A tag not mentioned in this micro-batch keeps its earlier count, so it can only be
        # in a top list if it was in the earlier one.
        earlier_top = top_k(totals, k, by_count()).select("hashtag")
        candidates = per.select("hashtag").unionByName(earlier_top).distinct()
        base = candidates.join(prior, "hashtag", "left").fillna(0, ["prior"])
        last_block = F.lit(-(-last // size) - 1).cast("long")
        grid = base.select("hashtag", "prior", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
        in_block = per.groupBy("hashtag", "block").agg(F.sum("c").alias("own"))
        upto = Window.partitionBy("hashtag").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
        ends = grid.join(in_block, ["hashtag", "block"], "left").fillna(0, ["own"]).withColumn(
            "end", F.col("prior") + F.sum("own").over(upto))
        reached = ends.select("hashtag", "block", (F.col("end") - F.col("own")).alias("start"), "end").checkpoint(eager=True)
        needed = top_k_per_group(reached, k, ["block"], [F.col("start").desc()]).groupBy("block").agg(
            F.min("start").alias("needed"))
        close = reached.join(needed, "block").where(F.col("end") >= F.col("needed"))
        deliveries = F.sequence(F.col("block") * size + 1, F.least((F.col("block") + 1) * size, F.lit(last)))
        each = close.select("hashtag", "block", "start", F.explode(deliveries).alias("k"))
        filled = each.join(per.select("hashtag", "k", "c"), ["hashtag", "k"], "left").fillna(0, ["c"])
        inside = Window.partitionBy("hashtag", "block").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
        cumulative = filled.select("hashtag", "k", (F.col("start") + F.sum("c").over(inside)).alias("count"))
        ranked = top_k_per_group(cumulative.where(F.col("count") > 0), k, ["k"], by_count())
        tops = ranked.join(order, "k").select("batch_id", "rank", "hashtag", "count")
        both = totals.unionByName(per.select("hashtag", F.col("c").alias("count")))
        return {"totals": both.groupBy("hashtag").agg(F.sum("count").alias("count")), "tops": tops}

    return step


def stream_running_top_hashtags(spark: SparkSession, source: str, root: str, k: int = RUNNING_TOP,
                                files_per_batch: int | None = None) -> DataFrame:
    """``batch_id, rank, hashtag, count``: the top tags over all records after each delivery."""
    ledger = _ledgered(spark, record_stream(spark, source, files_per_batch), root, _running_top_step(k))
    return ledger.read("tops", "batch_id bigint, rank int, hashtag string, count bigint").drop("epoch")


# First-delivery dedup --------------------------------------------------------------


def _dedup_step(batch: DataFrame, epoch: int, ledger: EpochLedger) -> dict[str, DataFrame]:
    new = batch.where(F.col("since") == F.col("until")).select(F.explode("first.tags").alias("hashtag"))
    return {"counts": new.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))}


def stream_dedup_hashtag_counts(spark: SparkSession, source: str, root: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """``hashtag, count`` where each post id counts only on its first delivery.

    Spark's state store remembers every id with the tags of its first record, and when it
    came first and last; an id is new if both are the time of this micro-batch.  Records
    without an id all count, each under its record id.
    """
    records = record_stream(spark, source, files_per_batch).select(
        "id", F.when(F.col("id").isNull(), F.col("record_id")).alias("unnamed"),
        F.struct(*DELIVERY, "record_id", all_tags(F.col("text"), F.col("hashtags")).alias("tags")).alias("record"),
        F.current_timestamp().alias("now"))  # the same for all rows of a micro-batch, also when it is repeated
    first = records.groupBy("id", "unnamed").agg(
        F.min("record").alias("first"), F.min("now").alias("since"), F.max("now").alias("until"))
    ledger = _ledgered(spark, first, root, _dedup_step, "update")
    counts = ledger.read("counts", "hashtag string, count bigint")
    return counts.groupBy("hashtag").agg(F.sum("count").alias("count"))


# Hourly counts behind a watermark --------------------------------------------------


def _hourly_step(delay: str):
    def step(batch: DataFrame, epoch: int, ledger: EpochLedger) -> dict[str, DataFrame]:
        typed = batch.select("record_id", *DELIVERY, "text", "hashtags",
                             strict_timestamp(F.col("date")).alias("date"))
        before = ledger.latest("max_date", "max_date timestamp").agg(F.max("max_date")).first()[0]
        per = typed.groupBy(*DELIVERY).agg(F.max("date").alias("latest"))
        earlier = global_prefix_max(per, [F.col(c).asc() for c in DELIVERY], "latest", "earlier")
        seen = F.greatest(F.col("earlier"), F.lit(before).cast("timestamp"))
        marks = earlier.select(*DELIVERY, (seen - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        rows = typed.join(marks, DELIVERY).withColumn("window_start", F.date_trunc("hour", "date"))
        closed = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= F.col("watermark")
        late = F.col("date").isNotNull() & F.coalesce(closed, F.lit(False))
        counted = rows.where(F.col("date").isNotNull() & ~late)
        counts = tags_only(counted.select("window_start", "text", "hashtags"), ["window_start"]) \
            .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))
        newest = max(filter(None, (before, typed.agg(F.max("date")).first()[0])), default=None)
        # Windows the watermark has passed are final; only the others go on to the next micro-batch.
        known = ledger.latest("open", _HOURLY).unionByName(counts).groupBy("window_start", "hashtag").agg(
            F.sum("count").alias("count"))
        final = F.lit(False)
        if newest is not None:
            final = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(newest - _interval(delay))
        return {
            "emitted": known.where(final),
            "open": known.where(~final),
            "late": rows.where(late).select("record_id", "batch_id", "window_start"),
            "max_date": batch.sparkSession.range(1).select(F.lit(newest).cast("timestamp").alias("max_date")),
        }

    return step


def _interval(delay: str) -> dt.timedelta:
    amount, unit = delay.split()
    return dt.timedelta(**{unit if unit.endswith("s") else unit + "s": int(amount)})


def emitted_windows(ledger: EpochLedger) -> DataFrame:
    """``window_start, hashtag, count`` of the windows closed so far, each emitted once."""
    return ledger.read("emitted", _HOURLY).drop("epoch")


def hourly_watermark_stream(spark: SparkSession, source: str, root: str, delay: str = WATERMARK_DELAY,
                            files_per_batch: int | None = None) -> EpochLedger:
    """Run the hourly stream; its ledger holds closed and open windows and the ``late`` side output."""
    return _ledgered(spark, record_stream(spark, source, files_per_batch), root, _hourly_step(delay))


def hourly_counts(ledger: EpochLedger) -> DataFrame:
    """``window_start, hashtag, count`` over records not dropped as late."""
    return emitted_windows(ledger).unionByName(ledger.latest("open", _HOURLY))


def late_side_output(ledger: EpochLedger) -> DataFrame:
    return ledger.read("late", "record_id bigint, batch_id bigint, window_start timestamp").drop("epoch")


# Monitoring ----------------------------------------------------------------------


def _metrics_step(batch: DataFrame, epoch: int, ledger: EpochLedger) -> dict[str, DataFrame]:
    date = strict_timestamp(F.col("date"))
    late = date.isNotNull() & (
        F.unix_micros("received_at") - F.unix_micros(date) > LATE_AFTER_SECONDS * 1_000_000
    )
    per = batch.select(
        "batch_id", "received_at",
        first_error(extra_present(F.col("extra"))).isNotNull().alias("invalid"),
        late.alias("late"),
        mention_count(batch).alias("mentions"),
    )
    metrics = per.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("invalid").alias("invalid"),
        F.count_if("late").alias("late"),
        F.sum("mentions").cast("long").alias("mentions"),
    )
    return {"metrics": metrics}


def stream_batch_metrics(spark: SparkSession, source: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """``batch_id, received_at, records, invalid, late, mentions`` per delivery."""
    ledger = _ledgered(spark, record_stream(spark, source, files_per_batch), root, _metrics_step)
    rows = ledger.read("metrics", "batch_id bigint, received_at timestamp, records bigint, "
                                  "invalid bigint, late bigint, mentions bigint")
    return rows.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        *[F.sum(c).cast("long").alias(c) for c in ("records", "invalid", "late", "mentions")],
    )


# Upserts into the tweets table -----------------------------------------------------


def _upsert_step(batch: DataFrame, epoch: int, ledger: EpochLedger) -> dict[str, DataFrame]:
    typed = type_tweet_records(batch)
    invalid = typed.where(F.col("error").isNotNull()).select("record_id", "batch_id", "error")
    return {"upserts": accepted_records(batch).drop("error"), "invalid": invalid}


def upserted_tweets(initial: DataFrame, ledger: EpochLedger) -> DataFrame:
    """``initial`` with the latest version of every post delivered so far in place of its rows."""
    delivered = _accepted_schema()
    return with_latest(initial, ledger.read("upserts", delivered)).select(*TWEET_COLUMNS)


def _accepted_schema() -> str:
    """The columns of accepted delivery records."""
    typed = ", ".join(f"{name} {kind.simpleString()}" for name, kind in TWEET_FIELDS)
    return f"record_id bigint, batch_id bigint, received_at timestamp, {typed}"


def stream_upsert_tweets(spark: SparkSession, source: str, initial: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge every delivery into the tweets table as it arrives; returns the final table.

    A micro-batch only appends its valid records, so its work doesn't grow with the table, and
    readers see them once it has committed.  Which version of a post is the latest is resolved
    on reading; ``compact_upserts`` does it once and writes the result.
    """
    ledger = _ledgered(spark, record_stream(spark, source, files_per_batch), root, _upsert_step)
    return upserted_tweets(storage.read_version(spark, initial).select(*TWEET_COLUMNS), ledger)


def compact_upserts(spark: SparkSession, initial: DataFrame, root: str, database: str = storage.DEFAULT_DATABASE) -> str:
    """Write the table as it stands after the deliveries so far as a version by day."""
    return write_tweets_by_day(upserted_tweets(initial, EpochLedger(spark, f"{root}/out")), root, database)


# Reference SQL (DuckDB) for the final results, used by the tests.  Deliveries are taken
# in order of received_at, then batch_id.
_RECORD_MENTIONS = MENTIONS_CTE_SQL.replace(
    "SELECT row_number() OVER () AS post_no, * FROM tweets",
    "SELECT row_number() OVER () AS post_no, * FROM {source}",
)
STREAM_HASHTAG_COUNTS_SQL = _RECORD_MENTIONS.format(source="tweet_records") + "SELECT hashtag, count FROM counts"
STREAM_DEDUP_HASHTAG_COUNTS_SQL = _RECORD_MENTIONS.format(source="""(
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, batch_id, record_id) AS first_no
        FROM tweet_records)
    WHERE id IS NULL OR first_no = 1)""") + "SELECT hashtag, count FROM counts"
_WATERMARKED = f"""(
    WITH typed AS (SELECT *, {sql_typed('date', 'ts')} AS d FROM tweet_records),
    deliveries AS (SELECT received_at, batch_id, max(d) AS latest FROM typed GROUP BY ALL),
    marks AS (
        SELECT received_at, batch_id,
               max(latest) OVER (ORDER BY received_at, batch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 6 HOUR AS watermark
        FROM deliveries)
    SELECT t.*, date_trunc('hour', t.d) AS window_start,
           t.d IS NOT NULL AND m.watermark IS NOT NULL
               AND date_trunc('hour', t.d) + INTERVAL 1 HOUR <= m.watermark AS is_late
    FROM typed t JOIN marks m USING (received_at, batch_id))"""
STREAM_HOURLY_COUNTS_WATERMARK_SQL = _RECORD_MENTIONS.format(
    source=f"(SELECT * FROM {_WATERMARKED} WHERE d IS NOT NULL AND NOT is_late)"
) + "SELECT window_start, hashtag, count(*) AS count FROM mentions GROUP BY ALL"
STREAM_LATE_RECORDS_SQL = f"SELECT record_id, batch_id, window_start FROM {_WATERMARKED} WHERE is_late"
STREAM_RUNNING_TOP_HASHTAGS_SQL = _RECORD_MENTIONS.format(source="tweet_records") + """,
deliveries AS (
    SELECT received_at, batch_id, row_number() OVER (ORDER BY received_at, batch_id) AS k
    FROM (SELECT DISTINCT received_at, batch_id FROM tweet_records)
),
per AS (
    SELECT m.hashtag, d.k, count(*) AS c
    FROM mentions m JOIN deliveries d USING (received_at, batch_id) GROUP BY ALL
),
cumulative AS (
    SELECT t.hashtag, d.k, d.batch_id,
           (SELECT coalesce(sum(p.c), 0) FROM per p WHERE p.hashtag = t.hashtag AND p.k <= d.k) AS count
    FROM (SELECT DISTINCT hashtag FROM per) t, deliveries d
),
ranked AS (
    SELECT batch_id, CAST(row_number() OVER (PARTITION BY k ORDER BY count DESC, hashtag) AS INTEGER) AS rank,
           hashtag, count
    FROM cumulative WHERE count > 0
)
SELECT batch_id, rank, hashtag, count FROM ranked WHERE rank <= 10
"""
STREAM_BATCH_METRICS_SQL = f"""
WITH typed AS (
    SELECT *, {sql_typed('date', 'ts')} AS d, {RECORD_ERROR_SQL} AS error FROM tweet_records
),
per_record AS (
    {_RECORD_MENTIONS.format(source="typed")}
    SELECT batch_id, received_at, error, d, n FROM per_post
)
SELECT batch_id, min(received_at) AS received_at, count(*) AS records,
       count(*) FILTER (WHERE error IS NOT NULL) AS invalid,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch_us(received_at) - epoch_us(d) > 86400000000) AS late,
       CAST(sum(n) AS BIGINT) AS mentions
FROM per_record GROUP BY batch_id
"""
