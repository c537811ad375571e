"""Raw delivery records and landing CSV records: typing, validation and shape.

Typing is strict (see ``hashtally.functions.casting``): a field that fails its type
becomes NULL and the record's ``error`` names the first failing column in schema order,
or ``'extra'`` for a non-empty field past the 16th.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.functions.casting import extra_present, first_error, typed_columns
from hashtally.functions.csv_text import records_after_first
from hashtally.sources.landing import RECORD_WIDTH, landing_record_fields
from hashtally.schemas import TWEET_COLUMNS

# Records arriving more than this long after posting are late.
LATE_AFTER_SECONDS = 24 * 3600


def type_tweet_records(records: DataFrame) -> DataFrame:
    """``record_id, batch_id, received_at``, the 16 typed tweet columns and ``error``."""
    return records.select(
        "record_id",
        "batch_id",
        "received_at",
        *typed_columns(),
        first_error(extra_present(F.col("extra"))).alias("error"),
    )


def record_error_summary(records: DataFrame) -> DataFrame:
    """``error, records, batches`` per failing column."""
    errors = records.select("batch_id", first_error(extra_present(F.col("extra"))).alias("error"))
    return errors.where(F.col("error").isNotNull()).groupBy("error").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("batch_id").alias("batches")
    )


def lateness(received_at: F.Column, date: F.Column) -> F.Column:
    """Whole seconds from ``date`` to ``received_at``, rounded down."""
    micros = F.unix_micros(received_at) - F.unix_micros(date)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def late_records(records: DataFrame) -> DataFrame:
    """Records arriving more than a day after their valid posting time."""
    typed = type_tweet_records(records).where(F.col("date").isNotNull())
    out = typed.select(
        "record_id", "batch_id", "date", "received_at",
        lateness(F.col("received_at"), F.col("date")).alias("lateness_seconds"),
    )
    micros = F.unix_micros("received_at") - F.unix_micros("date")
    return out.where(micros > LATE_AFTER_SECONDS * 1_000_000)


def redelivered_records(records: DataFrame) -> DataFrame:
    """``first_record_id, copies, batches`` per content sent under several record ids.

    Grouping treats NULLs as equal and aggregates partially, so a content repeated very
    often still adds one partial row per task.
    """
    content = TWEET_COLUMNS + ["extra"]
    groups = records.groupBy(*content).agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
    )
    return groups.where(F.col("copies") > 1).select("first_record_id", "copies", "batches")


def csv_parse_records(files: DataFrame) -> DataFrame:
    """``file_id, record_no``, the 16 fields as text and ``extra``, per CSV record."""
    fields = landing_record_fields(files)
    return fields.select("file_id", "record_no", *TWEET_COLUMNS, "extra")


def record_shape_report(files: DataFrame) -> DataFrame:
    """``file_id, record_no, fields, shape``: complete, short or overlong records."""
    fields = landing_record_fields(files)
    shape = (
        F.when(F.col("n_fields") < RECORD_WIDTH, F.lit("short"))
        .when(F.col("overflow"), F.lit("overlong"))
        .otherwise(F.lit("complete"))
    )
    return fields.select("file_id", "record_no", F.col("n_fields").alias("fields"), shape.alias("shape"))


def validated_landing_records(files: DataFrame) -> DataFrame:
    """Landing records with the 16 typed columns, ``day``, ``path``, ``record_no`` and
    ``reason`` (NULL for a good record)."""
    fields = landing_record_fields(files)
    typed = fields.select(
        "file_id",
        "path",
        "record_no",
        *typed_columns(),
        first_error(F.col("overflow")).alias("reason"),
    )
    return typed.withColumn("day", F.to_date("date"))


def quarantine_bad_records(files: DataFrame) -> DataFrame:
    """``path, record_no, reason`` for every record that would fail the typed load."""
    bad = validated_landing_records(files).where(F.col("reason").isNotNull())
    return bad.select("path", "record_no", "reason")


def input_file_audit(files: DataFrame) -> DataFrame:
    """``path, size_bytes, records, status`` per landing file.

    status is ``empty`` for a zero-byte file, ``header_only`` for a file with no record
    after its first line, else ``ok``.
    """
    records = F.size(records_after_first(F.col("body"))).cast("long")
    audited = files.select("path", "size_bytes", records.alias("records"))
    status = (
        F.when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("records") == 0, F.lit("header_only"))
        .otherwise(F.lit("ok"))
    )
    return audited.withColumn("status", status)


# Reference SQL (DuckDB), used by the tests.  The time-of-day pattern is explicit
# because DuckDB's cast accepts 24:00:00.
_TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def sql_typed(name: str, kind: str) -> str:
    if kind == "long":
        return f"CASE WHEN regexp_full_match({name}, '-?[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"
    if kind == "bool":
        return f"CASE lower({name}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind == "ts":
        return (f"CASE WHEN regexp_full_match({name}, '{_TS_TEXT}') "
                f"THEN timezone('UTC', TRY_CAST({name} AS TIMESTAMP)) END")
    return name


_KINDS = {
    "user_created": "ts", "date": "ts", "user_followers": "long", "user_friends": "long",
    "user_favourites": "long", "retweets": "long", "favorites": "long",
    "user_verified": "bool", "is_retweet": "bool",
}
RECORD_TYPED_SQL = ", ".join(f"{sql_typed(c, _KINDS.get(c, 'str'))} AS {c}" for c in TWEET_COLUMNS)
RECORD_ERROR_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND ({sql_typed(c, k)}) IS NULL THEN '{c}' END"
    for c in TWEET_COLUMNS if (k := _KINDS.get(c))
) + ", CASE WHEN extra IS NOT NULL AND extra <> '' THEN 'extra' END)"
TYPE_TWEET_RECORDS_SQL = f"""
SELECT record_id, batch_id, received_at, {RECORD_TYPED_SQL}, {RECORD_ERROR_SQL} AS error FROM tweet_records
"""
RECORD_ERROR_SUMMARY_SQL = f"""
SELECT error, count(*) AS records, count(DISTINCT batch_id) AS batches
FROM (SELECT batch_id, {RECORD_ERROR_SQL} AS error FROM tweet_records) WHERE error IS NOT NULL GROUP BY error
"""
LATE_RECORDS_SQL = f"""
SELECT record_id, batch_id, date, received_at,
       CAST((epoch_us(received_at) - epoch_us(date)) // 1000000 AS BIGINT) AS lateness_seconds
FROM (SELECT record_id, batch_id, received_at, {sql_typed('date', 'ts')} AS date FROM tweet_records)
WHERE date IS NOT NULL AND epoch_us(received_at) - epoch_us(date) > 86400000000
"""
REDELIVERED_RECORDS_SQL = f"""
SELECT min(record_id) AS first_record_id, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM tweet_records GROUP BY {", ".join(TWEET_COLUMNS)}, extra HAVING count(*) > 1
"""
