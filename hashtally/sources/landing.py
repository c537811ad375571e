"""Landing CSV export files, held as rows of ``(file_id, path, size_bytes, modified_at, body)``.

Each file is split into records on the executors with regular expressions; one task
handles a share of the files and no file text passes through the Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.functions.csv_text import any_text_from, field_parts, field_value, records_after_first
from hashtally.schemas import TWEET_COLUMNS

# Number of positional fields of a complete record.
RECORD_WIDTH = len(TWEET_COLUMNS)


def split_landing_records(files: DataFrame) -> DataFrame:
    """One row per record after each file's first line.

    The outer explode (with empty rows dropped) keeps Spark from inferring a filter
    that would split every file a second time.

    Columns: file_id, path, record_no (1 for the first record after the skipped line),
    and the record's fields as two aligned arrays, ``quoted`` and ``plain`` (see
    ``hashtally.functions.csv_text.field_parts``).
    """
    exploded = files.select(
        "file_id",
        "path",
        F.posexplode_outer(records_after_first(F.col("body"))).alias("pos", "record"),
    ).where(F.col("record").isNotNull())
    quoted, plain = field_parts(F.col("record"))
    return exploded.select(
        "file_id",
        "path",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        quoted.alias("quoted"),
        plain.alias("plain"),
    )


def _field(quoted: F.Column, plain: F.Column, index: int) -> F.Column:
    return F.nullif(field_value(quoted, plain, index), F.lit(""))


def bind_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """Bind each record's fields by position to the 16 tweet columns, as text.

    Empty or missing fields are NULL.  ``extra`` is the 17th field (NULL when absent or
    empty); ``overflow`` is true when any field past the 16th is non-empty; ``n_fields``
    counts the fields, empty ones included.
    """
    quoted, plain = F.col("quoted"), F.col("plain")
    n = F.size(quoted)
    return records.select(
        *keep,
        *[_field(quoted, plain, i).alias(name) for i, name in enumerate(TWEET_COLUMNS)],
        _field(quoted, plain, RECORD_WIDTH).alias("extra"),
        ((n > RECORD_WIDTH) & any_text_from(quoted, plain, RECORD_WIDTH)).alias("overflow"),
        n.cast("int").alias("n_fields"),
    )


def landing_record_fields(files: DataFrame) -> DataFrame:
    """Records of the landing files with the 16 text fields bound by position."""
    return bind_fields(split_landing_records(files), ["file_id", "path", "record_no"])
