"""CSV export files in a folder (or glob) on any file system Spark reads.

Two readers:

* ``landing_folder`` gives one row per file, ``(file_id, path, size_bytes,
  modified_at, body)``, the shape the landing jobs take, so files are split into
  records by the same exact, distributed parser.  Zero-byte files produce no text row,
  so they are recovered from the folder's file listing and kept with an empty body.
* ``read_csv_exports`` is Spark's own CSV reader set for the export dialect: a header
  line, ``"`` quotes with ``""`` inside, quoted line breaks, every field as text plus an
  overflow 17th column.  Spark's defaults (backslash escapes, no multi-line records)
  would misread such files without an error.  It keeps no byte-exact values and drops
  fields past the 17th, which ``landing_folder`` does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.functions.casting import extra_present, first_error, typed_columns
from hashtally.schemas import RECORD_TEXT_SCHEMA
from hashtally.session import prepare


def _same_uri(path: F.Column) -> F.Column:
    """One spelling per file URI: ``scheme:///p`` (empty authority) becomes ``scheme:/p``."""
    return F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_id, path, size_bytes, modified_at, body``."""
    texts = prepare(spark).read.text(path, wholetext=True)
    found = texts.select(
        _same_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )
    # The listing is the file index Spark already holds for the scan.
    listed = spark.createDataFrame([(p,) for p in texts.inputFiles()], "path string")
    listed = listed.select(_same_uri(F.col("path")).alias("path"))
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path",
        F.lit(0).cast("long").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit("").alias("body"),
    )
    files = found.unionByName(empty)
    return files.select(F.xxhash64("path").alias("file_id"), "path", "size_bytes", "modified_at", "body")


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of the CSV files under ``path`` with their ``path`` and ``error``.

    Short records are padded with NULL; a field that fails its type is NULL and named in
    ``error`` (or ``'extra'`` for a non-empty 17th field).
    """
    raw = (
        prepare(spark).read.schema(RECORD_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("path", F.col("_metadata.file_path"))
    )
    return raw.select(
        "path", *typed_columns(), first_error(extra_present(F.col("extra"))).alias("error")
    )
