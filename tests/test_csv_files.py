"""CSV files in a folder: the folder reader and Spark's reader agree with the landing parser."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hashtally.operators.records import validated_landing_records
from hashtally.schemas import TWEET_COLUMNS
from hashtally.sources.csv_files import landing_folder, read_csv_exports
from tests.compare import spark_rows
from tests.conftest import data_dir


def write_bodies(folder, scale):
    rows = pq.read_table(f"{data_dir(scale)}/landing_files.parquet").to_pylist()
    for r in rows:
        with open(os.path.join(folder, f"export_{r['file_id']}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(r["body"])
    return rows


def test_folder_reader_keeps_bytes_and_empty_files(spark, scratch):
    rows = write_bodies(scratch, "sf0.1")
    files = landing_folder(spark, scratch)
    got = {os.path.basename(r.path): (r.size_bytes, r.body) for r in files.collect()}
    assert len(got) == len(rows)
    for r in rows:
        assert got[f"export_{r['file_id']}.csv"] == (r["size_bytes"], r["body"])


def test_spark_csv_reader_matches_landing_parser_on_clean_files(spark, scratch):
    rows = write_bodies(scratch, "sf0.01")
    # Spark's reader needs a header line and at most 17 fields; keep such files only.
    table = spark.read.parquet(f"{data_dir('sf0.01')}/landing_files.parquet")
    parsed = validated_landing_records(table)
    keep = {r["path"] for r in rows if r["body"].lstrip("﻿").startswith("id,")}
    wide = {r.path for r in parsed.where(F.col("reason") == "extra").select("path").collect()}
    expected = parsed.where(F.col("path").isin(sorted(keep - wide))).select(*TWEET_COLUMNS)
    names = {f"export_{r['file_id']}.csv" for r in rows if r["path"] in keep - wide}
    got = read_csv_exports(spark, scratch).where(
        F.element_at(F.split("path", "/"), -1).isin(sorted(names))).select(*TWEET_COLUMNS)
    assert spark_rows(got) == spark_rows(expected)
