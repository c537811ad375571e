"""The regex CSV splitter against Python's csv module, and against hand-made edge cases."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from hashtally.operators import records
from hashtally.schemas import TWEET_COLUMNS
from tests.conftest import data_dir

FILES_SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp, body string"


def brute_force_records(files):
    """Records after each body's first line, split by the csv module."""
    out = []
    for file_id, body in files:
        rows = list(csv.reader(io.StringIO(body, newline=""), strict=False))
        for no, fields in enumerate(rows[1:], start=1):
            padded = [f if f != "" else None for f in fields[:17]] + [None] * (17 - len(fields[:17]))
            out.append((file_id, no, *padded))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_split_matches_csv_module(spark, scale):
    table = pq.read_table(f"{data_dir(scale)}/landing_files.parquet").to_pylist()
    expected = brute_force_records([(r["file_id"], r["body"]) for r in table])
    files = spark.read.parquet(f"{data_dir(scale)}/landing_files.parquet")
    got = sorted((tuple(r) for r in records.csv_parse_records(files).collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e


def _files(spark, bodies):
    rows = [(i, f"landing/f{i}.csv", len(b.encode()), None, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


# A made-up export record for the test.
HEADER = ",".join(TWEET_COLUMNS)
FULL = "1,u,loc,desc,2025-03-01 10:00:00,1,2,3,True,2025-03-02 11:00:00,hi #Aa,\"['Aa']\",web,4,5,False"


def test_dialect_edge_cases(spark):
    bodies = [
        # quoted comma, doubled quote, quoted newline and a backslash at the end of a field
        HEADER + "\r\n" + '7,"a, b","say ""hi""","line1\nline2",,,,,,,"ends\\",,,,,\r\n',
        # CRLF records, LF inside a quoted field, last record without a line break
        HEADER + "\r\n" + FULL + "\r\n" + '8,x,"in\r\nside"',
        # a short row and an overlong row whose 17th field is empty
        HEADER + "\n" + "9,only,three\n" + FULL + ",\n",
        # no header: the first record is lost to the skip; a byte order mark is in it
        "﻿" + FULL + "\n" + FULL,
        "",
        HEADER,
    ]
    got = records.csv_parse_records(_files(spark, bodies)).collect()
    by_key = {(r.file_id, r.record_no): r for r in got}
    first = by_key[(1, 1)]
    assert (first.id, first.user_name, first.user_location, first.user_description) == (
        "7", "a, b", 'say "hi"', "line1\nline2")
    assert first.text == "ends\\"
    assert by_key[(2, 1)].id == "1" and by_key[(2, 1)].is_retweet == "False"
    assert by_key[(2, 2)].user_location == "in\r\nside"
    assert by_key[(3, 1)].user_location == "three" and by_key[(3, 1)].user_description is None
    assert by_key[(3, 2)].extra is None
    assert [k for k in by_key if k[0] == 4] == [(4, 1)]
    assert not [k for k in by_key if k[0] in (5, 6)]
    shapes = {(r.file_id, r.record_no): (r.fields, r.shape) for r in records.record_shape_report(_files(spark, bodies)).collect()}
    assert shapes[(3, 1)] == (3, "short")
    assert shapes[(3, 2)] == (17, "complete")
    assert shapes[(2, 1)] == (16, "complete")
    audit = {r.path: (r.records, r.status) for r in records.input_file_audit(_files(spark, bodies)).collect()}
    assert audit["landing/f5.csv"] == (0, "empty")
    assert audit["landing/f6.csv"] == (0, "header_only")
    assert audit["landing/f2.csv"] == (2, "ok")


def test_overlong_and_bad_values_are_quarantined(spark):
    bodies = [
        HEADER + "\n"
        + FULL + ",surplus\n"
        + FULL.replace(",1,2,3,", ", 1,2,3,") + "\n"
        + FULL.replace("True", "yes").replace(",4,5,", ",x,5,") + "\n"
        + FULL.replace("2025-03-02 11:00:00", "2025-03-02T11:00:00Z") + "\n"
        + FULL.replace(",4,5,", ",99999999999999999999,5,") + "\n"
        + FULL.replace("2025-03-02 11:00:00", "2025-03-02 11:00:00.123456").replace("False", "FALSE") + "\n"
        + "1,u,,,,,,,,,,,,,,,,late\n"
    ]
    bad = {r.record_no: r.reason for r in records.quarantine_bad_records(_files(spark, bodies)).collect()}
    assert bad == {1: "extra", 2: "user_followers", 3: "user_verified", 4: "date", 5: "retweets", 7: "extra"}
