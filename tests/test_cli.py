"""The command-line runner writes a job's result and refuses to overwrite a path."""

import os

import pytest

from hashtally.__main__ import job_names, main
from tests.conftest import data_dir


def test_runner_writes_result_and_keeps_existing_output(spark, scratch):
    assert "sorted_hashtag_counts" in job_names() and "load_tweets" in job_names()
    out = os.path.join(scratch, "result")
    main(["top_20_hashtags", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 20
    with pytest.raises(Exception):
        main(["top_20_hashtags", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 20
