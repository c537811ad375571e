"""Near-duplicate pairs against exact all-pairs Jaccard on small data."""

from itertools import combinations

import pytest

from hashtally.operators.quality import dedupe_posts
from hashtally.operators.similarity import near_duplicate_posts
from tests.conftest import data_dir


def exact_pairs(rows):
    sets = {}
    for r in rows:
        w = r.text.lower().split()
        s = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
        if s:
            sets[r.id] = s
    out = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pairs_are_precise_and_recall_high_similarity(spark, scale):
    tweets = spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")
    rows = dedupe_posts(tweets).where("id IS NOT NULL AND text IS NOT NULL").select("id", "text").collect()
    expected = exact_pairs(rows)
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_posts(tweets).collect()}
    assert all(a < b for a, b in got)
    for pair, sim in got.items():
        assert pair in expected
        assert abs(sim - expected[pair]) <= 0.05 * expected[pair]
    high = [p for p, j in expected.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)


def test_identical_and_short_texts(spark):
    # made-up posts: three copies of one text, one near copy, one too short to compare
    text = "one two three four five six seven eight nine ten"
    rows = [("1", text), ("2", text), ("3", text.upper()), ("4", text + " eleven"), ("5", "one two")]
    df = spark.createDataFrame(rows, "id string, text string")
    from hashtally.schemas import TWEET_COLUMNS
    from pyspark.sql import functions as F
    full = df.select(*[F.col(c) if c in ("id", "text") else F.lit(None).cast(t).alias(c)
                       for c, t in [(c, "string") for c in TWEET_COLUMNS]])
    got = {(r.id_a, r.id_b): round(r.similarity, 4) for r in near_duplicate_posts(full).collect()}
    assert got == {("1", "2"): 1.0, ("1", "3"): 1.0, ("2", "3"): 1.0,
                   ("1", "4"): 0.8889, ("2", "4"): 0.8889, ("3", "4"): 0.8889}


def test_posts_are_read_once_and_split_at_white_space_only(spark, scratch):
    # made-up posts: other kinds of white space, and a control character that is none
    rows = [("1", "one two three four"), ("2", "One\u2003two\x85three \xa0four"), ("3", "one two three\x1cfour five six")]
    from hashtally.schemas import TWEET_SCHEMA
    full = [tuple(dict(id=i, text=text).get(c) for c in TWEET_SCHEMA.names) for i, text in rows]
    spark.createDataFrame(full, TWEET_SCHEMA).write.parquet(f"{scratch}/posts")
    tweets = spark.read.parquet(f"{scratch}/posts")
    found = near_duplicate_posts(tweets)
    assert [tuple(r) for r in found.collect()] == [("1", "2", 1.0)]
    assert not set(found.inputFiles()) & set(tweets.inputFiles())
