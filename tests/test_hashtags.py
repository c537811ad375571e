"""Extraction rules on hand-made posts, including odd ones."""

from collections import Counter

from hashtally.operators import mentions
from hashtally.operators.quality import list_text_disagreement

SCHEMA = "id string, text string, hashtags string"

# Made-up posts for the test, odd ones included.
ROWS = [
    ("1", "#Aa #aa", "['Aa', 'aa']"),
    ("2", "#bb", None),
    ("3", None, "['Cc']"),
    ("4", "#x", "['x']"),
    ("5", "#Café", "['Café']"),
    ("6", "#疫苗", "['疫苗']"),
    ("7", "it&#39;s a#dd ##ee", "[]"),
    ("8", "#Ff-gg http://h.example/#hh", "[]"),
    ("9", "#İzmir", "[]"),
    ("10", "", ""),
    # "\u212a" is the Kelvin sign, whose lower case is an ASCII k
    ("11", "#\u212aelvin and #Q_1 #2025", "['Q_1', 'x', 'ab''cd']"),
    (None, "#Zz\n#zz", None),
]


def test_mentions_follow_the_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = Counter((r.id, r.source, r.hashtag) for r in mentions.hashtag_mentions(df).collect())
    expected = Counter({
        ("1", "list", "aa"): 2, ("1", "text", "aa"): 2,
        ("2", "text", "bb"): 1,
        ("3", "list", "cc"): 1,
        ("5", "text", "caf"): 1,
        ("7", "text", "39"): 1, ("7", "text", "dd"): 1, ("7", "text", "ee"): 1,
        ("8", "text", "ff"): 1, ("8", "text", "hh"): 1,
        ("9", "text", "izmir"): 1,
        ("11", "text", "kelvin"): 1, ("11", "text", "q_1"): 1, ("11", "text", "2025"): 1,
        ("11", "list", "q_1"): 1, ("11", "list", "ab"): 1, ("11", "list", "cd"): 1,
        (None, "text", "zz"): 2,
    })
    assert got == expected


def test_totals_and_histogram(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    total = mentions.total_mentions(df).first()
    assert (total.mentions, total.posts) == (21, 9)
    hist = {r.mentions: r.posts for r in mentions.mentions_per_post_histogram(df).collect()}
    assert sum(hist.values()) == len(ROWS)
    assert hist[0] == 3 and hist[4] == 1


def test_empty_input_gives_zero_totals(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert tuple(mentions.total_mentions(df).first()) == (0, 0, 0)
    assert mentions.hashtag_counts(df).count() == 0


def test_sources_checked_against_each_other(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    diff = {r.id: (r.list_only, r.text_only) for r in list_text_disagreement(df).collect()}
    assert diff["7"] == ([], ["39", "dd", "ee"])
    assert diff["11"] == (["ab", "cd"], ["2025", "kelvin"])
    assert "1" not in diff and "2" not in diff and "3" not in diff
