"""Graph jobs against brute-force computations on small graphs."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from hashtally.operators import graph
from hashtally.operators.mentions import distinct_tags_per_post
from tests.conftest import data_dir

SCHEMA = "id string, text string, hashtags string"
# Made-up posts forming two tag clusters and a bridge of weight one.
POSTS = [
    ("1", "#aa #bb #cc", None), ("2", "#aa #bb", None), ("3", "#bb #cc #aa", "['AA']"),
    ("4", "#dd #ee", None), ("5", "#dd #ee", None), ("6", "#ee #dd #ff", None),
    ("7", "#cc #dd", None), ("8", "#solo", None), ("9", None, "['aa', 'bb']"),
]


def pairs_by_brute_force(rows):
    from hashtally.functions.hashtags import TEXT_TAG_PATTERN  # noqa: F401
    counts = defaultdict(int)
    for _, text, tags in rows:
        found = set()
        for source in (text or "", tags or ""):
            for word in source.replace("[", " ").replace("]", " ").replace("'", " ").replace(",", " ").split():
                w = word.lstrip("#").lower()
                if len(w) >= 2:
                    found.add(w)
        for a in found:
            for b in found:
                if a < b:
                    counts[(a, b)] += 1
    return dict(counts)


def test_pairs(spark):
    df = spark.createDataFrame(POSTS, SCHEMA)
    got = {(r.tag_a, r.tag_b): r.posts for r in graph.cooccurrence_pairs(df).collect()}
    assert got == pairs_by_brute_force(POSTS)


def test_components_and_hops(spark):
    df = spark.createDataFrame(POSTS, SCHEMA)
    strong = graph.undirected_edges(graph.cooccurrence_pairs(df), 2)
    comps = {r.node: (r.component, r.size) for r in graph.connected_components(strong).collect()}
    assert comps == {"aa": ("aa", 3), "bb": ("aa", 3), "cc": ("aa", 3), "dd": ("dd", 2), "ee": ("dd", 2)}
    weak = graph.undirected_edges(graph.cooccurrence_pairs(df), 1)
    hops = {r.node: r.hops for r in graph.hop_distances(weak, "aa").collect()}
    assert hops == {"aa": 0, "bb": 1, "cc": 1, "dd": 2, "ee": 3, "ff": 3}
    assert graph.hop_distances(weak, "nothere").count() == 0


def pagerank_by_power_iteration(edges, d=0.85, rounds=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    rank = {v: 1 / len(nodes) for v in nodes}
    for _ in range(rounds):
        sink = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / len(nodes) + d * sink / len(nodes) for v in nodes}
        for a, b, w in edges:
            new[b] += d * rank[a] * w / out[a]
        rank = new
    return rank


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_pagerank_matches_power_iteration(spark, scale):
    tweets = spark.read.parquet(f"{data_dir(scale)}/tweets.parquet")
    edges = graph.undirected_edges(graph.cooccurrence_pairs(tweets), 1)
    expected = pagerank_by_power_iteration([tuple(r) for r in edges.collect()])
    got = {r.node: r.rank for r in graph.pagerank(edges).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - expected[v]) < 1e-9 for v in got)


def test_directed_pagerank_with_sinks(spark):
    # made-up accounts: c is mentioned but mentions nobody
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("a", "c", 1.0), ("d", "a", 1.0)],
                                  "src string, dst string, weight double")
    expected = pagerank_by_power_iteration([tuple(r) for r in edges.collect()])
    got = {r.node: r.rank for r in graph.pagerank(edges).collect()}
    assert all(abs(got[v] - expected[v]) < 1e-9 for v in expected)


def test_label_propagation_ends_where_all_ties_are_equal(spark):
    """Four tags used equally often with each of four others must not swap labels for ever."""
    ways = [(a, b) for a, b in ("xy", "yx")]
    rows = [(f"{a}{i}", f"{b}{j}", 1) for a, b in ways for i in range(4) for j in range(4)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    found = graph.label_propagation(edges).collect()
    assert len(found) == 8 and len({r.community for r in found}) < 8
    assert graph.label_propagation(edges.limit(0)).count() == 0


def test_label_propagation_separates_clusters(spark):
    df = spark.createDataFrame(POSTS, SCHEMA)
    edges = graph.undirected_edges(graph.cooccurrence_pairs(df), 1)
    labels = {r.node: r.community for r in graph.label_propagation(edges).collect()}
    assert labels["aa"] == labels["bb"]
    assert labels["dd"] == labels["ee"]
    assert labels["aa"] != labels["ee"]
