"""Fingerprints, packing, token counts, models, nearest vectors and shards on small rows."""

import os
import random
import sys

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashtally.llm import near_duplicates, neighbours, packing, quality, sharding, token_counts, toxicity
from hashtally.llm.components import components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "a", "A b", "<|endoftext|> x's re's, y", "Ünï ćodé ẗ İstanbul\x1c\r\n z", "word. " * 3000, "x" * 5000]


def plain_ids(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(2)


def plain_fingerprint(text):
    words = (text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(12)]
    texts = [None, "", "one", "one two"]
    for own in base:
        for _ in range(rng.randrange(1, 6)):
            own = list(own)
            own[rng.randrange(300)] = "changed"
            texts += [" ".join(own)] * rng.randrange(1, 3)
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    docs = frame(spark, texts)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in rows) == [
        (i, p, r) for i, (p, r) in enumerate(zip(prints, root))]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_without_ids_go_too(spark):
    rng = random.Random(7)
    named, other = ([f"w{rng.randrange(5000)}" for _ in range(600)] for _ in range(2))

    def near(own):
        """The text, and one with another word whose fingerprint is as near as asked."""
        first = plain_fingerprint(" ".join(own))
        changed = (" ".join([*own[:i], "changed", *own[i + 1 :]]) for i in range(len(own)))
        return " ".join(own), next(t for t in changed if (plain_fingerprint(t) ^ first).bit_count() <= 3)

    (a, b), (c, d) = near(named), near(other)
    rows = [(None, a, 1), (5, b, 2), (None, c, 3), (None, d, 3), (None, c, 3), (None, "alone", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["fingerprint"], r["doc_id"]) for r in kept.collect()) == [(2, 5), (3, None), (4, None)]


@pytest.mark.parametrize("shard_rows", [16, 4096])
def test_tree_and_blocks_lose_no_link(spark, shard_rows):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 60, dtype=np.int64)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (12, 2))]
    values = sorted({*near, *map(int, centres), *(1 << a | 1 << b for a in range(9) for b in range(9))})
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"),
                                              shard_rows=shard_rows)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    root = dict(zip(values, values))
    while True:
        new = {v: min(root[u] for u in values if (u ^ v).bit_count() <= 3) for v in values}
        if new == root:
            break
        root = new
    assert {v: found.get(v, v) for v in values} == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5)], "a long, b long")
    assert {r["root"] for r in components(links).where("node <= 100").collect()} == {0}


def test_token_counts(spark):
    rows = token_counts.count_tokens(frame(spark, ODD), VOCABULARY).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(plain_ids(t)) for i, t in enumerate(ODD)}
    assert {r["doc_id"] for r in rows if r["over_limit"]} == {i for i, t in enumerate(ODD) if len(plain_ids(t)) > 2048}


def test_packing_round_trip(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randrange(900))) for _ in range(60)]
    rows = packing.pack(frame(spark, texts), VOCABULARY).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == [*plain_ids(text), 0]
        assert all(r["length"] == 2048 for r in pieces[:-1])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 + 2


def test_the_fullest_open_sequence_closes_first():
    places = packing.OpenSequences(10, 2)
    assert [places.place(n) for n in (6, 7, 8, 2, 4)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6)]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "de", "fi", "go") for b in ("ra", "te", "li", "no", "su")]
    # The second half is spoilt on purpose.
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)]
    texts += [" | ".join(rng.choices(words, k=20)) for _ in range(100)] + [f"{rng.choice(words)} " * 30 for _ in range(100)]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id % 4 <> 0").unionByName(labels.limit(3)))
    kept = {r["doc_id"] for r in quality.without_low_quality(docs, model).collect()}
    assert len(kept ^ set(range(200))) <= 4
    assert quality.learn([], []).score("") == 0.5


def test_toxic_spans_of_held_out_texts(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ba", "de", "fi", "go") for b in ("ra", "te", "li", "no", "su")]
    # "snark" stands for an insult, with endings that training has not seen.
    texts = []
    for i in range(240):
        own = rng.choices(words, k=40)
        if i % 3 == 0:
            own[rng.randrange(40)] = f"Snark{rng.choice(words)},"
        texts.append(" ".join(own))
    model = toxicity.learn(texts[:180], [int(i % 3 == 0) for i in range(180)])
    docs = frame(spark, texts[180:] + [None, ""])
    for row in docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        spans = [row["text"][s["start"] : s["end"]] for s in row["t"]["spans"]]
        toxic = row["doc_id"] % 3 == 0 and row["doc_id"] < 60
        assert (row["t"]["score"] >= 0.3) == toxic and len(spans) == toxic and all("Snark" in s for s in spans)


def test_toxic_words_count_after_any_separator(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "de", "fi", "go") for b in ("ra", "te", "li", "no", "su")]
    # "snark" stands for an insult.
    texts = [" ".join(rng.choices(words, k=20) + ["snark"] * (i % 3 == 0) + rng.choices(words, k=20)) for i in range(180)]
    model = toxicity.learn(texts, [int(i % 3 == 0) for i in range(180)])
    odd = [separator.join(["\U0001f642", *words[:9], "snark", *words[9:]]) for separator in ("\t", "\u00a0", "/", "-", "\u2014", "_")]
    for row in frame(spark, odd).select("text", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        assert row["t"]["score"] >= 0.3
        assert [row["text"][s["start"] : s["end"]] for s in row["t"]["spans"]] == ["snark"]
    assert toxicity.tokens_of("cafe\u0301 \u0928\u092e\u0938\u094d\u0924\u0947, so\u00adft") == ["cafe\u0301", "\u0928\u092e\u0938\u094d\u0924\u0947", "so\u00adft"]
    assert toxicity.tokens_of(" -\n") == [""] and toxicity.places_of("") == [(0, 0)]


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    odds, moves, lengths = np.exp(rng.normal(size=9)), rng.normal(size=(2, 2)), np.array([4, 0, 5])
    expected, pairs = [], np.zeros((2, 2))
    for own in (odds[:4], odds[4:]):
        counts = np.zeros((2, 2))
        weights = np.zeros((len(own), 2))
        for code in range(1 << len(own)):
            y = [code >> i & 1 for i in range(len(own))]
            weight = np.prod([o**b for o, b in zip(own, y)]) * np.exp(sum(moves[a, b] for a, b in zip(y, y[1:])))
            weights[range(len(own)), y] += weight
            for a, b in zip(y, y[1:]):
                counts[a, b] += weight
        pairs += counts / weights[0].sum()
        expected += (weights[:, 1] / weights.sum(axis=1)).tolist()
    assert np.allclose(toxicity.marginals(odds, lengths, moves), expected)
    after = np.array([1, 2, 3, 5, 6, 7, 8])
    assert np.allclose(toxicity.expected_moves(odds, *toxicity.both_passes(odds, lengths, moves), moves, after), pairs)


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROOTS", 0.5)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 50)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.integers(-9, 9, (150, 4))] + [[1.0, 2.0, 3.0, 4.0]] * 60
    vectors += [None, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [], [50.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    got = {}
    for r in neighbours.nearest(rows.where("vec_id % 10 = 0"), rows, 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    real = {i: np.pad(v, (0, 4 - len(v))) for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for i in (i for i in real if i % 10 == 0):
        best = sorted((-float(real[i] @ v), j) for j, v in real.items() if j != i)[:5]
        assert sorted(got.pop(i)) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert not got
    assert neighbours.nearest(rows.limit(0), rows, 5).count() == 0


def test_far_cells_get_no_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROOTS", 0.5)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 40)
    rng = np.random.default_rng(4)
    # Eight tight bundles of directions, all of one length.
    centres = np.repeat(np.vstack([np.eye(4), -np.eye(4)]), 50, axis=0)
    vectors = centres + rng.normal(scale=0.01, size=centres.shape)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    scored = spark.sparkContext.accumulator(0)
    plain = neighbours._matrix

    def counted(packed, width):
        if sys._getframe(1).f_code.co_name == "solve":
            scored.add(len(packed))
        return plain(packed, width)

    monkeypatch.setattr(neighbours, "_matrix", counted)
    got = neighbours.nearest(rows.where("vec_id % 5 = 0"), rows, 3).groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id"))).alias("found")).collect()
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert len(got) == 80
    for r in got:
        assert [f["vec_id"] for f in r["found"]] == np.argsort(-products[r["query_id"]])[:3].tolist()
    # Sending all 400 points to every group would score each several times.
    assert 480 <= scored.value < 3 * 480


def test_repeated_rows_keep_all_neighbours(spark):
    # Id 0 lies nearest to itself in many rows; the others follow with falling products.
    rows = [(0, [9.0, 0.0])] * 8 + [(i, [9.0 - i, float(i)]) for i in range(1, 9)]
    points = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(points.where("vec_id = 0").limit(2), points, 5).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(n, n) for n in range(1, 6) for _ in range(2)]


def test_equal_queries_are_solved_in_blocks(spark, monkeypatch):
    plain = neighbours._matrix

    def bounded(packed, width):
        assert len(packed) <= 50, "too many vectors at once"
        return plain(packed, width)

    monkeypatch.setattr(neighbours, "_matrix", bounded)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20, raising=False)
    monkeypatch.setattr(neighbours, "SCORED_QUERIES", 1000)
    points = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(9)], "vec_id long, vector array<double>")
    queries = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(200)], "vec_id long, vector array<double>")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        found = neighbours.nearest(queries, points, 3).collect()
    finally:
        spark.conf.set(batch, before)
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [
        (i, rank, j) for i in range(200) for rank, j in enumerate([j for j in range(8, -1, -1) if j != i][:3], 1)]


def test_shards_are_even_and_stable(spark):
    names = tuple("abcdefg")
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(map(table.count, range(7))) - min(map(table.count, range(7))) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 1009 * 0.2
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, None)], "doc_id long, shard string")
    placed = sharding.place_on_shards(docs, names).collect()
    assert len(placed) == 4 and len({r["shard"] for r in placed if r["doc_id"] == 1}) == 1
    assert sharding.place_on_shards(docs.limit(0)).count() == 0
