"""Main texts, clusters and collocations on small rows, against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashtally.llm import clustering, collocations
from hashtally.llm.main_text import extract_main_text, main_text

TEXT = "This is a paragraph, with several marks; it goes on, as running text does. It ends here."


def test_article_elements_give_their_whole_text():
    page = f"""<!doctype html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><article><header><h1>Title</h1></header><p><b>{TEXT}<br><p>No.</p>
    <script>var x = "</p>";</script><ul><li>one<li>two &amp; three</ul><div class="ad">Buy this, now.</div>
    <p>A  word<!-- hidden --> <a href="b">more</a></p><section id="comments"><p>{TEXT}</p></section></article>
    <aside><p>{TEXT}</p></aside><form><p>{TEXT}</p></form><footer>&copy; us</footer>"""
    assert main_text(page) == f"Title\n{TEXT}\nNo.\none\ntwo & three\nA word more"


@pytest.mark.parametrize("around", ["div", "form"])
def test_ratios_find_an_article_without_a_mark(around):
    page = f"""<body><div class="top">My site</div><ul><li><a href=1>Home</a><li><a href=2>News, and more</a></ul><{around}><div>
    <h1>A title</h1><div>By me</div><p>{TEXT}<p>{TEXT}<h2>Part</h2><ul><li>one<li>two</ul><p>{TEXT} end</div><div><h3>Latest</h3>
    <ul><li><a href=5>Some story about things</a><li><a href=6>Another one</a></ul></div></{around}>
    <div id="cookie-notice"><p>We use cookies. {TEXT}</p></div><div>All rights reserved.</div>"""
    assert main_text(page).split("\n") == ["A title", "By me", TEXT, TEXT, "Part", "one", "two", f"{TEXT} end"]


def test_odd_pages(spark):
    long = "<p>" + "word, " * 200_000
    pages = [None, "", " \n", "plain text", "<p>no marks", "a < b &lt; c", "<nav>Home</nav>", "<div>" * 50_000 + "deep",
             "<p" * 50_000, "<!--" * 50_000, "<li>x" * 20_000, "</p></b>", "<article></article>", long, "<p>no marks"]
    rows = spark.createDataFrame([(i, p, "mine") for i, p in enumerate(pages)], "page_id long, html string, path string")
    got = [r["text"] for r in extract_main_text(rows).orderBy("page_id").collect()]
    assert got == ["", "", "", "plain text", "no marks", "a < b < c", "", "deep", "", "", "\n".join("x" * 20_000), "", "",
                   long[3:].strip(), "no marks"]
    assert extract_main_text(rows.limit(0)).count() == 0
    assert {r["path"] for r in extract_main_text(rows).collect()} == {"mine"}


def plain_clusters(vectors, starts, rounds):
    points, centroids = np.array(vectors), np.array(starts)
    for left in range(rounds, -1, -1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster.tolist()) if left else ():
            own = points[cluster == c]
            centroids[c] = own.sum(axis=0) // len(own)
    return cluster.tolist(), distance.min(axis=1).tolist(), centroids.tolist()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(4)
    vectors = [[int(x) for x in rng.integers(-5, 5, 3) + 40 * rng.integers(0, 3)] for _ in range(300)] + [[1, 2, 3]] * 40
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 3]), (903, [2**40, 0, 0])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, vector array<long>").repartition(3)
    whole = rows.where("vec_id < 900")
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"a{i}".encode()).hexdigest())[:12]
    assigned, centroids = clustering.cluster(rows, clustering.first_by_hash(whole, 12, "a"), 4)
    expected = plain_clusters(vectors, [vectors[i] for i in order], 4)
    found = clustering.described(assigned, centroids).orderBy("id").collect()
    assert ([r["cluster"] for r in found], [r["distance"] for r in found], centroids) == expected
    assert {r["inertia"] for r in found} == {sum(expected[1])}
    one = found[0]
    assert one["cluster_inertia"] == sum(d for c, d in zip(*expected[:2]) if c == one["cluster"])
    assert one["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[one["cluster"]])).encode()).hexdigest()
    none, _ = clustering.cluster(rows, rows.limit(0), 4)
    assert clustering.described(none, []).count() == 0


def test_whole_numbers_round_down(spark):
    rows = spark.createDataFrame([([0.1, -0.001],), ([float("nan"), 0.0],), ([1e300, 0.0],), (None,), ([None, 1.0],)], "v array<double>")
    assert [r[0] for r in rows.select(clustering.whole_numbers(F.col("v"))).collect()] == [[25, -1], None, None, None, None]


def plain_collocations(rows, least, inside, top):
    counts, sizes = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            if any(100 * b >= inside * a for q, b in phrases.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, cut = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(found)


@pytest.mark.parametrize("most", [10**6, 7])
def test_collocations_match_plain_counts(spark, monkeypatch, most):
    """Small limits deal the vocabulary into many parts and crowd the bitmap."""
    monkeypatch.setattr(collocations, "MOST_WORDS", most)
    monkeypatch.setattr(collocations, "MOST_PHRASES", 10 * most)
    rng = random.Random(2)
    words = [*"aBcdefghij", "É", "x\x00y", "new york city", "zu\tzweit"]
    texts = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice("     .\n") for _ in range(300)))
             for _ in range(60)]
    texts += [("en", None), ("en", ""), ("en", "same words here " * 2000), ("de", "rare"), ("de", None)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, count int").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, top=60).collect()))
    assert got == plain_collocations(texts, 10, 50, 60) and len(got) > 100
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_words_named_like_languages_stay_apart(spark):
    texts = [("en", "fr fr en en " * 9), ("fr", "en en fr fr " * 7), (None, "en und en " * 8), ("en", "und und " * 6)]
    found = collocations.collocations(spark.createDataFrame(texts, "lang string, text string"))
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, 10, 50, 2000)


def test_texts_are_passed_once_for_any_number_of_phrases(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(collocations, "MOST_PHRASES", 3)
    monkeypatch.setattr(collocations, "keep", lambda df, name, keep=collocations.keep: kept.append(name) or keep(df, name))
    docs = spark.createDataFrame([("en", "a b c d e f g h " * 20)], "lang string, text string")
    assert collocations.collocations(docs).count() > 0
    assert kept.count("triples") == 1


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)
