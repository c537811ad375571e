"""Near-duplicate posts by MinHash locality-sensitive hashing with banding.

A text's shingles are its runs of three consecutive words (lower-cased, split on white
space); similarity is the Jaccard index of two shingle sets.  Every post gets a digest of
its set and ``bands * rows`` minhashes, computed for a batch of posts at once; two sets
become candidates when all ``rows`` minhashes of some band agree, which a pair with
similarity s does with probability 1 - (1 - s^rows)^bands: 0.9999 at s = 0.9 and 0.02 at
s = 0.3 for 10 bands of 5.  Only posts that share a band with another one go on: equal sets
are grouped, and candidates are scored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtally.operators.quality import dedupe_posts
from hashtally.session import keep

BANDS = 10
ROWS_PER_BAND = 5
THRESHOLD = 0.7
SEED = 20250301


# White space, Unicode-aware, separating words.
_SPACE = r"(?U)\s+"
# The same for Python, whose own white space also has four control characters.
_WORD = "[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
# At each word start, capture the run of three words beginning there; the match itself
# is empty or one space, so consecutive shingles overlap as they must.
_SHINGLE_PATTERN = r"(?:^| )(?=([^ ]+ [^ ]+ [^ ]+))"


def shingles(text: F.Column) -> F.Column:
    """Distinct runs of three consecutive words of ``text``, lower-cased and sorted.

    Words are split on white space; a text of fewer than three words has none.
    """
    normal = F.trim(F.regexp_replace(F.lower(text), _SPACE, " "))
    return F.sort_array(F.array_distinct(F.regexp_extract_all(normal, F.lit(_SHINGLE_PATTERN), 1)))


def _signer(bands: int, rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What gives posts with lower-cased texts a digest of their shingles and a key per band.

    Posts without shingles are left out.
    """
    factors = np.random.default_rng(SEED).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words = re.compile(_WORD).findall

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [words(text) for text in batch["text"]]
            batch = batch[[len(own) > 2 for own in split]]
            sets = [sorted({" ".join(run) for run in zip(own, own[1:], own[2:])}) for own in split if len(own) > 2]
            if not sets:
                continue
            hashes = pd.util.hash_array(np.array([shingle for own in sets for shingle in own], dtype=object), categorize=False)
            starts = np.cumsum([0] + [len(own) for own in sets[:-1]])
            keys = np.zeros((len(sets), bands), np.uint64)
            for i, factor in enumerate(factors):
                keys[:, i // rows] = (keys[:, i // rows] + np.minimum.reduceat(hashes * factor, starts)) * factor
            digests = [hashlib.blake2b("\n".join(own).encode(), digest_size=16).digest() for own in sets]
            yield batch.assign(set_id=digests, keys=list(keys.view(np.int64)))

    return sign


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_posts(tweets: DataFrame, threshold: float = THRESHOLD,
                         bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``id_a, id_b, similarity`` for distinct posts with shingle similarity >= threshold."""
    posts = dedupe_posts(tweets).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    signed = keep(posts.select("id", F.lower("text").alias("text")).mapInPandas(
        _signer(bands, rows), "id string, text string, set_id binary, keys array<long>"), "post-shingles")
    buckets = signed.select("set_id", F.explode("keys").alias("key"))
    shared = buckets.withColumn("posts", F.count(F.lit(1)).over(Window.partitionBy("key"))).where(F.col("posts") > 1)
    shared = keep(shared.select("key", "set_id").distinct(), "shared-bands")
    members = keep(signed.join(shared.select("set_id").distinct(), "set_id").select("set_id", "id", "text"), "close-posts")
    candidates = shared.withColumnRenamed("set_id", "a").join(shared.withColumnRenamed("set_id", "b"), "key").where(
        F.col("a") < F.col("b")).select("a", "b").distinct()
    shingle_sets = members.dropDuplicates(["set_id"]).select("set_id", shingles(F.col("text")).alias("s"))
    scored = (
        candidates.join(shingle_sets.select(F.col("set_id").alias("a"), F.col("s").alias("sa")), "a")
        .join(shingle_sets.select(F.col("set_id").alias("b"), F.col("s").alias("sb")), "b")
        .select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ids = members.select("set_id", "id")
    across = (
        scored.join(ids.select(F.col("set_id").alias("a"), F.col("id").alias("x")), "a")
        .join(ids.select(F.col("set_id").alias("b"), F.col("id").alias("y")), "b")
        .select("x", "y", "similarity")
    )
    # Posts with the same shingle set are identical for this measure.
    within = (
        ids.select("set_id", F.col("id").alias("x"))
        .join(ids.select("set_id", F.col("id").alias("y")), "set_id")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
