"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are searched, so exact copies never meet as pairs.  A tree of vantage
points deals them to shards: a node keeps those within a radius of its vantage point apart
from those beyond.  By the triangle inequality, two fingerprints that differ in at most k
bits can lie on both sides only if the outer one is within radius + k, so just those are
copied to the inner side.  All other branches are pruned, and every linked pair meets in
some shard.  Shards report a few links that connect what they found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.llm.components import components
from hashtally.llm.tables import by_bytes, drawn, free_name, keep

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that the tree is learnt from, about; this bounds the driver's and the tree's memory.
SAMPLE = 1 << 16
#: Fingerprints in a shard that are compared in one task.
SHARD_ROWS = 4096
#: A sampled branch smaller than this is not split further.
LEAST_SAMPLE = 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, A-Z lower-cased and joined by one space."""
    found = text.encode().translate(_LOWER).split()
    joined = b" ".join(found)
    starts = list(accumulate((len(w) + 1 for w in found), initial=0))
    hashed = xxhash.xxh64_intdigest
    if len(found) <= words:
        return [hashed(joined, HASH_SEED)] if found else []
    return [hashed(joined[start : end - 1], HASH_SEED) for start, end in zip(starts, starts[words:])]


def simhash(texts: list[str], words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint per text: the bits set in over half of its shingles' hashes.

    Bits are counted in byte-wide lanes, in runs of at most 255 hashes.
    """
    hashes = [shingle_hashes(text, words) for text in texts]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    flat = np.fromiter((h for own in hashes for h in own), dtype=np.uint64, count=int(sizes.sum()))
    firsts = np.cumsum(sizes[full]) - sizes[full]
    runs = -(-sizes[full] // 255)
    run_firsts = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(run_firsts, runs)
    cuts = np.repeat(firsts, runs) + 255 * within
    counts = np.empty((len(full), 8, 8), dtype=np.int64)  # text, byte, bit
    for bit in range(8):
        lanes = np.add.reduceat(flat >> np.uint64(bit) & _LANES, cuts)
        counts[:, :, bit] = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64),
                                            run_firsts, axis=0)
    majority = 2 * counts.reshape(-1, 64) > sizes[full, None]
    out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


class VantageTree:
    """Shards for fingerprints, learnt from a sample that stands for ``total`` of them."""

    def __init__(self, sample: np.ndarray, total: int, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS):
        self.bits = bits
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []
        self._grow(sample, max(LEAST_SAMPLE, shard_rows * len(sample) / max(total, 1)), np.random.default_rng(0))

    def _grow(self, sample: np.ndarray, enough: float, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        best = self._cut(sample, rng) if len(sample) > enough else None
        if best:
            point, radius = best
            distance = np.bitwise_count(sample ^ point)
            inner = self._grow(sample[distance <= radius + self.bits], enough, rng)
            outer = self._grow(sample[distance > radius], enough, rng)
            self.nodes[at] = (point, radius, inner, outer)
        return at

    def _cut(self, sample: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
        """The vantage point and radius that copy least for how evenly they divide."""
        best, least = None, np.inf
        for point in rng.choice(sample, 8):
            up_to = np.cumsum(np.bincount(np.bitwise_count(sample ^ point), minlength=65 + self.bits)) / len(sample)
            inner, copied = up_to[:64], up_to[self.bits : 64 + self.bits] - up_to[:64]
            with np.errstate(divide="ignore", invalid="ignore"):
                even = -(inner * np.log(inner) + (1 - inner) * np.log(1 - inner))
                cost = np.where((inner + copied < 0.95) & (inner > 0.02), (copied + 0.01) / even, np.inf)
            if cost.min() < least:
                best, least = (point, int(cost.argmin())), cost.min()
        return best

    def shards(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the shards they belong to; a row near a boundary has several."""
        rows, shards, todo = [], [], [(0, np.arange(len(fingerprints)))]
        while todo:
            at, own = todo.pop()
            if self.nodes[at] is None:
                rows.append(own)
                shards.append(np.full(len(own), at, dtype=np.int32))
                continue
            point, radius, inner, outer = self.nodes[at]
            distance = np.bitwise_count(fingerprints[own] ^ point)
            todo += [(inner, own[distance <= radius + self.bits]), (outer, own[distance > radius])]
        return np.concatenate(rows), np.concatenate(shards)


def linked(left: np.ndarray, right: np.ndarray | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of at most ``bits`` different bits: each linked
    one to the smallest that it reaches.  With ``right``, only pairs across are compared."""
    a, b = [], []
    other = left if right is None else right
    for start in range(0, len(left), 256):
        later = start if right is None else 0
        i, j = np.nonzero(np.bitwise_count(left[start : start + 256, None] ^ other[None, later:]) <= bits)
        a.append(left[start + i])
        b.append(other[later + j])
    a, b = np.concatenate(a), np.concatenate(b)
    a, b = a[a != b], b[a != b]
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def fingerprint_links(fingerprints: DataFrame, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``a, b``: links that connect all of the distinct ``fingerprint`` values within ``bits``.

    A shard that a dense ball of fingerprints makes too large is compared block by block,
    each pair of blocks in a group of its own.
    """
    total = fingerprints.count()
    some = drawn(fingerprints.select("fingerprint"), "fingerprint", SAMPLE, total).toPandas()["fingerprint"]
    tree = VantageTree(np.sort(some.to_numpy(np.int64)).view(np.uint64), total, bits, shard_rows)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            rows, shards = tree.shards(own.view(np.uint64))
            yield pd.DataFrame({"fingerprint": own[rows], "shard": shards})

    dealt = fingerprints.select("fingerprint").mapInPandas(deal, "fingerprint long, shard int")
    # One row per leaf of the tree, of which the sample's size bounds the number.
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * shard_rows)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    met = dealt.join(F.broadcast(blocks), "shard").withColumn("own", own).select(
        "fingerprint", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = met.select("fingerprint", "shard", "own", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iat[0], group["high"].iat[0]
        values = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        first = (group["own"] == low).to_numpy()
        a, b = linked(values, None, bits) if low == high else linked(values[first], values[~first], bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.groupBy("shard", "low", "high").applyInPandas(compare, "a long, b long")


def _fingerprinted(docs: DataFrame, words: int, id_column: str, text_column: str, *others: str) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(simhash(texts.tolist(), words).view(np.int64))

    return docs.select(id_column, *others, fingerprint(F.coalesce(F.col(text_column), F.lit(""))).alias("fingerprint"))


def _with_components(docs: DataFrame, words: int, bits: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The documents' ids and fingerprints, and ``fingerprint, component_id, root`` of the distinct ones.

    ``root`` is a fingerprint that stands for the component and is never NULL.
    """
    by_bytes(docs.sparkSession)
    rows = keep(_fingerprinted(docs, words, id_column, text_column), "fingerprints")
    firsts = keep(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(firsts, bits))
    members = firsts.join(roots, F.col("fingerprint") == F.col("node"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    joined = members.join(smallest, "root").select("fingerprint", "component_id", "root")
    found = keep(firsts.join(joined, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root")), "fingerprint-components")
    return rows, found


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    ``fingerprint`` is a signed 64-bit integer.  Documents link if their fingerprints
    differ in at most ``bits`` bits, and ``component_id`` is the smallest id reachable over
    links.  Texts of fewer words than a shingle are one shingle; NULL texts and texts without words have
    fingerprint zero and link like others.  Repeated rows stay; NULL ids are never the
    smallest, so a component of NULL ids only has none.  Other columns play no part.
    """
    rows, found = _with_components(docs, words, bits, id_column, text_column)
    return rows.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    An id stands for one document: rows that repeat an id and its text count once, and
    different texts of one id stay or go together.  Of a component without any id, the row
    whose text has the lowest hash stays.
    """
    rows, found = _with_components(docs, words, bits, id_column, text_column)
    kept = rows.join(found, "fingerprint").where(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    known = docs.join(kept, id_column, "left_semi")
    digest = free_name(docs, "digest")
    known = known.withColumn(digest, F.xxhash64(text_column)).dropDuplicates([id_column, digest]).drop(digest)
    nameless = docs.where(F.col(id_column).isNull()).select(F.struct(*docs.columns).alias("_row"), id_column, text_column)
    nameless = _fingerprinted(nameless, words, id_column, text_column, text_column, "_row").join(
        found.where(F.col("component_id").isNull()), "fingerprint")
    first = nameless.groupBy("root").agg(F.min_by("_row", F.xxhash64(text_column)).alias("_row"))
    return known.unionByName(first.select("_row.*"))
