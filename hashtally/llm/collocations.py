"""Phrases whose words keep company, mined level by level from whole texts.

A phrase can only be frequent if its parts are.  Texts are split into words once and kept as
arrays of word codes, each with the hashes of its distinct words.  Frequent words get numbers,
and neighbouring ones are counted as pairs.  A bitmap of the frequent pairs, which every task
receives, then tells where three words in a row are worth counting.  Tasks count what they
gather, and Spark sums their counts.

What is sent to tasks is bounded: a larger vocabulary is dealt into parts, and the bitmap
stops growing.  It may let a rare pair through, whose phrases then turn out rare as well.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.tables import by_bytes, keep
from hashtally.operators.ranking import global_rank, top_k_per_group

#: Words in one part of the vocabulary, and pairs that the bitmap has room for.
MOST_WORDS, MOST_PHRASES = 4_000_000, 8_000_000
#: Distinct words and text positions that a task gathers before it passes its counts on.
GATHERED_WORDS, GATHERED_POSITIONS = 250_000, 1_000_000
#: Text positions in one row of word codes, about.
ROW_POSITIONS = 100_000
#: Stands for the end of a piece; no UTF-8 text holds this byte.
_END = b"\xff"
#: Bits of the bitmap for every pair, and bits in one bitmap of Spark's.
_PAIR_BITS, _BLOCK_BITS = 16, 8 * 4096
#: Multipliers that spread pairs over the bitmap; products with 32-bit numbers fit 64 bits.
_SPREAD = 805_306_457, 402_653_189
_SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
_PIECES = bytes.maketrans(_SEPARATORS, _END * len(_SEPARATORS))


def tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, and ``_END`` between its pieces."""
    return text.encode().lower().translate(_PIECES).replace(_END, b" \xff ").split()


def _first() -> Column:
    return F.shiftright("pair", 32)


def _second() -> Column:
    return F.col("pair").bitwiseAND(F.lit(2**32 - 1))


def _score(a: str, l: str, r: str) -> Column:
    """A million times a squared over l times r, rounded down; exact beyond 64 bits."""
    a, l, r = (F.col(c).cast("decimal(38, 0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(38, 0)"), l * r)


def _counted(rows: DataFrame, columns: list[str], least: int) -> DataFrame:
    """Sums of the tasks' counts, without those below ``least``."""
    return rows.groupBy(*columns).agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _hashes(lang: str, words: np.ndarray) -> np.ndarray:
    """64-bit hashes of a language's words by a key of its own, the same in every task."""
    key = hashlib.blake2b(lang.encode(), digest_size=8).hexdigest()
    return pd.util.hash_array(words, hash_key=key, categorize=False).view(np.int64)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of two kinds: word counts, and texts as word codes."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    counts: dict[str, Counter] = defaultdict(Counter)
    columns = ["lang", "word", "hash", "count", "hashes", "codes"]

    def coded(lang: str) -> pd.DataFrame:
        codes, words = pd.factorize(np.array(waiting.pop(lang), dtype=object))
        own = counts[lang]
        for word, n in zip(words, np.bincount(codes).tolist()):
            own[word] += n
        return pd.DataFrame([(None, None, None, None, _hashes(lang, words).tobytes(), codes.astype(np.int32).tobytes())], columns=columns)

    def gathered() -> Iterator[pd.DataFrame]:
        for lang in list(counts):
            own = counts.pop(lang)
            own.pop(_END, None)
            items = iter(own.items())
            while some := list(islice(items, 20_000)):  # small frames keep memory low
                hashes = _hashes(lang, np.array([word for word, _ in some], dtype=object)).tolist()
                rows = [(lang, word.decode(), code, n, None, None) for (word, n), code in zip(some, hashes)]
                yield pd.DataFrame(rows, columns=columns)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = waiting[lang]
            own += tokens(text)
            own.append(_END)
            if len(own) > ROW_POSITIONS:
                yield coded(lang)
        if sum(map(len, counts.values())) > GATHERED_WORDS:
            yield from gathered()
    for lang in list(waiting):
        yield coded(lang)
    yield from gathered()


def _numbered_texts(texts: DataFrame, words: DataFrame, parts: int) -> DataFrame:
    """The texts' codes with the numbers they stand for, 0 for rare words and between pieces."""
    numbered = texts.select("hashes", "codes", F.lit(None).cast("binary").alias("numbers"))
    for part in range(parts):
        first = part * MOST_WORDS + 1
        own = words.where(F.col("number").between(first, first + MOST_WORDS - 1)).select("hash").toArrow()
        sent = texts.sparkSession.sparkContext.broadcast(np.sort(own["hash"].to_numpy()))
        last = part == parts - 1

        def number(batches: Iterator[pd.DataFrame], sent=sent, first=first, last=last) -> Iterator[pd.DataFrame]:
            known = sent.value
            for batch in batches:
                arrays = []
                for hashes, earlier in zip(batch["hashes"], batch["numbers"]):
                    hashes = np.frombuffer(hashes, np.int64)
                    own = np.zeros(len(hashes), np.int64) if earlier is None else np.frombuffer(earlier, np.int64).copy()
                    if len(known):
                        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                        own[known[at] == hashes] = first + at[known[at] == hashes]
                    arrays.append(own.tobytes())
                yield batch.assign(numbers=arrays, hashes=b"" if last else batch["hashes"])

        numbered = keep(numbered.mapInPandas(number, "hashes binary, codes binary, numbers binary"), "word-numbers")
        sent.destroy()
    return numbered.select("codes", "numbers")


def _positions(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The texts' word numbers one after another, with 0 between texts, in large arrays."""
    waiting, size = [], 0
    for batch in batches:
        for codes, numbers in zip(batch["codes"], batch["numbers"]):
            waiting.append(np.frombuffer(numbers, np.int64)[np.frombuffer(codes, np.int32)])
            size += len(waiting[-1])
            if size > GATHERED_POSITIONS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of neighbouring frequent words."""
    for words in _positions(batches):
        safe = (words[:-1] > 0) & (words[1:] > 0)
        keys, counts = np.unique(words[:-1][safe] << 32 | words[1:][safe], return_counts=True)
        yield pd.DataFrame({"pair": keys, "count": counts})


def _slot(first, second, size: int):
    """The bit of a pair, for columns as for arrays."""
    return (first * _SPREAD[0] + second * _SPREAD[1]) % size


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Bytes whose bits mark the slots of all ``pairs``."""
    blocks = -(-_PAIR_BITS * max(1, min(pairs.count(), MOST_PHRASES)) // _BLOCK_BITS)
    slots = pairs.select((_slot(_first(), _second(), blocks * _BLOCK_BITS) + 1).alias("slot"))
    marked = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((blocks, _BLOCK_BITS // 8), np.uint8)
    for row in marked.collect():  # at most 16 MB
        bits[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _triples(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Counts of three words in a row, both of whose pairs are frequent."""
    sent = texts.sparkSession.sparkContext.broadcast(_bitmap(pairs))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, low = sent.value, 2**32 - 1
        for words in _positions(batches):
            slots = _slot(words[:-1], words[1:], 8 * len(bits))
            likely = (words[:-1] > 0) & (words[1:] > 0) & (bits[slots >> 3] >> (slots & 7) & 1 > 0)
            safe = np.flatnonzero(likely[:-1] & likely[1:])
            before, at = np.unique(words[safe] << 32 | words[safe + 1], return_inverse=True)
            keys, counts = np.unique(at << 32 | words[safe + 2], return_counts=True)
            pair = before[keys >> 32]
            yield pd.DataFrame({"pair": pair, "next_pair": (pair & low) << 32 | keys & low, "count": counts})

    counts = _counted(texts.mapInPandas(count, "pair long, next_pair long, count long"), ["pair", "next_pair"], least)
    triples = keep(counts, "triples")
    sent.destroy()
    return triples


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 or 3 words.

    Texts are split into pieces at punctuation and line ends, and a phrase lies within one.
    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, and ``n`` all words
    of the language.  The score is a million times ``a`` squared over ``l`` times ``r``, rounded
    down.  Phrases need ``least`` occurrences; a pair is dropped if ``inside`` percent of them or
    more lie in one longer phrase.  Ties go to the more frequent phrase, then by bytes.

    NULL texts are empty, a NULL language is ``und``, and repeated rows count each time.
    """
    spark = by_bytes(docs.sparkSession)
    docs = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    split = keep(docs.mapInPandas(
        _split, "lang string, word string, hash long, count long, hashes binary, codes binary"), "split-texts")
    words = keep(_counted(split.where(F.col("word").isNotNull()), ["lang", "word", "hash"], 1), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = keep(global_rank(words.where(F.col("count") >= least), [F.col("hash")], "number"), "frequent-words")
    texts = _numbered_texts(split.where(F.col("codes").isNotNull()), frequent, max(1, -(-frequent.count() // MOST_WORDS)))
    pairs = keep(_counted(texts.mapInPandas(_pairs, "pair long, count long"), ["pair"], least), "pairs")
    triples = _triples(texts, pairs, least)

    word = frequent.select("lang", "word", F.col("count").alias("f"), "number")
    two = pairs.select("pair", F.col("count").alias("a"), _first().alias("first"), _second().alias("number")).join(
        word, "number").select("pair", "a", "lang", F.col("word").alias("last"), F.col("f").alias("r"), F.col("first").alias("number"))
    two = keep(two.join(word.drop("lang"), "number").select(
        "pair", "a", "lang", F.concat_ws(" ", "word", "last").alias("phrase"), F.col("f").alias("l"), "r", "last"), "word-pairs")
    longest = triples.select(F.explode(F.array("pair", "next_pair")).alias("pair"), "count").groupBy("pair").agg(
        F.max("count").alias("longer"))
    pairs_left = two.join(longest, "pair", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    before = two.select("pair", "lang", "phrase", F.col("a").alias("l2"), F.col("l").alias("l1"))
    after = two.select(F.col("pair").alias("next_pair"), "last", F.col("a").alias("r1"), F.col("r").alias("r2"))
    three = triples.withColumnRenamed("count", "a").join(before, "pair").join(after, "next_pair")
    weaker = _score("a", "l2", "r2") < _score("a", "l1", "r1")
    three = three.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "a",
                         F.when(weaker, F.col("l2")).otherwise(F.col("l1")).alias("l"),
                         F.when(weaker, F.col("r2")).otherwise(F.col("r1")).alias("r"))
    scored = pairs_left.select("lang", "phrase", "a", "l", "r").unionByName(three).withColumn("score", _score("a", "l", "r"))
    best = top_k_per_group(scored, top, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()])
    # A row per language.
    return best.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
