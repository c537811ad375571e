"""A quality classifier: logistic regression on hashed word n-grams.

A text's words are seen in two ways: as they are, and by their shape (the kinds of
characters they hold, and whether they repeat the word before).  The features are the
hashed n-grams that occur in the text.  Weights are learnt one document at a time by
follow-the-regularised-leader updates, which leave weights of uninformative n-grams at zero,
and a score is the sum of the weights of a text's n-grams.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.labelled import labelled_sample
from hashtally.llm.tables import by_bytes

#: Labelled documents to learn from at most, and how often each is seen.
SAMPLE_ROWS = 8000
EPOCHS = 3
FEATURE_BITS = 20
#: Rate, smoothing and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.1, 1.0, 1.0, 1.0
#: Texts with at least this score pass.
LEAST_SCORE = 0.3
#: Words a worker remembers before it starts afresh.
REMEMBERED = 200_000

_SHAPES = ((re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), "x"), (re.compile(r"[A-ZÀ-ÖØ-Þ]+"), "X"), (re.compile(r"\d+"), "9"),
           (re.compile(r"([^\w])\1+"), r"\1\1"))


class _Words(dict):
    """A word's hash above the hash of its shape, computed at its first lookup."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = word
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        self[word] = found = zlib.crc32(word.lower().encode()) >> 1 << 32 | zlib.crc32(shape.encode())
        return found


_words = _Words()


def _hashed(salt: int, *parts: np.ndarray) -> np.ndarray:
    out = np.full(len(parts[0]), salt, dtype=np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out >> np.uint64(64 - FEATURE_BITS)


def features(text: str) -> np.ndarray:
    """The hashed n-grams that occur in a text: one and two words, one to three shapes."""
    chunks = text.split()
    both = np.fromiter(map(_words.__getitem__, chunks), dtype=np.uint64, count=len(chunks))
    if not len(both):
        return np.zeros(0, dtype=np.int32)
    words, shapes = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shapes[1:] += (words[1:] == words[:-1]).astype(np.uint64) << np.uint64(33)
    found = [_hashed(1, words), _hashed(2, words[:-1], words[1:]), _hashed(3, shapes),
             _hashed(4, shapes[:-1], shapes[1:]), _hashed(5, shapes[:-2], shapes[1:-1], shapes[2:])]
    return np.unique(np.concatenate(found)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.weights[features(text)].sum(dtype=np.float64), -30, 30)))


def learn(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> QualityModel:
    """A model of the labels (0 or 1); without texts every score is one half."""
    size = 1 << FEATURE_BITS
    rest, squares = np.zeros(size + 1), np.zeros(size + 1)  # the last feature is the bias

    def weights(at) -> np.ndarray:
        z = rest[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    seen = [np.append(features(text), np.int32(size)) for text in texts]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(seen)):
            at = seen[i]
            own = weights(at)
            error = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - labels[i]
            rest[at] += error - (np.sqrt(squares[at] + error * error) - np.sqrt(squares[at])) / ALPHA * own
            squares[at] += error * error
    final = weights(np.arange(size + 1))
    return QualityModel(final[:size].astype(np.float32), float(final[size]))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS,
                  id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """A model from at most ``rows`` of the labelled documents."""
    by_bytes(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows, id_column, text_column)
    return learn(sample["text"].tolist(), sample["label"].tolist())


def quality_score(text: Column, model: QualityModel) -> Column:
    """From 0 to 1, higher for better texts.  NULL and empty texts have the model's bias."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def without_low_quality(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE,
                        text_column: str = "text") -> DataFrame:
    """``docs`` that score at least ``least``, unchanged."""
    by_bytes(docs.sparkSession)
    return docs.where(quality_score(F.col(text_column), model) >= least)
