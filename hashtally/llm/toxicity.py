"""Toxic spans and document scores by a linear-chain conditional random field.

Labels exist for documents only, so the tokens to learn from are labelled first: in a toxic
document those that hold the word or word beginning which best tells toxic from other
documents.  The field then tags each token in the light of its neighbours.  A token's
probability comes from forward and backward passes over the whole text, and a document
scores as its most probable toxic token.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.labelled import labelled_sample
from hashtally.llm.tables import by_bytes

#: Labelled documents to learn from at most.
SAMPLE_ROWS = 8000
#: Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: A feature can mark toxic tokens if it occurs in at least so many toxic documents, and a
#: token is marked if its best feature reaches this share of the document's best.
LEAST_DOCUMENTS, LEAST_STRENGTH = 3, 0.3
#: Tokens of a training window on either side of its centre, and windows of each document.
AROUND, WINDOWS = 8, 3
STEPS, RATE, PENALTY = 80, 0.3, 1e-4
#: Tokens at least this probable are offending spans.
LEAST_TOKEN = 0.5
REMEMBERED = 200_000
_RESULT = "struct<score: double, spans: array<struct<start: int, end: int>>>"


class _Spaces(dict):
    """Turns whatever can't stand in a word into a space, one for one.

    Accents, vowel signs and invisible characters can, but for the zero-width space.
    """

    def __missing__(self, code: int) -> int:
        char = chr(code)
        inside = char.isalnum() or char != "\u200b" and unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf")
        self[code] = code if inside else 32
        return self[code]


_SPACES = _Spaces()


def tokens_of(text: str) -> list[str]:
    """The runs of letters and digits; a text without any is one empty token."""
    return text.translate(_SPACES).split() or [""]


def places_of(text: str) -> list[tuple[int, int]]:
    """Start and end of every token, in code points."""
    return [run.span() for run in re.finditer(r"\S+", text.translate(_SPACES))] or [(0, 0)]


@lru_cache(maxsize=200_000)
def word_features(token: str) -> tuple[str, ...]:
    """The token's letters and digits in lower case, after a sign, and their beginnings."""
    word = "".join(filter(str.isalnum, token)).lower()
    return ("=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)) if word else ()


@dataclass
class ToxicityModel:
    """``weights`` speak for a toxic token; ``moves[a, b]`` weighs label b after label a."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def evidence(self, tokens: list[str]) -> np.ndarray:
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        for token in set(tokens).difference(known):
            speaks = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(token))
            known[token] = exp(min(max(speaks, -30.0), 30.0))
        return np.fromiter(map(known.__getitem__, tokens), dtype=np.float64, count=len(tokens))


def both_passes(odds: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of label 1 against 0 at every token, from the text up to it and from what follows.

    ``odds`` are the tokens' own odds, of texts that lie one after another.  The passes
    step through all texts at once, the longest first, so that finished texts drop out.
    """
    (m00, m01), (m10, m11) = np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    forward = odds.copy()
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        before = forward[at - 1]
        forward[at] *= (m01 + before * m11) / (m00 + before * m10)
    backward = np.ones(len(odds))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = odds[at] * backward[at]
        backward[at - 1] = (m10 + after * m11) / (m00 + after * m01)
    return forward, backward


def marginals(odds: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Every token's probability of being toxic."""
    forward, backward = both_passes(odds, lengths, moves)
    both = forward * backward
    return both / (1 + both)


def expected_moves(odds: np.ndarray, forward: np.ndarray, backward: np.ndarray, moves: np.ndarray,
                   after: np.ndarray) -> np.ndarray:
    """How often label b is expected after label a, at the tokens ``after`` others in their text."""
    before, behind = forward[after - 1], odds[after] * backward[after]
    pairs = np.exp(moves)[:, :, None] * np.array([[np.ones(len(after)), behind], [before, before * behind]])
    return (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def telling_features(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """How strongly features tell toxic from other documents, if they do."""
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[label].update({f for token in set(tokens_of(text)) for f in word_features(token)})
    share = (sum(toxic) + 1) / (len(toxic) - sum(toxic) + 1)
    return {f: n * float(np.log(n / ((counts[0][f] + 0.5) * share))) for f, n in counts[1].items()
            if n >= LEAST_DOCUMENTS and n > 4 * counts[0][f] * share}


def suspicion(tokens: list[str], strength: dict[str, float]) -> np.ndarray:
    """The strength of each token's most telling feature."""
    return np.array([max((strength.get(f, 0.0) for f in word_features(token)), default=0.0) for token in tokens])


def learn(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """A field that fits the labelled tokens, by gradient steps on windows of the texts."""
    strength = telling_features(texts, toxic)
    random = np.random.default_rng(0)
    rows, width = [], 2 * AROUND + 1
    for text, label in zip(texts, toxic):
        tokens = tokens_of(text)
        suspect = suspicion(tokens, strength)
        marked = (suspect > 0) & (suspect >= LEAST_STRENGTH * suspect.max()) & bool(label)
        # In clean documents, what looks toxic teaches most.
        centres = np.flatnonzero(marked if label else suspect)
        for centre in random.choice(centres if len(centres) else len(tokens), WINDOWS):
            first = int(np.clip(centre - AROUND, 0, max(len(tokens) - width, 0)))
            rows.append([(word_features(w), m) for w, m in zip(tokens[first : first + width], marked[first : first + width])])
    bias, moves = -2.0, np.zeros((2, 2))
    if not rows:
        return ToxicityModel({}, bias, moves)
    lengths = np.array([len(row) for row in rows])
    flat = [cell for row in rows for cell in row]
    target = np.array([m for _, m in flat], dtype=np.float64)
    owner = np.repeat(np.arange(len(flat)), [len(f) for f, _ in flat])
    used: dict[str, int] = {}
    feature = np.array([used.setdefault(f, len(used)) for fs, _ in flat for f in fs], dtype=np.int64)
    own = np.zeros(len(used))
    inner = np.ones(len(flat), dtype=bool)
    inner[np.cumsum(lengths) - lengths] = False  # tokens with one before them in their window
    after = np.flatnonzero(inner)
    wanted = np.array([[((1 - target[after - 1]) * (1 - target[after])).sum(), ((1 - target[after - 1]) * target[after]).sum()],
                       [(target[after - 1] * (1 - target[after])).sum(), (target[after - 1] * target[after]).sum()]])
    squares = [np.full(len(used), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(STEPS):
        odds = np.exp(np.clip(bias + np.bincount(owner, own[feature], len(flat)), -30, 30))
        forward, backward = both_passes(odds, lengths, moves)
        wrong = target - forward * backward / (1 + forward * backward)
        steps = [np.bincount(feature, wrong[owner], len(used)) - PENALTY * len(flat) * own / len(used),
                 wrong.sum(), wanted - expected_moves(odds, forward, backward, moves, after)]
        squares = [s + g * g for s, g in zip(squares, steps)]
        own, bias, moves = (x + RATE * g / np.sqrt(s) for x, g, s in zip((own, bias, moves), steps, squares))
    return ToxicityModel(dict(zip(used, own.tolist())), float(bias), moves)


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS,
                   id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """A model from at most ``rows`` of the labelled documents."""
    by_bytes(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows, id_column, text_column)
    return learn(sample["text"].tolist(), sample["label"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score``, from 0 to 1, and the ``spans`` of toxic tokens in code points.

    NULL counts as empty, and an empty text scores as a single token without a word.
    """

    @F.pandas_udf(_RESULT)
    def tag(texts: pd.Series) -> pd.DataFrame:
        tokens = [tokens_of(text) for text in texts]
        lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        found = marginals(model.evidence([w for t in tokens for w in t]), lengths, model.moves)
        ends = np.cumsum(lengths)
        rows = []
        for text, own, end in zip(texts, tokens, ends):
            chances = found[end - len(own) : end]
            spans, toxic = [], np.flatnonzero(chances >= LEAST_TOKEN)
            if len(toxic):
                places = places_of(text)
                spans = [{"start": places[i][0], "end": places[i][1]} for i in toxic]
            rows.append((float(chances.max()), spans))
        return pd.DataFrame(rows, columns=["score", "spans"])

    return tag(F.coalesce(text, F.lit("")))
