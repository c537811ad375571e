"""Finding and removing test items of benchmarks in training texts.

The normalised items make one generalised suffix automaton over words: it holds every run
of words of every item.  A document is streamed through it word by word, which gives the
longest run that ends at each word and also occurs in some item.  Runs as long as a window
mark their words as hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.llm.spans import without_spans
from hashtally.llm.tables import by_bytes, free_name, keep

WINDOW_WORDS = 13
#: A document is contaminated from this share of hit words on: one in twenty.
LEAST_SHARE = 20
#: Bytes of items in one automaton.  It bounds what is broadcast and a worker's memory;
#: more items are matched in further passes.
ITEM_BYTES = 2 << 20

#: Words are runs of digits, letters and everything beyond ASCII, with A-Z lower-cased.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
_RESULT = """struct<n_words: long, longest: int, items: array<string>,
    hits: array<struct<first: int, last: int>>, spans: array<struct<start: int, end: int>>>"""
_built: dict[tuple, "ItemAutomaton"] = {}


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """All runs of words of ``items``, given as ids and texts."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.window, self.shortest = window, window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)])
                 for item, text in items]
        for _, text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)
        # Items by the state and length of their windows.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, text in texts:
            size, state = min(window, len(text)), 0
            self.shortest = min(self.shortest, size or window)
            for at, word in enumerate(text, 1):
                state = self.next[state][word]
                if at >= size:
                    self.windows.setdefault(self._holding(state, size), {}).setdefault(size, set()).add(item)
        # The nearest state with windows among a state and its suffixes.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            fits = self.length[known] == self.length[at] + 1
            self.link[state] = known if fits else self._split(at, word, known)
        return state

    def _split(self, at: int, word: int, known: int) -> int:
        """A state for the shorter runs of ``known``, those that end ``at`` and ``word``."""
        state = self._add(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = state
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = state
            at = self.link[at]
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def matches(self, words: list[bytes]) -> tuple[int, set[str], list[list[int]]]:
        """The longest match, the items with a window in ``words``, and the hit runs."""
        longest, items, hits = 0, set(), []
        ids = np.fromiter((self.words.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        # A word that no item has ends every match, so only runs of known words are streamed.
        gaps = np.concatenate([[-1], np.flatnonzero(ids == 0), [len(ids)]])
        for gap in np.flatnonzero(np.diff(gaps) > self.shortest):
            first = int(gaps[gap]) + 1
            state = length = 0
            for at, word in enumerate(ids[first : gaps[gap + 1]].tolist(), first):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state][word]
                length += 1
                longest = max(longest, length)
                near, widest = self.nearest[state], 0
                while near > 0:
                    for size, own in self.windows[near].items():
                        if size <= length:
                            items |= own
                            widest = max(widest, size)
                    near = self.nearest[self.link[near]]
                if widest:
                    start = at + 1 - widest
                    while hits and hits[-1][0] >= start:
                        hits.pop()
                    if hits and hits[-1][1] >= start - 1:
                        hits[-1][1] = at
                    else:
                        hits.append([start, at])
        return longest, items, hits


def _merged(hits: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(hits):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _groups(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[tuple[str, str], ...]]:
    group, size = [], 0
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_column)
    for item, text in rows.where(F.col(text_column).isNotNull()).toLocalIterator():
        if group and size + len(text) > ITEM_BYTES:
            yield tuple(group)
            group, size = [], 0
        group.append((item, text))
        size += len(text)
    yield tuple(group)


def _matcher(items: tuple[tuple[str, str], ...], window: int) -> Callable:
    """Matches texts with ``items`` and adds what was found before."""
    key = (window, hash(items))

    @F.pandas_udf(_RESULT)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        if key not in _built:
            _built.clear()
            _built[key] = ItemAutomaton(items, window)
        rows = []
        for text, longest, known, earlier in zip(texts, before["longest"], before["items"], before["hits"]):
            words = words_of(text)
            own_longest, own_items, hits = _built[key].matches(words)
            if known is not None:
                own_longest = max(own_longest, int(longest))
                own_items |= set(known)
                hits = _merged(hits + [[hit["first"], hit["last"]] for hit in earlier])
            places = [m.span() for m in _WORD.finditer(text)] if hits else []
            rows.append((len(words), own_longest, sorted(own_items),
                         [{"first": a, "last": b} for a, b in hits],
                         [{"start": places[a][0], "end": places[b][1]} for a, b in hits]))
        return pd.DataFrame(rows, columns=["n_words", "longest", "items", "hits", "spans"])

    return match


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with a column ``into`` (which replaces one of that name).

    Its fields: ``n_words``; ``longest``, the words of the longest run shared with an item;
    ``items``, sorted ids of items with a window in the document; ``hits``, first and last
    words of the hit runs; ``spans``, their code points (end exclusive).  A window is
    ``window`` words of an item in a row, or a whole shorter item.  NULL texts have no
    words, and items without words match nothing.
    """
    by_bytes(docs.sparkSession)
    passes = 0
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.lit(None).cast(_RESULT)
    for group in _groups(items, item_id, item_text):
        if passes:
            docs = keep(docs, "decontamination")
            found = F.col(into)
        docs = docs.withColumn(into, _matcher(group, window)(text, found))
        passes += 1
    return docs


def hit_words(found: str = "found") -> F.Column:
    return F.aggregate(f"{found}.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def is_contaminated(found: str = "found") -> F.Column:
    """Whether at least one word in ``LEAST_SHARE`` is hit."""
    return (hit_words(found) > 0) & (hit_words(found) * LEAST_SHARE >= F.col(f"{found}.n_words"))


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without contaminated documents; hit runs are cut from the other texts."""
    into = free_name(docs, "found")
    matched = benchmark_matches(docs, items, window, text_column, item_id, item_text, into).where(~is_contaminated(into))
    spans = F.col(f"{into}.spans")
    text = F.when(F.size(spans) > 0, without_spans(F.col(text_column), spans)).otherwise(
        F.col(text_column))
    return matched.withColumn(text_column, text).select(*docs.columns)
