"""Places of pattern matches in texts, with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points from 0, end exclusive; ``kind`` is a rule's
#: number in its list.
SPANS = "array<struct<kind: int, start: int, end: int, found: string>>"
#: Matches that are added up together.
BLOCK = 256


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out only once."""
    return F.transform(F.array(value), body)[0]


def _blocks(values: Column) -> Column:
    """An array in blocks of ``BLOCK``.

    Adding to an array or a string copies it.  Adding within blocks first and then by whole
    blocks keeps the work for very many matches nearly in proportion to them.
    """
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK)
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda b: F.slice(values, (b * BLOCK + 1).cast("int"), BLOCK))


def _running_starts(lengths: Column) -> Column:
    """Where each of consecutive matches starts, from ``before`` and ``length`` of each."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + step["before"]
        return F.struct((start + step["length"]).alias("at"), F.concat(so_far["starts"], F.array(start)).alias("starts"))

    def add_block(so_far: Column, block: Column) -> Column:
        return F.struct((so_far["at"] + block["at"]).alias("at"),
                        F.concat(so_far["starts"], F.array(so_far["at"])).alias("starts"))

    return _bound(F.transform(_blocks(lengths), lambda block: F.aggregate(block, none, add)), lambda blocks: F.flatten(
        F.zip_with(blocks, F.aggregate(blocks, none, add_block, lambda done: done["starts"]),
                   lambda block, offset: F.transform(block["starts"], lambda start: start + offset))))


def matches(text: Column, pattern: str, kind: int, around: int = 0) -> Column:
    """Every leftmost, non-overlapping match of ``pattern`` as a span of its ``kind``.

    The text is split at the matches, so a match starts after the lengths of all earlier
    pieces and matches.  ``pattern`` must not match the empty string.  With ``around``, spans
    also hold that many code points ``before`` and ``after`` them, which reach over the next
    match on each side but no further.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))

    def spans(both: Column) -> Column:
        pieces, found = both["pieces"], both["found"]
        lengths = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda piece, match: F.struct(
            F.length(piece).alias("before"), F.length(match).alias("length")))

        def span(match: Column, i: Column, starts: Column) -> Column:
            start = F.get(starts, i)
            fields = [F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found")]
            if around:
                before = F.concat_ws("", F.get(pieces, i - 1), F.get(found, i - 1), F.get(pieces, i))
                after = F.concat_ws("", F.get(pieces, i + 1), F.get(found, i + 1), F.get(pieces, i + 2))
                fields += [F.right(before, F.lit(around)).alias("before"), F.left(after, F.lit(around)).alias("after")]
            return F.struct(*fields)

        return _bound(_running_starts(lengths), lambda starts: F.transform(found, lambda match, i: span(match, i, starts)))

    return _bound(F.struct(F.split(text, pattern, -1).alias("pieces"), found.alias("found")), spans)


def no_spans() -> Column:
    return F.array().cast(SPANS)


def of_kind(spans: Column | str, kind: int) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def described(spans: Column, names: list[str], by_kind: bool = False) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then kind, or by kind
    and then start."""
    first, second = ("kind", "start") if by_kind else ("start", "kind")
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s[first].alias("a"), s[second].alias("b"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["start"].alias("start"))))
    kinds = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_spans(text: Column, spans: Column, instead: str = "") -> Column:
    """``text`` with its spans replaced; spans that overlap are replaced together."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut_block(so_far: Column, block: Column) -> Column:
        first = so_far["at"]
        last = F.greatest(first, F.array_max(F.transform(block, lambda span: span["end"])))

        def cut(part: Column) -> Column:
            def cut_one(done: Column, span: Column) -> Column:
                kept = F.when(span["start"] >= done["at"], F.concat(
                    done["text"], part.substr(done["at"] - first + 1, span["start"] - done["at"]), F.lit(instead)))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), kept.otherwise(done["text"]).alias("text"))

            return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("text")), cut_one)

        return F.struct(last.alias("at"), F.concat(
            so_far["text"], _bound(text.substr(first + 1, last - first), cut)["text"]).alias("text"))

    return F.aggregate(F.filter(_blocks(places), lambda block: F.size(block) > 0), start, cut_block,
                       lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.length(text))))
