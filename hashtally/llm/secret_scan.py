"""Finding secrets in texts with a trigram index, in built-in SQL functions only.

Each rule's regular expression tells which trigrams every match must hold, as alternatives
of trigrams that all have to occur.  An inverted index lists, for each of these trigrams,
the documents that hold it.  Intersecting its postings leaves few candidates for a rule,
and only their texts are searched with the expression.  Rules without mandatory trigrams
search every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.spans import SPANS, described, matches, no_spans, of_kind, without_spans
from hashtally.llm.tables import by_bytes, free_name, keep

#: A rule with more alternatives than this searches every text instead.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern of its matches, and which matches count."""

    name: str
    pattern: str
    counts: Callable[[Column], Column] = lambda found: F.lit(True)


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", _ASSIGNED.replace("([A", "(?:[A"),
         lambda found: F.length(F.regexp_extract(found, _ASSIGNED, 1)) >= 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # With the key itself, if its last line follows before another key begins.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: The first rules are the plain ones; the others add findings.
BASE_RULES = 3


def _joined(parts: list[list[list[str]]]) -> list[list[str]]:
    """Every way to follow one alternative of each part by one of the next.

    An alternative is a list of literal strings with anything in between.
    """
    ways = [[""]]
    for part in parts:
        ways = [a[:-1] + [a[-1] + b[0]] + b[1:] for a, b in product(ways, part)]
        if len(ways) > MOST_ALTERNATIVES:
            return [["", ""]]
    return ways


def _alternatives(parsed) -> list[list[str]]:
    anything = [["", ""]]
    parts = []
    for operation, value in parsed:
        name = str(operation)
        if name == "LITERAL":
            parts.append([[chr(value)]])
        elif name == "SUBPATTERN":
            parts.append(_alternatives(value[-1]))
        elif name == "BRANCH":
            parts.append([way for branch in value[1] for way in _alternatives(branch)])
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[:2] == (0, 1):
            parts.append([[""], *_alternatives(value[2])])
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
            parts += [_alternatives(value[2]), anything]
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            parts.append(anything)
    return _joined(parts)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-cased trigrams; each match holds all of one alternative.

    An alternative that asks for more than another is left out.  No alternatives mean that a
    match need not hold any trigram.
    """
    ways = {frozenset(run[i : i + 3].lower() for run in way for i in range(len(run) - 2))
            for way in _alternatives(re._parser.parse(pattern))}
    least = [way for way in ways if not any(other < way for other in ways)]
    return [] if frozenset() in ways else sorted(least, key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_column: str, text_column: str) -> DataFrame:
    """``trigram, id`` for each of ``trigrams`` that a text holds in either case."""
    text = F.lower(F.col(text_column))
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), F.col(id_column).alias("id"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_column: str, text_column: str) -> DataFrame:
    """``id, rules``: the documents whose trigrams allow a match, with those rules' names."""
    queries = {rule.name: query for rule in rules if (query := trigram_query(rule.pattern))}
    index = postings(docs, sorted({t for q in queries.values() for way in q for t in way}), id_column, text_column)
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    allowed = []
    for name, query in queries.items():
        any_way = F.lit(False)
        for way in query:
            any_way |= F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "held")) == 0
        allowed.append(F.when(any_way, F.lit(name)))
    return held.select("id", F.array_compact(F.array(*allowed)).alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with ``secrets``: every finding's kind, start, end (code points) and string.

    The column ``into`` replaces one of that name.  ``kind`` is the rule's number.  NULL texts
    count as empty.  Rows with equal ids are searched for the union of their candidate
    rules, which changes no result; NULL ids count as equal.
    """
    by_bytes(docs.sparkSession)
    # Written first, so that Spark knows their size: few candidates are broadcast, many are
    # joined by a shuffle.
    found = keep(candidates(docs, rules, id_column, text_column), "secret-candidates")
    docs = docs.drop(into)
    own_id, own_rules = free_name(docs, "candidate"), free_name(docs, "allowed_rules")
    found = found.select(F.col("id").alias(own_id), F.col("rules").alias(own_rules))
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = []

    def real(kind: int, rule: Rule) -> Column:
        return F.filter(matches(text, rule.pattern, kind), lambda span: rule.counts(span["found"]))

    for kind, rule in enumerate(rules):
        searched = F.array_contains(own_rules, rule.name) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        spans.append(F.when(searched, real(kind, rule)).otherwise(no_spans()))
    joined = docs.join(found, F.col(id_column).eqNullSafe(F.col(own_id)), "left")
    return joined.withColumn(into, F.concat(*spans).cast(SPANS)).drop(own_id, own_rules)


def secret_digest(found: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id") -> DataFrame:
    """Counts of the base kinds, a digest of their places, and the places of all findings."""
    names = [rule.name for rule in rules]
    base = F.filter("secrets", lambda s: s["kind"] < BASE_RULES)
    counts = [F.size(of_kind("secrets", k)).cast("long").alias(f"n_{names[k]}") for k in range(BASE_RULES)]
    return found.select(id_column, *counts, F.sha2(described(base, names), 256).alias("base_sha256"),
                        described(F.col("secrets"), names).alias("spans"))


def without_secrets(docs: DataFrame, instead: str = "[secret]", id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced; nothing else changes."""
    into = free_name(docs, "secrets")
    found = find_secrets(docs, RULES, id_column, text_column, into)
    text = F.when(F.size(into) > 0, without_spans(F.col(text_column), F.col(into), instead)).otherwise(
        F.col(text_column))
    return found.withColumn(text_column, text).select(*docs.columns)
