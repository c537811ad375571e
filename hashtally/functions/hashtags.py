"""Hashtag extraction from the two tag sources of a post.

Both sources are lower-cased first (Unicode lower case, except that dotted capital I
becomes a plain ``i``; Unicode would add a combining dot, which would end the tag).

* list source: the ``hashtags`` column holds a list literal such as ``['One', 'Two']``;
  every single-quoted run of ``a-z``, ``0-9`` or ``_`` counts, unless the column is NULL
  or exactly ``[]``.
* text source: every maximal run of those characters directly after a ``#`` in
  ``text``.  No word boundary is needed, so ``a#dd``, ``##ee`` and the entity ``&#39;``
  all match; a hyphen or any other character ends a tag.

Tags shorter than two characters are dropped.  A tag in both sources counts twice.

The expressions avoid lambdas, which Spark evaluates outside generated code, and never
lower-case a whole text: the patterns match the original characters, and only the
matched tags are folded.  Each pattern's second alternative consumes a one-character tag
without capturing it, so the matches (and where each next match starts) are those of
the plain pattern, and the empty captures are then removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Besides ASCII letters only two characters lower-case into the tag alphabet: dotted
# capital I (U+0130) and the Kelvin sign (U+212A, to k).  Matching this class in the
# original text finds exactly the runs that the lower-cased text would give.
TAG_CHARS = "A-Za-z0-9_\u0130\u212a"
# The shortest tag that counts.
MIN_TAG_LENGTH = 2
_LONG = f"[{TAG_CHARS}]{{{MIN_TAG_LENGTH},}}"
_SHORT = f"[{TAG_CHARS}]{{1,{MIN_TAG_LENGTH - 1}}}"
# A quoted item of the tag-list literal: a long enough run (captured) or a shorter one.
LIST_TAG_PATTERN = f"'({_LONG})'|'{_SHORT}'"
# A tag in the post text: a maximal run after '#', long enough (captured) or shorter.
TEXT_TAG_PATTERN = f"#({_LONG})|#{_SHORT}"
# Tags never contain this, so joined tags can be lower-cased at once and split again.
_JOIN = ","
# The list literal of a post without tags.
EMPTY_TAG_LIST = "[]"

LIST = "list"
TEXT = "text"


def fold_case(col: Column) -> Column:
    """Unicode lower case, with dotted capital I folded to a plain i."""
    return F.lower(F.translate(col, "\u0130", "i"))


def _empty() -> Column:
    return F.array().cast("array<string>")


def _extract(text: Column, pattern: str) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def _folded(spellings: Column) -> Column:
    """Lower-case every element: one short string is folded instead of the whole text."""
    joined = fold_case(F.array_join(spellings, _JOIN))
    return F.array_remove(F.split(joined, _JOIN), "")


def list_tags(hashtags: Column) -> Column:
    """Tags of the list source, in order, as ``array<string>``; empty when it has none."""
    present = hashtags.isNotNull() & (hashtags != EMPTY_TAG_LIST)
    return F.when(present, _folded(_extract(hashtags, LIST_TAG_PATTERN))).otherwise(_empty())


def text_spellings(text: Column) -> Column:
    """Original spellings of the text-source tags, in order; empty when it has none."""
    return F.coalesce(_extract(text, TEXT_TAG_PATTERN), _empty())


def text_tags(text: Column) -> Column:
    """Tags of the text source, in order, as ``array<string>``; empty when it has none."""
    return _folded(text_spellings(text))


def all_tags(text: Column, hashtags: Column) -> Column:
    """Every mention of a post from both sources, list first; repeats kept."""
    return F.concat(list_tags(hashtags), text_tags(text))


def tag_set(text: Column, hashtags: Column) -> Column:
    """The distinct tags of a post from both sources, sorted ascending."""
    return F.sort_array(F.array_distinct(all_tags(text, hashtags)))


# Reference SQL (DuckDB) for the mentions of the ``tweets`` table, used by the tests to
# state the same rules independently.  ``posts`` numbers every row; ``mentions`` has one
# row per mention with the post's columns.
MENTIONS_CTE_SQL = """
WITH posts AS (
    SELECT row_number() OVER () AS post_no, * FROM tweets
),
mentions AS (
    SELECT p.*, 'list' AS tag_source, u.tag AS hashtag
    FROM posts p,
         unnest(regexp_extract_all(lower(replace(p.hashtags, 'İ', 'i')), '''([a-z0-9_]+)''', 1)) AS u(tag)
    WHERE p.hashtags IS NOT NULL AND p.hashtags <> '[]' AND length(u.tag) >= 2
    UNION ALL
    SELECT p.*, 'text' AS tag_source, u.tag AS hashtag
    FROM posts p,
         unnest(regexp_extract_all(lower(replace(p.text, 'İ', 'i')), '#([a-z0-9_]+)', 1)) AS u(tag)
    WHERE p.text IS NOT NULL AND length(u.tag) >= 2
),
counts AS (
    SELECT hashtag, count(*) AS count FROM mentions GROUP BY hashtag
),
per_post AS (
    SELECT p.*, count(m.hashtag) AS n
    FROM posts p LEFT JOIN mentions m ON m.post_no = p.post_no
    GROUP BY ALL
)
"""
