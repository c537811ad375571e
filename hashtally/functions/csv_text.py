"""Splitting CSV text into records and fields with built-in regular expressions.

The export dialect: fields separated by commas, optionally wrapped in double quotes;
inside quotes a doubled quote is one quote, and commas, CR and LF are data.  A record
ends at LF or CRLF outside quotes, and a last record without a line break counts.
Backslashes are ordinary characters.  Values are kept byte for byte: no trimming and no
decoding.  A quote that does not open a field is an ordinary character.

The patterns use possessive quantifiers, so matching never backtracks and the regex
engine's depth grows with the number of doubled quotes, not with the field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: quote, any run of non-quotes and doubled quotes, quote.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# An unquoted field: anything up to a comma or line break; a CR not before LF is data.
UNQUOTED_FIELD = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# A quoted field counts only when a separator or the end follows its closing quote.
FIELD = rf"(?:{QUOTED_FIELD}(?=,|\r?\n|\z)|{UNQUOTED_FIELD})"
# A record and its line break.  Each match starts where the previous one ended.
RECORD_PATTERN = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
# A field with the comma before it; the record is given a leading comma to match it.
# Group 1 is a quoted field's content (doubled quotes still doubled), group 2 an
# unquoted field; the group that does not take part comes back empty.
FIELD_PARTS_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'


def records_after_first(body: Column) -> Column:
    """The records of a CSV text after its first one, which is the header line."""
    found = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    n = F.size(found)
    return F.when(n > 2, F.slice(found, 2, n - 2)).otherwise(
        F.array().cast("array<string>")
    )


def field_parts(record: Column) -> tuple[Column, Column]:
    """The quoted and unquoted parts of every field of one record, as two arrays.

    For each field exactly one part is non-empty (both are for an empty field); the
    value is ``unescaped(quoted) || plain``.  Keeping the parts apart avoids a lambda
    over the fields, which Spark would evaluate outside generated code.
    """
    padded = F.concat(F.lit(","), record)
    pattern = F.lit(FIELD_PARTS_PATTERN)
    return F.regexp_extract_all(padded, pattern, 1), F.regexp_extract_all(padded, pattern, 2)


def field_value(quoted: Column, plain: Column, index: int) -> Column:
    """The value of field ``index`` (0-based); NULL when the record is shorter."""
    return F.concat(F.replace(F.get(quoted, index), F.lit('""'), F.lit('"')), F.get(plain, index))


def any_text_from(quoted: Column, plain: Column, index: int) -> Column:
    """True when some field from ``index`` (0-based) on has any character."""
    rest = F.greatest(F.size(quoted) - index, F.lit(0))
    return (F.array_join(F.slice(quoted, index + 1, rest), "") != "") | (
        F.array_join(F.slice(plain, index + 1, rest), "") != ""
    )
