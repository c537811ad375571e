"""Strict typing of text fields, as the typed load expects them.

Spark's own casts are lenient: they trim white space, accept ``2020`` as a timestamp and
more boolean spellings.  Each caster here first checks the exact text form and only
then casts, so a value either has the documented form or is rejected.

* integer: an optional minus and decimal digits, within 64 bits;
* boolean: ``true`` or ``false`` in any case;
* timestamp: ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits, UTC,
  and a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.schemas import TWEET_FIELDS

INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def strict_boolean(text: Column) -> Column:
    folded = F.lower(text)
    return F.when(folded == "true", F.lit(True)).when(folded == "false", F.lit(False))


def strict_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    )


def typed(text: Column, data_type: T.DataType) -> Column:
    """The value of ``text`` as ``data_type``, or NULL when it does not parse."""
    if isinstance(data_type, T.LongType):
        return strict_long(text)
    if isinstance(data_type, T.BooleanType):
        return strict_boolean(text)
    if isinstance(data_type, T.TimestampType):
        return strict_timestamp(text)
    return text


def typed_columns(prefix: str = "") -> list[Column]:
    """The 16 tweet columns typed from text columns of the same names."""
    return [typed(F.col(prefix + n), t).alias(n) for n, t in TWEET_FIELDS]


def first_error(overflow: Column | None = None, prefix: str = "") -> Column:
    """Name of the first column, in schema order, whose non-NULL text fails its type.

    Without such a column, ``'extra'`` when ``overflow`` (a boolean: the record has a
    non-empty field past the 16th) is true, else NULL.
    """
    checks = []
    for name, data_type in TWEET_FIELDS:
        if isinstance(data_type, T.StringType):
            continue
        text = F.col(prefix + name)
        checks.append(F.when(text.isNotNull() & typed(text, data_type).isNull(), F.lit(name)))
    if overflow is not None:
        checks.append(F.when(overflow, F.lit("extra")))
    return F.coalesce(*checks)


def extra_present(extra: Column) -> Column:
    """True when an overflow field holds a non-empty string."""
    return extra.isNotNull() & (extra != "")
