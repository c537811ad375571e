"""Finding personal data in texts, in built-in SQL functions only.

Regular expressions propose spans, checksums and value ranges confirm them, and words near
a span raise its score.  Kinds that look like many harmless strings count only with
such words.  Each text is searched where it lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.spans import described, matches, no_spans, of_kind
from hashtally.llm.tables import by_bytes

#: Code points before and after a span in which context words count, and what they add to its score.
CONTEXT = 40
CONTEXT_SCORE = 0.4
#: Findings below this score are dropped, but for those of the base kinds.
LEAST_SCORE = 0.5
#: More code points than an account number in groups and the character after it take.
LONGEST = 70


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """13 to 19 digits whose last is their Luhn checksum."""
    return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))


def mod_97(found: Column) -> Column:
    """An account number whose letters and digits, its first four last, leave 1 by 97."""
    number = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(number.substr(5, 40), number.substr(1, 4))
    values = F.transform(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.pmod(
        rest * F.when(v > 9, 100).otherwise(10) + v, F.lit(97)).cast("int")) == 1


#: Characters of an account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: An account number from its start on; a run of capitals and digits if the country's length doesn't fit.
_ACCOUNT = "^(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in ACCOUNT_LENGTHS.items()) + r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Kind:
    """``holds`` is a cheaper pattern that every text with a match contains.

    With ``whole``, ``pattern`` finds only where a match may start, and ``whole`` all of it from
    there on, in at most ``LONGEST`` code points.  So a wrong start hides no match after it.
    """

    name: str
    pattern: str
    holds: str
    counts: Callable[[Column], Column]
    score: float
    context: str
    whole: str = ""


# Possessive repeats and the checks before a match keep long runs of one class linear and
# change no match: a run's first character starts a match whenever a later one would.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda found: F.lit(True), 0.9, "mail|contact|write|kontakt"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda found: found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"), 0.6,
         r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}", luhn, 0.7, "card|visa|credit|karte|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda found: F.length(_digits(found)).between(9, 15), 0.6, "phone|call|mobile|tel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})", r"[A-Z]{2}[0-9]{2}",
         mod_97, 0.8, "iban|account|konto|compte", _ACCOUNT),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-",
         lambda found: ~found.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
)
#: The first kinds are the plain ones; the others add findings.
BASE_KINDS = 4


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: each finding's kind, start, end (code points),
    string and score.

    The column replaces one of that name.  ``kind`` is the number in ``KINDS``.  NULL texts
    count as empty; ids play no part, so repeated rows give repeated findings.
    """
    by_bytes(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))

    def of(number: int, kind: Kind) -> Column:
        def scored(span: Column) -> Column:
            around = F.concat(F.right(span["before"], F.lit(CONTEXT)), F.lit("\n"), F.left(span["after"], F.lit(CONTEXT)))
            near = F.when(F.lower(around).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(*[span[f].alias(f) for f in ("kind", "start", "end", "found")],
                            F.least(F.lit(kind.score) + near, F.lit(1.0)).alias("score"))

        def whole(span: Column) -> Column:
            found = F.regexp_extract(F.concat(span["found"], span["after"]), kind.whole, 0)
            return F.struct(span["kind"].alias("kind"), span["start"].alias("start"),
                            (span["start"] + F.length(found)).alias("end"), found.alias("found"), span["before"].alias("before"),
                            F.substr(span["after"], F.length(found) - F.length(span["found"]) + 1).alias("after"))

        spans = matches(text, kind.pattern, number, CONTEXT + (LONGEST if kind.whole else 0))
        spans = F.transform(spans, whole) if kind.whole else spans
        real = F.filter(spans, lambda span: kind.counts(span["found"]))
        return F.when(text.rlike(kind.holds), F.transform(real, scored)).otherwise(F.array())

    found = [of(number, kind) for number, kind in enumerate(KINDS)]
    sure = F.filter(F.concat(*found), lambda s: (s["kind"] < BASE_KINDS) | (s["score"] >= LEAST_SCORE))
    return docs.withColumn("personal_data", sure)


def personal_data_digest(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of the base kinds, a digest of their places, and the places of all findings."""
    names = [kind.name for kind in KINDS]
    base = F.filter("personal_data", lambda s: s["kind"] < BASE_KINDS)
    counts = [F.size(of_kind("personal_data", k)).cast("long").alias(f"n_{names[k]}") for k in range(BASE_KINDS)]
    return found.select(id_column, *counts, F.sha2(described(base, names, by_kind=True), 256).alias("base_sha256"),
                        described(F.col("personal_data"), names, by_kind=True).alias("spans"))
