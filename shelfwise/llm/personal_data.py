"""Personal data in texts: patterns propose, checksums confirm, context words adjust.

DataFrame functions only.  Each kind has a pattern that proposes spans from left to right,
without overlap, and a check that confirms them: number ranges, digit counts, Luhn's sum
for card numbers, the remainder by 97 for bank accounts.  A confirmed span starts with the
kind's score; words such as "card" or "token" shortly before it raise the score, words such
as "order" lower it.  Kinds that are certain by their form are reported whatever their
score; the others must reach THRESHOLD.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spans import match_spans, searchable
from shelfwise.llm.tables import let

THRESHOLD = 0.5
#: Characters before a span that are searched for context words, and what one kind of word changes.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
LOWERING_WORDS = "order|invoice|version|article|serial|tracking|isbn|part|page"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' sum, every second one from the right doubled, ends in zero."""
    def add(total: Column, digit: Column, doubled: Column) -> Column:
        value = digit.cast("int") * F.when(doubled, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)

    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), (i % 2 == 1).alias("twice")))
    return F.aggregate(F.filter(numbered, lambda x: x["d"] != ""), F.lit(0), lambda total, x: add(total, x["d"], x["twice"])) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number, first four characters last and letters as 10 to 35, leaves 1 by 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where to look, what to propose, how to confirm and score it."""

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    raising: str
    certain: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Length of account numbers by country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
#: An account number ends at its country's length, whatever follows; of other countries it goes on as far as it can.
_ACCOUNT = "|".join([*(f"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, c in _ACCOUNT_LENGTHS.items()),
                     "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"])
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.lit(True), 0.9, "mail|contact|write", True),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda t: t.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server", True),
    Kind("card", "[0-9]([ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++",
         lambda t: let(_digits(t), lambda d: F.length(d).between(16, 19) & passes_luhn(d)), 0.7, "card|visa|credit|pay", True),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda t: F.length(_digits(t)).between(8, 15), 0.6, "phone|call|tel|mobile", True),
    Kind("short_card", "[0-9]([ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++",
         lambda t: let(_digits(t), lambda d: F.length(d).between(13, 15) & passes_luhn(d)), 0.3, "card|visa|amex|credit|pay"),
    Kind("account", "[A-Z]{2}[0-9]{2}", f"(?<![A-Za-z0-9])(?:{_ACCOUNT})",
         passes_mod97, 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("secret", "[0-9A-Fa-f]{32}", "(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])",
         lambda t: t.rlike("[0-9]") & t.rlike("[A-Fa-f]"), 0.3, "token|key|secret|password|auth"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with their scores."""
    nothing = F.array().cast("array<struct<start:int,end:int,text:string,score:double>>")

    def scored(span: Column) -> Column:
        return let(F.lower(span["before"]), lambda before: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["text"].alias("text"),
            F.least(F.lit(1.0), F.lit(kind.score) + F.when(before.rlike(rf"\b({kind.raising})"), CONTEXT_WEIGHT).otherwise(0.0)
                    - F.when(before.rlike(rf"\b({LOWERING_WORDS})\b"), CONTEXT_WEIGHT).otherwise(0.0)).alias("score")))

    spans = F.transform(match_spans(text, kind.pattern, kind.confirmed, CONTEXT_CHARS), scored)
    reported = spans if kind.certain else F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.hint), reported).otherwise(nothing)


def _named(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                              s["text"].alias("text"), s["score"].alias("score"))


def personal_data(docs: DataFrame, text: str = "text", name: str = "found") -> DataFrame:
    """Add the personal data of a text: an array of ``kind, start, end, text, score``.

    Positions count characters from 0, ends are exclusive.  Spans come by kind in the order
    of KINDS, then by start; those of different kinds may overlap.  NULL and empty texts
    have none.
    """
    return docs.withColumn(name, let(searchable(F.col(text)), lambda t: F.concat(*[
        F.transform(_spans(t, kind), _named(kind.name)) for kind in KINDS])))
