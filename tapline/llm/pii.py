"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a column expression. The position of a match is the length of all that precedes it: the
pieces between matches and the matches themselves, added up.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapline.llm.quality_rules import _bound

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
TOTALS_BLOCK = 256

# Countries by the length of their bank account numbers (IBAN), also those that use them without being registered.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _is_iban(found: Column) -> Column:
    """The number with its first four characters moved to the end is 1 modulo 97, letters counting from 10."""

    def rest(moved: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(moved.substr(i, F.lit(1))))
        return F.aggregate(codes, F.lit(0), lambda mod, code: F.when(code > 57, mod * 100 + code - 55)
                           .otherwise(mod * 10 + code - 48) % 97)

    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    return _bound(moved, rest) == 1


def _iban_pattern() -> str:
    """Numbers of the length that their country has, at every place where one may begin, even inside another."""
    shapes = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                      for length, countries in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{shapes})(?![A-Za-z0-9])))"


@dataclass(frozen=True)
class Kind:
    """How to find one kind of personal data.

    Whatever is valid is reported. Words of for_it nearby raise the score, words of against_it lower it. If matches
    can overlap, the pattern is a lookahead with the match as its group, and the valid ones are cut out of the text.
    base kinds are those with a count of their own.
    """

    name: str
    pattern: str
    valid: object
    score: float
    for_it: str
    against_it: str = "example|sample|version|serial|order"
    base: bool = field(default=True)
    overlapping: bool = field(default=False)


# The patterns never go over the same characters twice: quantifiers are possessive, and a run of characters is
# tried from its start or from the end of the match before it (\G) only.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.9, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", _is_card, 0.8, "card|visa|master|credit|paid|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), _is_iban, 0.6, "iban|bank|account|transfer|konto|cuenta|compte", base=False,
         overlapping=True),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
# Containers come first, so that no part of an address or account outlives a number found inside it.
REDACTION_ORDER = ("email", "iban", "phone", "card", "ip")


def _running_totals(steps: Column) -> Column:
    """Sums of the first 1, 2, ... elements, by blocks so that long arrays aren't copied at every step."""

    def totals(values: Column) -> Column:  # starts with 0
        return F.aggregate(
            values, F.array(F.lit(0).cast("long")),
            lambda done, value: F.concat(done, F.array(F.element_at(done, -1) + value)),
        )

    def joined(blocks: Column) -> Column:
        return _bound(
            totals(F.transform(blocks, lambda block: F.element_at(block, -1))),
            lambda before: F.flatten(F.transform(blocks, lambda block, at: F.transform(
                F.slice(block, 2, F.size(block)), lambda total: total + F.get(before, at)))),
        )

    starts = F.sequence(F.lit(0), F.floor(F.size(steps) / TOTALS_BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: totals(F.slice(steps, b * TOTALS_BLOCK + 1, TOTALS_BLOCK)))
    return _bound(blocks, joined)


def _cut(text: Column, kind: Kind) -> Column:
    """The matches of a kind's pattern and the pieces between them, one more than matches."""

    def by(pattern: Column) -> Column:
        return F.struct(F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    if not kind.overlapping:
        return by(F.lit(kind.pattern))
    candidates = F.array_distinct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)))
    return _bound(F.filter(candidates, kind.valid), lambda valid: F.when(F.size(valid) > 0, by(F.concat(
        F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(valid, "|"), F.lit(")(?![A-Za-z0-9])")))).otherwise(
            F.struct(F.array(text).alias("pieces"), F.array().cast("array<string>").alias("found"))))


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    def score(before: Column, after: Column) -> Column:
        near = F.lower(F.concat(F.right(before, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(after, F.lit(CONTEXT_CHARS))))
        word = r"(?:^|[^a-z])(?:{})"
        return F.round(
            F.lit(kind.score) + F.when(near.rlike(word.format(kind.for_it)), CONTEXT_BONUS).otherwise(0.0)
            - F.when(near.rlike(word.format(kind.against_it)), CONTEXT_BONUS).otherwise(0.0), 2,
        )

    def placed(cut: Column) -> Column:
        steps = F.zip_with(cut.pieces, cut.found, lambda p, m: (F.length(p) + F.coalesce(F.length(m), F.lit(0))).cast("long"))
        spans = _bound(_running_totals(steps), lambda ends: F.transform(cut.found, lambda found, at: F.struct(
            (F.get(ends, at) - F.length(found)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, at).alias("end"),
            F.lit(kind.name).alias("kind"), found.alias("found"),
            score(F.get(cut.pieces, at), F.get(cut.pieces, at + 1)).alias("score"))))
        return F.when(F.size(cut.found) > 0, F.filter(spans, lambda span: kind.valid(span.found)))

    return F.coalesce(_bound(_cut(text, kind), placed), F.array())


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text: structs of start, rank, end, kind, found and score.

    Positions are in code points, end exclusive; spans are in order of start, then of KINDS. Spans of different
    kinds may overlap, those of one kind don't. A null text has none.
    """
    return _bound(F.coalesce(text, F.lit("")), lambda text: F.sort_array(
        F.concat(*(_spans(text, rank, kind) for rank, kind in enumerate(KINDS)))))


def describe_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(text: Column) -> Column:
    """The text with each valid span replaced by its kind in capitals and angle brackets; null stays null."""

    def without(text: Column, kind: Kind) -> Column:
        mark = F.lit(f"<{kind.name.upper()}>")
        return _bound(_cut(text, kind), lambda cut: F.array_join(F.flatten(F.zip_with(
            cut.pieces, cut.found,
            lambda p, m: F.array(p, F.when(m.isNull(), "").when(kind.valid(m), mark).otherwise(m)))), ""))

    kinds = {kind.name: kind for kind in KINDS}
    return F.when(text.isNotNull(), reduce(
        lambda done, name: _bound(done, lambda t: without(t, kinds[name])), REDACTION_ORDER, text))
